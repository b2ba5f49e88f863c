"""A filter of fixed size that keeps rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def mark_likely(df: DataFrame, key: str, keys: DataFrame, name: str = "likely") -> DataFrame:
    """Add a boolean column ``name``: false only where ``df[key]`` is surely not in the column ``key`` of ``keys``.

    Keys set bits among 2**24, sent to all tasks as at most 262,144 words of 64
    bits (about 10 MB), however many keys there are.  With tens of millions of keys most rows
    are marked; the marks then save nothing, and joins that follow stay right.
    """
    slots = keys.select(_slot(F.col(key)).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("sieve_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("sieve_bits"))
    marked = df.withColumn("sieve_slot", _slot(F.col(key))).withColumn("sieve_word", F.expr("sieve_slot div 64"))
    likely = F.expr("coalesce(bit_get(sieve_bits, cast(sieve_slot % 64 as int)) = 1, false)")
    return marked.join(F.broadcast(words), "sieve_word", "left").withColumn(name, likely).drop("sieve_slot", "sieve_word", "sieve_bits")
