"""Dropping lines that many documents share.

Lines travel as 64-bit hashes of their keys, never as text.  The hashes are range-partitioned,
a line's documents spread over several parts, and sorted by document and
position; one pass over that order counts each document once and sees each
line's first occurrence.  What goes back to a document is a compressed bitmap
of the lines to keep: a 64-bit word per 64 lines, up to the last line dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 32


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents.

    ``docs`` has doc_id and text; its other columns are returned unchanged,
    except that ``text`` holds the lines kept and ``n_lines`` (before dropping)
    and ``n_dropped`` are set.  Keys shorter than ``min_chars`` code points are
    always kept.  With ``keep_first`` the occurrence in the document with the
    smallest id stays.

    A null text counts as one empty line and comes back empty.  Rows equal in
    id and text are one document: they count once and lose the same lines.
    Keys are compared by 64-bit hash.
    """
    extra = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(
        F.struct(*extra).alias("row"),
        "doc_id",
        F.xxhash64("text").alias("copy"),
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"),
    )
    key = line_key(F.col("line"))
    lines = (
        docs.select("doc_id", "copy", F.posexplode("lines").alias("pos", "line"))
        .where(F.char_length(F.btrim("line", F.lit(SPACES))) >= min_chars)
        .select("doc_id", "copy", "pos", F.xxhash64(key).alias("hash"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(PARTS)).cast("int"))
        .repartitionByRange("hash", "part")
    )
    in_order = Window.partitionBy("hash", "part").orderBy("doc_id", "copy", "pos")
    document = F.struct("doc_id", "copy")
    opens = F.when(F.lag(document).over(in_order).eqNullSafe(document), 0).otherwise(1)
    counted = (
        lines.withColumn("opens", opens)
        .groupBy("hash", "part")
        .agg(F.sum("opens").alias("n"), F.min(F.struct("doc_id", "copy", "pos")).alias("first"))
        .groupBy("hash")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
    )
    found_in = F.expr(f"explode(filter(sequence(0, {PARTS - 1}), part -> bit_get(parts, part) = 1))").alias("part")
    shared = counted.where(F.col("n") >= min_docs).select("hash", found_in, "first")
    dropped = lines.join(shared, ["hash", "part"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "copy", "pos").eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, pos % 64)")

    def with_gap(word: Column, i: Column) -> Column:
        """A word of the bitmap after those since the one before it, whose lines all stay."""
        before = F.coalesce(F.get("words", i - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(-1).cast("bigint"), word["word"] - before - 1), F.array(word["bits"]))

    keep = (
        dropped.groupBy("doc_id", "copy", F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("of"))
        .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select("id", "of", F.flatten(F.transform("words", with_gap)).alias("keep"))
    )
    joined = docs.join(keep, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left")
    kept = F.expr("filter(lines, (line, i) -> bit_get(coalesce(get(keep, shiftright(i, 6)), -1L), i % 64) = 1)")
    result = joined.withColumn("kept", F.when(F.col("keep").isNull(), F.col("lines")).otherwise(kept))
    columns = [F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in extra]
    n_lines = F.size("lines").cast("bigint")
    return result.select(*columns, n_lines.alias("n_lines"), (n_lines - F.size("kept")).alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its lines, how many of them ten or more documents share, and a hash of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
