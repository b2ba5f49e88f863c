"""Mixing sources to target weights.

Every document gets an exponential random key scaled by its quality weight
(weighted sampling without replacement after Efraimidis and Spirakis): in order
of the key, better documents come early more often.  A source whose target
exceeds its size is taken whole, once or several times; what remains of the
target is then filled with its documents in order of the key.

The order is never built for a whole source.  Keys are cut into slices, sizes
are summed by source and slice, and running totals over these few sums say where each
slice begins; only within a slice are documents sorted.  So a source with a
third of all documents is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICES = 1024
WEIGHTS = (3.0, 1.0, 2.0)
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    plain = F.btrim(F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES)), F.lit(" "))
    return F.when(plain == "", F.lit(0)).otherwise(F.size(F.split(plain, " +"))).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source: ``share`` of all sizes split by weight, none above ``most`` times its size.

    ``sizes`` has a row per source (source, source_size).  Sources in code-point
    order, null last, take the weights in turn.  What a capped source cannot
    hold goes to the others by weight.  With sources ordered by size over
    weight, the capped ones come first, so running totals give the level at
    which the others share the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    capped, weighed = F.sum("cap").over(before), F.sum("weight").over(before)
    rest = share * F.sum("source_size").over(every) - F.coalesce(capped, F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(weighed, F.lit(0.0)))
    levels = ranked.withColumn("level", level).withColumn(
        "fits", F.col("level") * F.col("weight") <= F.col("cap")
    )
    # The first source that stays below its cap sets the level for all after it.
    final = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"]
    target = F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    quality: DataFrame | None = None,
    seed: int = 17,
    slices: int = SLICES,
) -> DataFrame:
    """Say how often each document enters the mix.

    ``docs`` has doc_id, text and source; other columns are ignored.
    ``quality`` (doc_id, weight) gives documents a positive weight, 1 where it
    has none: with twice the weight, a document is twice as likely to come
    next.  Returns doc_id, size (words; null text: 0), source, source_size,
    target, copies and taken (size times copies).

    Documents are taken whole, so a source ends within half a document of its
    target.  Repeated rows count each on their own; rows equal in id and text
    may stand for each other.  The same input and seed give the same mix.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        weights_by_id = quality.where(F.col("weight") > 0).groupBy("doc_id").agg(F.max("weight").alias("weight"))
        sized = sized.join(weights_by_id, "doc_id", "left")
        weight = F.coalesce("weight", F.lit(1.0))
    sized = sized.withColumn("key", -F.log(chance) / weight)
    sized = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices).cast("int"))
    named = F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("name")
    sized = sized.select("*", *named)

    sums = sized.groupBy("no_source", "name", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("n"))
    earlier = Window.partitionBy("no_source", "name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select("no_source", "name", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    per_source = sums.groupBy("no_source", "name").agg(F.first("source").alias("source"), F.sum("n").alias("source_size"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, most).select(
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("name"),
        "source_size",
        "target",
    )
    offsets = begins.join(targets, ["no_source", "name"])

    in_order = Window.partitionBy("no_source", "name", "slice").orderBy("key", "doc_id", "size")
    running = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("running", running).join(offsets, ["no_source", "name", "slice"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("begin") + F.col("running") - F.col("size") / 2
    copies = (epochs + F.when((F.col("size") > 0) & (middle <= rest) & (epochs < most), 1).otherwise(0)).cast("int")
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def label_weights(labels: DataFrame) -> DataFrame:
    """Quality weights from labels: 2 for documents labelled good, 0.5 for those labelled bad."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return labels.select("doc_id", weight.alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed by source: weights 3, 1, 2 in turn, half as many words again as there are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix = mix_sources(docs, quality=label_weights(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
