"""Small summaries of deliveries that can be merged into figures for any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.runtime import path_exists
from songlens.sources.records import typed_field, well_formed

ARTIST_BITS = 14  # 2**14 registers: distinct counts within about 1%
LOUDNESS_DETAIL = 1000  # ranks within about 0.3%
PERCENTILES = (10, 50, 90)


def summarise_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """A summary of fixed greatest size per delivery: delivery_id, landed_at, n_songs, artists, loudness.

    Songs are the well-formed lines; ``artists`` is a sketch of their distinct artist ids, and
    ``loudness`` one of their finite loudness values.  Deliveries without songs have null sketches.
    """
    line, loudness = F.col("line"), F.col("loudness")
    songs = lines.join(deliveries.select("delivery_id"), "delivery_id", "left_semi").where(well_formed(line)).select(
        "delivery_id",
        F.nullif(typed_field(line, "artist_id"), F.lit("")).alias("artist_id"),
        typed_field(line, "loudness").cast("double").alias("loudness"),
    )
    usable = F.when((F.abs(loudness) < float("inf")) & ~F.isnan(loudness), loudness)
    summaries = songs.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.hll_sketch_agg("artist_id", ARTIST_BITS).alias("artists"),
        F.kll_sketch_agg_double(usable, LOUDNESS_DETAIL).alias("loudness"),
    )
    return deliveries.select("delivery_id", "landed_at").join(summaries, "delivery_id", "left").fillna(0, ["n_songs"])


def update_summaries(deliveries: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Add the summaries of new deliveries to the table in ``out`` and return all of them.

    Only the lines of deliveries without a summary are read into songs.
    """
    spark = deliveries.sparkSession
    if path_exists(spark, f"{out}/_SUCCESS"):
        done = spark.read.parquet(out).select("delivery_id")
        deliveries = deliveries.join(done, "delivery_id", "left_anti")
    summarise_deliveries(deliveries, lines).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def monthly_figures(summaries: DataFrame) -> DataFrame:
    """Figures per UTC month of landing, from summaries alone.

    Columns: month, n_deliveries, n_songs, n_artists (distinct, estimated) and the 10th, 50th and 90th percentile
    of loudness (estimated; null without any).
    """
    utc = F.to_utc_timestamp("landed_at", F.current_timezone())
    merged = summaries.groupBy(F.trunc(utc, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum("n_songs").alias("n_songs"),
        F.hll_union_agg("artists").alias("artists"),
        F.kll_merge_agg_double("loudness", LOUDNESS_DETAIL).alias("loudness"),
    )
    filled = F.kll_sketch_get_n_double("loudness") > 0
    percentile = lambda p: F.when(filled, F.kll_sketch_get_quantile_double("loudness", F.lit(p / 100)))
    return merged.select(
        "month", "n_deliveries", "n_songs",
        F.coalesce(F.hll_sketch_estimate("artists"), F.lit(0)).alias("n_artists"),
        *[percentile(p).alias(f"loudness_p{p}") for p in PERCENTILES],
    )
