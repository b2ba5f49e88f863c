"""Loudness trend and minor/major histograms over typed songs.

Input rows need the typed columns they use: ``year`` (int, 0 = unknown),
``mode`` (int, 0 minor, 1 major), ``loudness`` and ``tempo`` (float32).
Every row is one song; repeated rows count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.functions.numbers import round_half_up, tempo_class

MINOR, MAJOR = "minor", "major"
SERIES = ("MinorLoudness", "MajorLoudness", "MinorTempo", "MajorTempo")


def known_year(songs: DataFrame) -> DataFrame:
    """Songs whose year is known: neither 0 (the unknown mark) nor null."""
    return songs.where(F.col("year").isNotNull() & (F.col("year") != 0))


def mode_name(mode: Column) -> Column:
    return F.when(mode == 0, F.lit(MINOR)).when(mode == 1, F.lit(MAJOR))


def label_mode(songs: DataFrame) -> DataFrame:
    """Minor (mode 0) and major (mode 1) songs with a mode_name column; other modes are dropped."""
    return songs.where(F.col("mode").isin(0, 1)).withColumn("mode_name", mode_name(F.col("mode")))


def loudness_by_year(songs: DataFrame) -> DataFrame:
    """Mean loudness per known year: year, avg_loudness (double; NaN if any value is NaN)."""
    return (
        known_year(songs)
        .where(F.col("loudness").isNotNull())
        .groupBy("year")
        .agg(F.avg(F.col("loudness").cast("double")).alias("avg_loudness"))
    )


def loudness_by_year_counted(songs: DataFrame, *group: str) -> DataFrame:
    """Mean loudness and song count per known year and the extra grouping columns."""
    return (
        known_year(songs)
        .where(F.col("loudness").isNotNull())
        .groupBy("year", *group)
        .agg(
            F.count(F.lit(1)).alias("n_songs"),
            F.avg(F.col("loudness").cast("double")).alias("avg_loudness"),
        )
    )


def sort_trend(trend: DataFrame) -> DataFrame:
    """The trend in ascending year order."""
    return trend.orderBy("year")


def loudness_by_year_and_mode(songs: DataFrame) -> DataFrame:
    """Mean loudness per known year for minor and major songs: year, mode_name, n_songs, avg_loudness."""
    return loudness_by_year_counted(label_mode(songs), "mode_name").select(
        "year", "mode_name", "n_songs", "avg_loudness"
    )


def tempo_bucket(tempo: Column) -> Column:
    return tempo_class(round_half_up(tempo))


def loudness_histogram(songs: DataFrame) -> DataFrame:
    """Songs per whole decibel for minor and major songs: mode_name, bucket, n_songs."""
    return (
        label_mode(songs)
        .where(F.col("loudness").isNotNull())
        .groupBy("mode_name", round_half_up(F.col("loudness")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def tempo_histogram(songs: DataFrame) -> DataFrame:
    """Songs per tempo class for minor and major songs: mode_name, bucket, n_songs."""
    return (
        label_mode(songs)
        .where(F.col("tempo").isNotNull())
        .groupBy("mode_name", tempo_bucket(F.col("tempo")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def _measures(songs: DataFrame) -> DataFrame:
    """One row per minor/major song and measure (loudness, tempo) whose value is known.

    Both histograms come from one scan: each song is turned into a loudness
    row and a tempo row, and a single aggregation counts them.
    """
    buckets = F.array(
        F.struct(F.lit("loudness").alias("measure"), round_half_up(F.col("loudness")).alias("bucket")),
        F.struct(F.lit("tempo").alias("measure"), tempo_bucket(F.col("tempo")).alias("bucket")),
    )
    return (
        label_mode(songs)
        .select("mode_name", F.inline(buckets))
        .where(F.col("bucket").isNotNull())
    )


def histograms(songs: DataFrame) -> DataFrame:
    """Both histograms in one pass: measure, mode_name, bucket, n_songs."""
    return (
        _measures(songs)
        .groupBy("measure", "mode_name", "bucket")
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def sort_histogram(hist: DataFrame) -> DataFrame:
    """Histogram rows ordered by measure, mode_name and numeric bucket."""
    return hist.orderBy("measure", "mode_name", "bucket")


def series_histograms(songs: DataFrame) -> DataFrame:
    """The four series MinorLoudness, MajorLoudness, MinorTempo, MajorTempo: series, bucket, n_songs."""
    series = F.concat(
        F.when(F.col("mode_name") == MINOR, F.lit("Minor")).otherwise(F.lit("Major")),
        F.initcap(F.col("measure")),
    )
    return (
        _measures(songs)
        .groupBy(series.alias("series"), "bucket")
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def export_histograms(series_hist: DataFrame, path: str) -> DataFrame:
    """Write each series as text lines 'bucket count', bucket ascending, and read them back.

    The output folder is replaced.  Each series goes to ``<path>/series=<Name>/``
    and is written by one task (a series has at most a few hundred buckets),
    so its lines are in one file in bucket order.  Returns series, bucket,
    n_songs as read back from the files.
    """
    (
        series_hist.repartition("series")
        .sortWithinPartitions("series", "bucket")
        .select("series", F.concat_ws(" ", F.col("bucket").cast("string"), F.col("n_songs").cast("string")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # series without songs must go, too
        .partitionBy("series")
        .text(path)
    )
    return read_series(series_hist.sparkSession, path)


def read_series(spark, path: str) -> DataFrame:
    """Read exported histogram series back as series, bucket, n_songs."""
    text = spark.read.text(path)
    parts = F.split(F.col("value"), " ", -1)
    return text.select(
        F.col("series").cast("string").alias("series"),
        parts[0].cast("int").alias("bucket"),
        parts[1].cast("long").alias("n_songs"),
    )


def round_measures(songs: DataFrame, *keys: str) -> DataFrame:
    """Loudness and tempo with their half-up rounded values: keys, loudness, tempo, loudness_round, tempo_round."""
    return songs.select(
        *keys,
        "loudness",
        "tempo",
        round_half_up(F.col("loudness")).alias("loudness_round"),
        round_half_up(F.col("tempo")).alias("tempo_round"),
    )


def tempo_classes(songs: DataFrame, *keys: str) -> DataFrame:
    """Songs with a known tempo and their class: keys, tempo, tempo_bpm, tempo_class."""
    bpm = round_half_up(F.col("tempo"))
    return songs.where(F.col("tempo").isNotNull()).select(
        *keys, "tempo", bpm.alias("tempo_bpm"), tempo_class(bpm).alias("tempo_class")
    )
