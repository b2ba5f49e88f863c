"""How minor songs differ from major ones, and how fast songs got louder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.operators.audio import known_year
from songlens.runtime import literal_table

MEASURES = ("loudness", "tempo")
WIDEST = 1000  # values beyond it share the outermost slices


def _finite(value):
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def mode_comparison(songs: DataFrame) -> DataFrame:
    """Loudness and tempo of minor (mode 0) against major (mode 1) songs, a row per measure.

    Columns: measure, n_minor, n_major, mean_minor, mean_major, sd_minor, sd_major
    (sample standard deviation) and max_gap, the largest difference between the shares of minor
    and major songs at or below any value.  Missing, NaN and infinite values are left out.

    Songs are counted by value first.  Running totals go over whole-number slices of
    the values and then within each slice, so no task orders all values.
    """
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    values = songs.where(F.col("mode").isin(0, 1)).select("mode", each.alias("m")).select("mode", "m.*").where(_finite(F.col("value")))
    of = lambda mode: F.when(F.col("mode") == mode, F.col("value"))
    figures = values.groupBy("measure").agg(
        F.count(of(0)).alias("n_minor"),
        F.count(of(1)).alias("n_major"),
        F.avg(of(0)).alias("mean_minor"),
        F.avg(of(1)).alias("mean_major"),
        F.stddev_samp(of(0)).alias("sd_minor"),
        F.stddev_samp(of(1)).alias("sd_major"),
    )
    slice_of = F.floor(F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), F.col("value"))))
    counted = values.groupBy("measure", slice_of.alias("slice"), "value").agg(
        F.count(of(0)).alias("minor"), F.count(of(1)).alias("major")
    )
    sums = counted.groupBy("measure", "slice").agg(F.sum("minor").alias("minor"), F.sum("major").alias("major"))
    earlier = Window.partitionBy("measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "measure", "slice", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_before") for m in ("minor", "major")]
    )
    up_to = Window.partitionBy("measure", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select("measure", "slice", *[F.sum(m).over(up_to).alias(m) for m in ("minor", "major")])
    share = lambda m: (F.col(f"{m}_before") + F.col(m)) / F.nullif(F.col(f"n_{m}"), F.lit(0))
    gaps = (
        running.join(before, ["measure", "slice"])
        .join(figures.select("measure", "n_minor", "n_major"), "measure")
        .groupBy("measure")
        .agg(F.max(F.abs(share("minor") - share("major"))).alias("max_gap"))
    )
    measures = literal_table(songs.sparkSession, [(m,) for m in MEASURES], ("measure",))
    return measures.join(figures, "measure", "left").join(gaps, "measure", "left").fillna(0, ["n_minor", "n_major"])


def loudness_growth(labelled: DataFrame) -> DataFrame:
    """Decibels per year by which songs got louder, per primary genre and for 'ALL' together.

    ``labelled`` has year, loudness and primary_genre.  Columns: genre, n_songs, n_years,
    db_per_year (slope of the least-squares line through all songs) and fit
    (share of the loudness variance it explains).  Both are null when all songs have the same
    year; fit also when all have the same loudness.
    """
    loudness, year = F.col("loudness").cast("double"), F.col("year").cast("double")
    songs = known_year(labelled).where(_finite(F.col("loudness")))
    lines = songs.rollup("primary_genre").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.count_distinct("year").alias("n_years"),
        F.regr_slope(loudness, year).alias("slope"),
        F.regr_r2(loudness, year).alias("r2"),
        (F.min("loudness") < F.max("loudness")).alias("varies"),
    )
    several = F.col("n_years") > 1
    return lines.select(
        F.coalesce("primary_genre", F.lit("ALL")).alias("genre"),
        "n_songs",
        "n_years",
        F.when(several, F.col("slope")).alias("db_per_year"),
        F.when(several & F.col("varies"), F.least(F.col("r2"), F.lit(1.0))).alias("fit"),
    )


def loudness_mix_effect(labelled: DataFrame) -> DataFrame:
    """How much of each year's change in mean loudness comes from louder genres, and how much from other genres.

    ``labelled`` has year, loudness and primary_genre.  Each year is compared with the last earlier one that has songs:
    year, previous_year, n_songs (of year), change (in mean loudness), louder (genres at average shares, each
    with its change in mean loudness) and mix (genres at average loudness, each with its change in share).
    louder and mix add up to change.  A genre without songs in one of the years keeps the other year's loudness.
    """
    songs = known_year(labelled).where(_finite(F.col("loudness")))
    by_genre = songs.groupBy("year", "primary_genre").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("loudness").cast("double")).alias("mean"))
    shares = by_genre.withColumn("total", F.sum("n").over(Window.partitionBy("year"))).withColumn("share", F.col("n") / F.col("total"))
    in_order = Window.orderBy("year")  # one row per year
    years = by_genre.select("year").distinct().select("year", F.lead("year").over(in_order).alias("next_year"), F.lag("year").over(in_order).alias("previous_year"))
    side = F.struct("share", "mean")
    none = F.lit(None).cast("struct<share: double, mean: double>")
    both = shares.join(years, "year").select("primary_genre", F.inline(F.array(
        F.struct("year", "previous_year", F.col("total").alias("n_songs"), side.alias("now"), none.alias("then")),
        F.struct(F.col("next_year").alias("year"), F.col("year").alias("previous_year"), F.lit(None).cast("bigint").alias("n_songs"), none.alias("now"), side.alias("then")),
    )))
    paired = both.where(F.col("year").isNotNull() & F.col("previous_year").isNotNull()).groupBy("year", "previous_year", "primary_genre").agg(
        F.max("n_songs").alias("n_songs"), F.max("now").alias("now"), F.max("then").alias("then")
    )
    share = {x: F.coalesce(F.col(f"{x}.share"), F.lit(0.0)) for x in ("now", "then")}
    mean = {"now": F.coalesce("now.mean", "then.mean"), "then": F.coalesce("then.mean", "now.mean")}
    return paired.groupBy("year", "previous_year").agg(
        F.max("n_songs").alias("n_songs"),
        F.sum(share["now"] * mean["now"] - share["then"] * mean["then"]).alias("change"),
        F.sum((share["now"] + share["then"]) / 2 * (mean["now"] - mean["then"])).alias("louder"),
        F.sum((share["now"] - share["then"]) * (mean["now"] + mean["then"]) / 2).alias("mix"),
    )
