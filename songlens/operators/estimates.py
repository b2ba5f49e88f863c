"""Estimating the release years that songs lack from their other fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARLIEST, LATEST = 1900, 2100
# What the year suggested by a song's loudness weighs, against 1 for each other song of its artist.
LINE_WEIGHT = 0.2
LIMITS = ("lowest", "lowest_left", "highest", "highest_left")

_SUMS = {"n": "n", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}


def _sums(of: str) -> list[Column]:
    """Sums over the songs with a known year, from which means and lines follow."""
    names = _SUMS if of == "all" else ("n", "y")
    return [F.coalesce(F.sum(F.expr(_SUMS[name])), F.lit(0.0)).alias(f"{of}_{name}") for name in names]


def estimate_years(songs: DataFrame) -> DataFrame:
    """An estimated release year for every song: track_id, known_year, year_estimate.

    ``songs`` has a row per track_id, with artist_id, year and loudness.  A year counts as known from 1900 to 2100.
    The estimate is the mean year of the artist's other songs, together with a fifth of a vote for the
    year that the song's loudness suggests: its place on the line of year over loudness through all
    other songs.  All sums leave the song itself out, so its own year has no influence.

    Estimates stay between the lowest and highest year of the other songs, and are null without any.
    Songs without a usable loudness count as average in it; those without an artist_id have no other songs.
    """
    loudness, year = F.col("loudness").cast("double"), F.col("year")
    finite = (F.abs(loudness) < float("inf")) & ~F.isnan(loudness)
    known = F.when(year.between(EARLIEST, LATEST), year)
    rows = songs.select("track_id", F.nullif("artist_id", F.lit("")).alias("artist_id"), known.alias("known_year"), F.when(finite, loudness).alias("loud"))
    average = rows.agg(F.coalesce(F.avg("loud"), F.lit(0.0)).alias("average"))
    # Years are counted from the middle of the range, which keeps the sums exact.
    middle = (EARLIEST + LATEST) / 2
    rows = rows.crossJoin(F.broadcast(average)).select(
        "track_id",
        "artist_id",
        "known_year",
        F.col("known_year").isNotNull().cast("double").alias("n"),
        F.when(F.col("known_year").isNotNull(), F.coalesce(F.col("loud") - F.col("average"), F.lit(0.0))).otherwise(0.0).alias("x"),
        F.coalesce(F.col("loud") - F.col("average"), F.lit(0.0)).alias("own_x"),
        F.coalesce(F.col("known_year") - middle, F.lit(0.0)).alias("y"),
    )
    of_artist = rows.where(F.col("artist_id").isNotNull() & (F.col("n") > 0)).groupBy("artist_id").agg(*_sums("artist"))
    # One row per year, so at most 201.
    years = rows.where(F.col("n") > 0).groupBy("known_year").count()
    years = years.agg(F.array_sort(F.collect_list(F.struct("known_year", "count"))).alias("years"))
    at = lambda place: F.try_element_at("years", F.lit(place))
    limits = []
    for name, end, inner in (("lowest", 1, 2), ("highest", -1, -2)):
        alone = F.when(at(end)["count"] == 1, at(inner)["known_year"]).otherwise(at(end)["known_year"])
        limits += [at(end)["known_year"].alias(name), alone.alias(f"{name}_left")]  # the latter for a song of that year
    everything = rows.agg(*_sums("all")).crossJoin(years.select(*limits))
    joined = rows.join(of_artist, "artist_id", "left").crossJoin(F.broadcast(everything))
    without = lambda of, name: F.coalesce(F.col(f"{of}_{name}"), F.lit(0.0)) - F.when(
        F.lit(of == "all") | F.col("artist_id").isNotNull(), F.expr(_SUMS[name])
    ).otherwise(0.0)
    others = joined.select(
        "track_id", "known_year", "own_x", *LIMITS, *[without("all", name).alias(f"all_{name}") for name in _SUMS],
        *[without("artist", name).alias(f"artist_{name}") for name in ("n", "y")],
    )
    spread = F.col("all_n") * F.col("all_xx") - F.col("all_x") * F.col("all_x")
    tilt = (F.col("all_n") * F.col("all_xy") - F.col("all_x") * F.col("all_y")) / spread
    lined = others.withColumn("slope", F.when(spread > 1e-6 * F.col("all_n"), tilt).otherwise(0.0))
    lined = lined.withColumn("start", (F.col("all_y") - F.col("slope") * F.col("all_x")) / F.nullif("all_n", F.lit(0.0)))
    on_line = F.col("start") + F.col("slope") * F.col("own_x")
    estimate = middle + (F.col("artist_y") + LINE_WEIGHT * on_line) / (F.col("artist_n") + LINE_WEIGHT)
    limit = lambda name: F.when(F.col("known_year") == F.col(name), F.col(f"{name}_left")).otherwise(F.col(name)).cast("double")
    within = F.when(estimate.isNotNull(), F.greatest(limit("lowest"), F.least(limit("highest"), estimate)))
    return lined.select("track_id", "known_year", within.alias("year_estimate"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """How far estimates lie from known years: n_songs, root_mean_square and mean_difference, in one row."""
    gap = F.col("year_estimate") - F.col("known_year")
    return estimates.where(gap.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_songs"), F.sqrt(F.avg(gap * gap)).alias("root_mean_square"), F.avg(gap).alias("mean_difference")
    )
