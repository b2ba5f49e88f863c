"""Genre crossover: how the songs of each primary genre split over secondary genres.

All tables here are at most 16 x 16 = 256 rows once the songs are counted, so
the joins after the counting aggregation broadcast their small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlens.lexicon import GENRES
from songlens.runtime import literal_table


def genre_pair_counts(classified: DataFrame) -> DataFrame:
    """Songs per (primary_genre, secondary_genre) pair seen: primary_genre, secondary_genre, n_songs."""
    return classified.groupBy("primary_genre", "secondary_genre").agg(F.count(F.lit(1)).alias("n_songs"))


def genre_totals(classified: DataFrame) -> DataFrame:
    """Songs per primary genre seen: primary_genre, n_songs."""
    return classified.groupBy("primary_genre").agg(F.count(F.lit(1)).alias("n_songs"))


def crossover_share(pair_counts: DataFrame) -> DataFrame:
    """Each seen pair's count as a percentage of its primary genre's songs.

    Columns: primary_genre, secondary_genre, n_songs, total, pct (double).
    """
    by_primary = Window.partitionBy("primary_genre")
    total = F.sum("n_songs").over(by_primary)
    return pair_counts.select(
        "primary_genre",
        "secondary_genre",
        "n_songs",
        total.alias("total"),
        (F.col("n_songs") * F.lit(100.0) / total).alias("pct"),
    )


def genre_grid(spark: SparkSession) -> DataFrame:
    """All 256 ordered genre pairs with their genre ordinals."""
    rows = [(p, s, i, j) for i, p in enumerate(GENRES) for j, s in enumerate(GENRES)]
    return literal_table(spark, rows, ("primary_genre", "secondary_genre", "primary_ord", "secondary_ord"))


def densify_pairs(pair_counts: DataFrame) -> DataFrame:
    """All 256 genre pairs with their song counts, 0 for pairs never seen."""
    grid = genre_grid(pair_counts.sparkSession)
    counts = F.broadcast(pair_counts.select("primary_genre", "secondary_genre", "n_songs"))
    return grid.join(counts, ["primary_genre", "secondary_genre"], "left").select(
        "primary_genre",
        "secondary_genre",
        F.coalesce(F.col("n_songs"), F.lit(0)).cast("long").alias("n_songs"),
        "primary_ord",
        "secondary_ord",
    )


def crossover_matrix(pair_counts: DataFrame) -> DataFrame:
    """The 16 x 16 crossover matrix from pair counts.

    Columns: primary_genre, secondary_genre, n_songs, total (songs with that
    primary, 0 if none), pct: 100 on the diagonal, even without songs; else
    100 * n_songs / total, and 0 where n_songs is 0.
    """
    dense = densify_pairs(pair_counts)
    by_primary = Window.partitionBy("primary_genre")
    total = F.sum("n_songs").over(by_primary)
    pct = (
        F.when(F.col("primary_genre") == F.col("secondary_genre"), F.lit(100.0))
        .when(F.col("n_songs") == 0, F.lit(0.0))
        .otherwise(F.col("n_songs") * F.lit(100.0) / F.col("total"))
    )
    with_total = dense.withColumn("total", total.cast("long"))
    return with_total.select(
        "primary_genre", "secondary_genre", "n_songs", "total", pct.alias("pct"), "primary_ord", "secondary_ord"
    )


def matrix_columns(matrix: DataFrame) -> DataFrame:
    """The matrix without its ordinal helper columns."""
    return matrix.select("primary_genre", "secondary_genre", "n_songs", "total", "pct")


def cell_text(n_songs: str = "n_songs", total: str = "total"):
    """A matrix cell as text with two decimals, halves rounded up, in exact integer arithmetic.

    h = (20000 * n + total) div (2 * total) hundredths, written as h div 100,
    a point and h mod 100 in two digits; '100.00' on the diagonal and '0.00'
    where there are no songs.
    """
    h = F.expr(f"(20000 * {n_songs} + {total}) div (2 * {total})")
    text = F.concat(
        F.floor(h / F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((h % F.lit(100)).cast("string"), 2, "0"),
    )
    return (
        F.when(F.col("primary_genre") == F.col("secondary_genre"), F.lit("100.00"))
        .when(F.col(n_songs) == 0, F.lit("0.00"))
        .otherwise(text)
    )


def crossover_table(matrix: DataFrame) -> DataFrame:
    """Wide report: one row per primary genre in genre order, one text column per secondary genre."""
    cells = matrix.select(
        "primary_genre",
        "primary_ord",
        "secondary_genre",
        cell_text().alias("cell"),
    )
    wide = cells.groupBy("primary_ord", "primary_genre").pivot("secondary_genre", list(GENRES)).agg(
        F.first("cell")
    )
    return wide.orderBy("primary_ord").select("primary_genre", *GENRES)


def genre_share(classified: DataFrame) -> DataFrame:
    """Songs and share of all songs per primary genre, all 16 genres: primary_genre, n_songs, share."""
    spark = classified.sparkSession
    counts = F.broadcast(genre_totals(classified))
    genres = literal_table(spark, list(enumerate(GENRES)), ("genre_ord", "primary_genre"))
    dense = genres.join(counts, "primary_genre", "left").select(
        "genre_ord", "primary_genre", F.coalesce(F.col("n_songs"), F.lit(0)).cast("long").alias("n_songs")
    )
    everything = F.sum("n_songs").over(Window.partitionBy(F.lit(1)))
    return dense.select(
        "primary_genre",
        "n_songs",
        F.coalesce(F.try_divide(F.col("n_songs"), everything), F.lit(0.0)).alias("share"),
    )


def share_within(counts: DataFrame, group: str) -> DataFrame:
    """Add share = n_songs divided by the songs of the same ``group`` value."""
    return counts.withColumn("share", F.col("n_songs") / F.sum("n_songs").over(Window.partitionBy(group)))
