"""How corrections of the song corpus change the results of the three analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens import lexicon as lx
from songlens.operators import audio, crossover, genres
from songlens.operators.deliveries import PLACE, lines_in_force
from songlens.plans.songs import line_numbers, line_terms
from songlens.runtime import store

RESULT = ("analysis", "series", "item")


def analysis_results(numbers: DataFrame, labels: DataFrame) -> DataFrame:
    """The results of all three analyses in one list: analysis, series, item, value.

    ``numbers`` has year, mode, loudness and tempo of the songs, ``labels`` their primary and secondary genres.
    """
    row = lambda analysis, series, item, value: (
        F.lit(analysis).alias("analysis"), series.alias("series"), item.cast("string").alias("item"), value.cast("double").alias("value")
    )
    matrix = crossover.crossover_matrix(crossover.genre_pair_counts(labels))
    parts = [
        audio.loudness_by_year(numbers).select(*row("loudness_trend", F.lit(""), F.col("year"), F.col("avg_loudness"))),
        audio.series_histograms(numbers).select(*row("mode_histograms", F.col("series"), F.col("bucket"), F.col("n_songs"))),
        matrix.select(*row("genre_crossover", F.col("primary_genre"), F.col("secondary_genre"), F.col("pct"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def results_revision(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Each result of the analyses over all delivered lines (before) and over the corpus in force (after).

    Columns: analysis (loudness_trend, mode_histograms, genre_crossover), series (of the
    histogram, or the primary genre), item (year, bucket or secondary genre), before and after: mean
    loudness, songs or percentage, null where that side has no such row.  Unchanged results are listed, too.

    Lines are typed and classified once.  Both sides then count the same stored songs.
    """
    in_force = store(lines_in_force(deliveries, lines)).withColumn("kept", F.lit(True))
    mark = lambda songs: songs.join(in_force, list(PLACE), "left").drop(*PLACE)
    numbers = store(mark(line_numbers(lines, *PLACE)))
    songs = mark(line_terms(lines, *PLACE))
    labels = store(genres.classify(songs, lx.default_lexicon(lines.sparkSession), ["kept"]))
    before = analysis_results(numbers, labels).withColumnRenamed("value", "before")
    after = analysis_results(numbers.where("kept"), labels.where("kept")).withColumnRenamed("value", "after")
    return before.join(after, list(RESULT), "full").select(*RESULT, "before", "after")
