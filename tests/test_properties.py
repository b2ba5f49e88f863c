"""Properties that hold for any input, checked on the sf0.01 tables."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from songlens import lexicon as lx
from songlens.operators import audio, crossover, genres
from songlens.plans import queries
from songlens.plans.songs import LINE_KEYS, line_terms, track_terms
from songlens.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def _lexicon(spark):
    return lx.default_lexicon(spark)


def test_duplicating_the_input_doubles_every_count(spark, folder):
    tracks = track_terms(read_table(spark, folder, "tracks"))
    once = crossover.genre_pair_counts(genres.classify(tracks, _lexicon(spark), ["track_id"]))
    twice = crossover.genre_pair_counts(genres.classify(tracks.unionByName(tracks), _lexicon(spark), ["track_id"]))
    doubled = {(r.primary_genre, r.secondary_genre): 2 * r.n_songs for r in once.collect()}
    assert {(r.primary_genre, r.secondary_genre): r.n_songs for r in twice.collect()} == doubled


def test_repartitioning_changes_no_classification(spark, folder):
    lines = read_table(spark, folder, "song_lines")
    keys = [*LINE_KEYS, "track_id"]
    a = genres.classify(line_terms(lines, *LINE_KEYS), _lexicon(spark), keys)
    b = genres.classify(line_terms(lines.repartition(7, "line"), *LINE_KEYS), _lexicon(spark), keys)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(a) == rows(b)


def test_histogram_counts_add_up_to_minor_and_major_songs(spark, folder):
    tracks = read_table(spark, folder, "tracks")
    n_songs = tracks.where(F.col("mode").isin(0, 1) & F.col("loudness").isNotNull()).count()
    assert audio.loudness_histogram(tracks).agg(F.sum("n_songs")).first()[0] == n_songs


def test_pair_counts_add_up_to_classified_songs(spark, folder):
    labels = queries.secondary_genre(spark, folder)
    assert queries.genre_pair_counts(spark, folder).agg(F.sum("n_songs")).first()[0] == labels.count()


def test_populated_rows_of_the_matrix_add_up_to_100(spark, folder):
    matrix = queries.crossover_matrix(spark, folder)
    sums = (
        matrix.where((F.col("primary_genre") != F.col("secondary_genre")) & (F.col("total") > 0) & (F.col("primary_genre") != "OTHER"))
        .groupBy("primary_genre")
        .agg(F.sum("pct").alias("s"))
        .collect()
    )
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)


@pytest.mark.parametrize(
    "name,table",
    [
        ("loudness_by_year", "tracks"),
        ("sort_histogram", "tracks"),
        ("crossover_matrix", "tracks"),
        ("crossover_table", "tracks"),
        ("genre_share", "song_lines"),
        ("bad_line_summary", "song_lines"),
    ],
)
def test_analysis_plans_scan_once_and_stay_in_the_jvm(spark, folder, name, table):
    plan = _plan(getattr(queries, name)(spark, folder))
    assert plan.count(f"{table}.parquet]") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scans_read_only_the_columns_they_use(spark, folder):
    plan = _plan(queries.loudness_by_year(spark, folder))
    assert "ReadSchema: struct<loudness:float,year:int>" in plan
    assert "PushedFilters: [IsNotNull(year), Not(EqualTo(year,0)), IsNotNull(loudness)]" in plan
