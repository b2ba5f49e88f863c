"""The whole jobs over a folder tree of song files built by the test."""

from __future__ import annotations

import math
import os

import pytest
from songdata import song_line, write_tree

from songlens.plans import jobs


def _tree(root: str) -> dict[str, list[str]]:
    files = {
        "A/B/one.tsv": [
            song_line(track_id="T1", year=1999, loudness=-10, mode=0, tempo=111, artist_terms="rock,pop", artist_terms_freq="0.5,1"),
            song_line(track_id="T2", year=1999, loudness=-5, mode=1, tempo=107.5, artist_terms="jazz", artist_terms_freq="1"),
            "",
            song_line(track_id="T3", year=0, loudness=-30, mode=0, tempo=59.5, artist_terms="grime", artist_terms_freq="1,2"),
        ],
        "two.tsv": [
            song_line(track_id="T4", year=2005, loudness="NaN", mode=1, tempo=300, artist_terms="rock,pop", artist_terms_freq="1"),
            song_line(53, track_id="short"),
            song_line(track_id="T5", year="", loudness=-4, mode=2, tempo="abc", artist_terms="folk", artist_terms_freq="x"),
            song_line(track_id="T1", year=1999, loudness=-10, mode=0, tempo=111, artist_terms="rock,pop", artist_terms_freq="0.5,1"),
        ],
    }
    write_tree(root, files)
    return files


def test_loudness_trend_job_and_its_set_aside_lines(spark, scratch):
    _tree(scratch)
    job = jobs.loudness_trend_job(spark, scratch)
    rows = [(r.year, r.avg_loudness) for r in job.result.collect()]
    assert rows[0] == (1999, pytest.approx(-25 / 3)) and rows[1][0] == 2005 and math.isnan(rows[1][1])
    aside = {(r.file_path, r.line_no): r.reason for r in job.set_aside().collect()}
    assert aside == {("A/B/one.tsv", 3): "empty", ("two.tsv", 2): "too_few_fields", ("two.tsv", 3): "bad_year"}


def test_strict_mode_fails_on_the_first_bad_line(spark, scratch):
    _tree(scratch)
    with pytest.raises(Exception, match="bad song line"):
        jobs.loudness_trend_job(spark, scratch, strict=True).result.collect()


def test_mode_histograms_job_writes_the_series(spark, scratch):
    _tree(os.path.join(scratch, "in"))
    job = jobs.mode_histograms_job(spark, os.path.join(scratch, "in"), out=os.path.join(scratch, "out"))
    got = sorted((r.series, r.bucket, r.n_songs) for r in job.result.collect())
    assert got == [
        ("MajorLoudness", -5, 1), ("MajorLoudness", 0, 1),
        ("MajorTempo", 110, 1), ("MajorTempo", 270, 1),
        ("MinorLoudness", -30, 1), ("MinorLoudness", -10, 2),
        ("MinorTempo", 66, 1), ("MinorTempo", 124, 2),
    ]
    aside = {(r.file_path, r.line_no): r.reason for r in job.set_aside().collect()}
    assert aside[("two.tsv", 3)] == "bad_tempo" and ("A/B/one.tsv", 1) not in aside


def test_genre_crossover_job(spark, scratch):
    _tree(scratch)
    job = jobs.genre_crossover_job(spark, scratch)
    cells = {(r.primary_genre, r.secondary_genre): (r.n_songs, r.total, r.pct) for r in job.result.collect()}
    assert len(cells) == 256
    assert cells[("POP", "ROCK")] == (2, 2, 100.0) and cells[("JAZZ", "OTHER")] == (1, 1, 100.0)
    assert cells[("ROCK", "ROCK")] == (0, 0, 100.0)
    assert {r.reason for r in job.set_aside().collect()} == {"empty", "too_few_fields", "too_few_freqs", "bad_freq"}
    table = job.extra["table"].collect()
    assert table[1].primary_genre == "POP" and table[1].ROCK == "100.00"


def test_genre_labels_job_writes_labels_with_line_numbers(spark, scratch):
    _tree(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    job = jobs.genre_labels_job(spark, os.path.join(scratch, "in"), out=out)
    labels = sorted((r.file_path, r.line_no, r.track_id, r.primary_genre, r.secondary_genre) for r in job.result.collect())
    assert labels == [
        ("A/B/one.tsv", 1, "T1", "POP", "ROCK"),
        ("A/B/one.tsv", 2, "T2", "JAZZ", "OTHER"),
        ("A/B/one.tsv", 4, "T3", "HIP_HOP", "OTHER"),
        ("two.tsv", 4, "T1", "POP", "ROCK"),
    ]
    assert spark.read.parquet(os.path.join(out, "set_aside")).count() == 4


def test_song_ingest_job_types_fields_and_rerun_replaces(spark, scratch):
    files = _tree(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    first_count = jobs.song_ingest_job(spark, os.path.join(scratch, "in"), out=out).result.count()
    second = jobs.song_ingest_job(spark, os.path.join(scratch, "in"), out=out).result
    assert first_count == second.count() == 6
    rows = {(r.file_path, r.line_no): r for r in second.collect()}
    t1 = rows[("A/B/one.tsv", 1)]
    assert (t1.track_id, t1.year, t1.loudness, t1.tempo, t1.artist_terms, t1.artist_terms_freq) == (
        "T1", 1999, -10.0, 111.0, ["rock", "pop"], [0.5, 1.0]
    )
    t5 = rows[("two.tsv", 3)]
    assert t5.year is None and t5.tempo is None and t5.artist_terms_freq is None and t5.mode == 2
    quarantine = sorted((r.file_path, r.line_no, r.reason) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert quarantine == [("A/B/one.tsv", 3, "empty"), ("two.tsv", 2, "too_few_fields")]
    assert sum(len(v) for v in files.values()) == 8


def test_float32_loudness_trend_uses_float32_sums(spark, scratch):
    write_tree(scratch, {"f.tsv": [song_line(year=2000, loudness=v) for v in ("0.1", "0.2", "0.3")]})
    row = jobs.float32_loudness_trend(spark, scratch).first()
    import numpy as np

    expected_sum = np.float32(np.float32(np.float32(0.1) + np.float32(0.2)) + np.float32(0.3))
    assert row.n_songs == 3 and row.sum_loudness == pytest.approx(float(expected_sum), abs=0)
    assert row.avg_loudness == pytest.approx(float(np.float32(expected_sum / np.float32(3))), abs=0)
