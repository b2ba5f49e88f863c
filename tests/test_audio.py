"""Loudness trend and minor/major histograms on hand-derived cases."""

from __future__ import annotations

import glob
import math
import os

from songlens.operators import audio


def test_loudness_trend(spark):
    rows = [(1999, -10.0), (1999, -5.0), (2005, -4.25), (0, -30.0), (-1, -2.0), (2010, float("nan")), (2010, -3.0), (None, -1.0), (2011, None)]
    songs = spark.createDataFrame(rows, "year int, loudness float")
    got = [(r.year, r.avg_loudness) for r in audio.sort_trend(audio.loudness_by_year(songs)).collect()]
    assert got[:3] == [(-1, -2.0), (1999, -7.5), (2005, -4.25)]
    assert got[3][0] == 2010 and math.isnan(got[3][1]) and len(got) == 4


def _mode_songs(spark):
    rows = [(0, -7.5, 111.0), (0, -7.25, 120.0), (0, -7.75, 59.5), (1, -0.5, 200.0), (1, -12.0, 107.5), (1, -12.5, 300.0), (2, -5.0, 100.0), (None, -5.0, 100.0)]
    return spark.createDataFrame(rows, "mode int, loudness float, tempo float")


EXPECTED_SERIES = {
    "MinorLoudness": [(-8, 1), (-7, 2)],
    "MajorLoudness": [(-12, 2), (0, 1)],
    "MinorTempo": [(66, 1), (124, 2)],
    "MajorTempo": [(110, 1), (270, 2)],
}


def test_series_histograms(spark):
    got = {}
    for r in audio.series_histograms(_mode_songs(spark)).collect():
        got.setdefault(r.series, []).append((r.bucket, r.n_songs))
    assert {k: sorted(v) for k, v in got.items()} == EXPECTED_SERIES


def test_sorted_histograms_in_one_pass(spark):
    rows = [(r.measure, r.mode_name, r.bucket, r.n_songs) for r in audio.sort_histogram(audio.histograms(_mode_songs(spark))).collect()]
    assert rows == [
        ("loudness", "major", -12, 2), ("loudness", "major", 0, 1), ("loudness", "minor", -8, 1), ("loudness", "minor", -7, 2),
        ("tempo", "major", 110, 1), ("tempo", "major", 270, 2), ("tempo", "minor", 66, 1), ("tempo", "minor", 124, 2),
    ]


def test_export_writes_sorted_text_per_series_and_replaces_old_output(spark, scratch):
    out = os.path.join(scratch, "series")
    audio.export_histograms(audio.series_histograms(_mode_songs(spark)), out)
    only_minor = _mode_songs(spark).where("mode = 0")
    back = audio.export_histograms(audio.series_histograms(only_minor), out)
    assert sorted({r.series for r in back.collect()}) == ["MinorLoudness", "MinorTempo"]
    for series in ("MinorLoudness", "MinorTempo"):
        files = glob.glob(os.path.join(out, f"series={series}", "part-*"))
        text = "".join(open(f).read() for f in sorted(files) if os.path.getsize(f))
        assert text == "".join(f"{b} {n}\n" for b, n in EXPECTED_SERIES[series])


def test_tempo_classes_and_rounding_keep_nulls(spark):
    songs = spark.createDataFrame([("a", None, None), ("b", -0.5, 107.5)], "track_id string, loudness float, tempo float")
    rounded = {r.track_id: (r.loudness_round, r.tempo_round) for r in audio.round_measures(songs, "track_id").collect()}
    assert rounded == {"a": (None, None), "b": (0, 108)}
    classes = [(r.track_id, r.tempo_bpm, r.tempo_class) for r in audio.tempo_classes(songs, "track_id").collect()]
    assert classes == [("b", 108, 110)]


def test_export_replaces_every_series_under_dynamic_overwrite(spark, scratch):
    old = spark.createDataFrame([("MinorTempo", 66, 1), ("MajorTempo", 66, 1)], "series string, bucket int, n_songs long")
    new = old.where("series = 'MajorTempo'")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        audio.export_histograms(old, scratch)
        assert [r.series for r in audio.export_histograms(new, scratch).collect()] == ["MajorTempo"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
