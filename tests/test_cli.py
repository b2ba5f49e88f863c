"""The command-line entry on a small folder of song files."""

from __future__ import annotations

import os

from songdata import song_line, write_tree

from songlens.__main__ import main


def _inbox(root: str) -> str:
    inbox = os.path.join(root, "in")
    write_tree(inbox, {"a/x.tsv": [
        song_line(track_id="T1", year=1999, loudness=-5, mode=0, tempo=100, artist_terms="rock,pop", artist_terms_freq="0.5,1"),
        "",
        song_line(track_id="T2", year=2001, loudness=-7, mode=1, tempo=130, artist_terms="jazz", artist_terms_freq="1"),
    ]})
    return inbox


def test_batch_jobs_write_results_and_set_aside_lines(spark, scratch):
    inbox = _inbox(scratch)
    assert main(["trend", inbox, os.path.join(scratch, "trend")]) == 0
    trend = sorted((r.year, r.avg_loudness) for r in spark.read.parquet(os.path.join(scratch, "trend", "trend")).collect())
    assert trend == [(1999, -5.0), (2001, -7.0)]
    aside = spark.read.parquet(os.path.join(scratch, "trend", "set_aside")).collect()
    assert [(r.file_path, r.line_no, r.reason) for r in aside] == [("a/x.tsv", 2, "empty")]
    assert main(["genres", inbox, os.path.join(scratch, "genres")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "genres", "matrix")).count() == 256
    assert main(["modes", inbox, os.path.join(scratch, "modes")]) == 0
    assert os.path.isdir(os.path.join(scratch, "modes", "series", "series=MinorTempo"))


def test_stream_once(spark, scratch):
    inbox = _inbox(scratch)
    out, checkpoint = os.path.join(scratch, "labels"), os.path.join(scratch, "checkpoint")
    assert main(["stream-labels", inbox, out, checkpoint, "--once"]) == 0
    labels = {r.track_id: r.primary_genre for r in spark.read.parquet(os.path.join(out, "labels")).collect()}
    assert labels == {"T1": "POP", "T2": "JAZZ"}
