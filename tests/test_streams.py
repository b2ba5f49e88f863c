"""Streams over landing song files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import math
import os
import shutil

from songdata import song_line, write_tree

from songlens.operators.audio import read_series
from songlens.plans import jobs
from songlens.streaming import song_streams

WAVES = [
    {"a/one.tsv": [song_line(track_id="T1", year=1999, loudness=-10, mode=0, tempo=111, artist_terms="rock,pop", artist_terms_freq="0.5,1"), ""]},
    {"b/c/two.tsv": [song_line(track_id="T2", year=2001, loudness=-4, mode=1, tempo=80, artist_terms="jazz", artist_terms_freq="1")] * 2},
    {
        "three.tsv": [song_line(53, track_id="short"), song_line(track_id="T3", year=1999, loudness=-6, mode=1, tempo=200, artist_terms="grime", artist_terms_freq="1")],
        "a/one-resend.tsv": [song_line(track_id="T1", year=1999, loudness=-10, mode=0, tempo=111, artist_terms="rock,pop", artist_terms_freq="0.5,1"), ""],
    },
]


def _land_in_waves(spark, scratch, start):
    """Land each wave in the watched folder and run the stream until caught up; restart for every wave."""
    staging, watched = os.path.join(scratch, "staging"), os.path.join(scratch, "watched")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    os.makedirs(watched)
    for i, wave in enumerate(WAVES):
        write_tree(os.path.join(staging, str(i)), wave)
        for rel in wave:
            target = os.path.join(watched, rel)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            shutil.copyfile(os.path.join(staging, str(i), rel), target + ".part")
            os.rename(target + ".part", target)
        query = start(spark, watched, out, checkpoint)
        query.awaitTermination()
    # A restart with nothing new must not repeat anything.
    start(spark, watched, out, checkpoint).awaitTermination()
    return watched, out


def _rows(df, *cols):
    return sorted(tuple(getattr(r, c) for c in cols) for r in df.collect())


def test_song_ingest_stream_equals_the_batch_job(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.song_ingest_stream)
    batch = jobs.song_ingest_job(spark, watched).result
    keys = ("file_path", "line_no", "track_id", "year", "loudness", "artist_terms")
    assert _rows(spark.read.parquet(os.path.join(out, "songs")), *keys) == _rows(batch, *keys)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 3


def test_loudness_trend_stream_equals_the_batch_job(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.loudness_trend_stream)
    streamed = dict(_rows(spark.read.parquet(out), "year", "avg_loudness"))
    batch = dict(_rows(jobs.loudness_trend_job(spark, watched).result, "year", "avg_loudness"))
    assert streamed.keys() == batch.keys() and all(math.isclose(streamed[k], batch[k]) for k in batch)


def test_mode_histograms_stream_equals_the_batch_job(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.mode_histograms_stream)
    batch = jobs.mode_histograms_job(spark, watched).result
    assert _rows(read_series(spark, out), "series", "bucket", "n_songs") == _rows(batch, "series", "bucket", "n_songs")


def test_genre_crossover_stream_equals_the_batch_job(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.genre_crossover_stream)
    cols = ("primary_genre", "secondary_genre", "n_songs", "total", "pct")
    streamed = _rows(spark.read.parquet(os.path.join(out, "matrix")), *cols)
    assert len(streamed) == 256
    assert streamed == _rows(jobs.genre_crossover_job(spark, watched).result, *cols)


def test_genre_labels_stream_equals_the_batch_job(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.genre_labels_stream)
    cols = ("file_path", "line_no", "track_id", "primary_genre", "secondary_genre")
    streamed = _rows(spark.read.parquet(os.path.join(out, "labels")), *cols)
    assert streamed == _rows(jobs.genre_labels_job(spark, watched).result, *cols)
    assert len(streamed) == 5


def test_labels_stream_with_one_file_per_batch(spark, scratch):
    write_tree(os.path.join(scratch, "in"), {**WAVES[0], **WAVES[1]})
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    song_streams.genre_labels_stream(
        spark, os.path.join(scratch, "in"), out, checkpoint, max_files_per_trigger=1
    ).awaitTermination()
    labels = spark.read.parquet(os.path.join(out, "labels"))
    assert labels.count() == 3
    assert labels.select("batch_id").distinct().count() == 2


def _replay_last_batch(checkpoint: str) -> None:
    """Make the last batch look uncommitted, as after a crash between writing output and committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_neither_lose_nor_repeat_rows(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.genre_labels_stream)
    before = _rows(spark.read.parquet(os.path.join(out, "labels")), "file_path", "line_no", "primary_genre")
    _replay_last_batch(os.path.join(scratch, "checkpoint"))
    song_streams.genre_labels_stream(spark, watched, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    after = _rows(spark.read.parquet(os.path.join(out, "labels")), "file_path", "line_no", "primary_genre")
    assert after == before and len(after) == 5


def test_replayed_batch_does_not_count_twice_in_the_running_matrix(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.genre_crossover_stream)
    cols = ("primary_genre", "secondary_genre", "n_songs", "total", "pct")
    before = _rows(spark.read.parquet(os.path.join(out, "matrix")), *cols)
    _replay_last_batch(os.path.join(scratch, "checkpoint"))
    song_streams.genre_crossover_stream(spark, watched, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert _rows(spark.read.parquet(os.path.join(out, "matrix")), *cols) == before


def test_replayed_batch_keeps_the_trend_state_right(spark, scratch):
    watched, out = _land_in_waves(spark, scratch, song_streams.loudness_trend_stream)
    before = _rows(spark.read.parquet(out), "year", "avg_loudness")
    _replay_last_batch(os.path.join(scratch, "checkpoint"))
    song_streams.loudness_trend_stream(spark, watched, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert _rows(spark.read.parquet(out), "year", "avg_loudness") == before


def test_set_aside_stream_lists_each_line_once_per_analysis(spark, scratch):
    _, out = _land_in_waves(spark, scratch, song_streams.set_aside_stream)
    got = _rows(spark.read.parquet(os.path.join(out, "set_aside")), "file_path", "line_no", "analysis", "reason")
    names = ("genre_crossover", "loudness_trend", "mode_histograms")
    places = (("a/one-resend.tsv", 2, "empty"), ("a/one.tsv", 2, "empty"), ("three.tsv", 1, "too_few_fields"))
    assert got == [(path, n, name, reason) for path, n, reason in places for name in names]


def test_streams_read_files_with_old_timestamps_and_leave_no_tables(spark, scratch):
    from pyspark.sql import functions as F

    from songlens.runtime import shared_folder

    starts = {
        "trend": (song_streams.loudness_trend_stream, "", F.col("year") == 1971),
        "modes": (song_streams.mode_histograms_stream, "", F.col("value") == "-3 1"),
        "genres": (song_streams.genre_crossover_stream, "matrix", (F.col("primary_genre") == "JAZZ") & (F.col("n_songs") == 1)),
        "labels": (song_streams.genre_labels_stream, "labels", F.col("track_id") == "OLD"),
        "ingest": (song_streams.song_ingest_stream, "songs", F.col("track_id") == "OLD"),
    }
    watched = os.path.join(scratch, "in")
    write_tree(watched, {"new.tsv": [song_line(track_id="NEW", year=1999, loudness=-9, mode=0, tempo=80, artist_terms="rock", artist_terms_freq="1")]})

    def run():
        for name, (start, _, _) in starts.items():
            start(spark, watched, os.path.join(scratch, name), os.path.join(scratch, name + "-progress")).awaitTermination()

    run()
    write_tree(watched, {"old.tsv": [song_line(track_id="OLD", year=1971, loudness=-3, mode=1, tempo=80, artist_terms="jazz", artist_terms_freq="1")]})
    path = os.path.join(watched, "old.tsv")
    ten_days_ago = os.path.getmtime(path) - 10 * 86400
    os.utime(path, (ten_days_ago, ten_days_ago))
    folder = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    run()
    after = set(os.listdir(folder)) if os.path.exists(folder) else set()
    assert after <= before
    for name, (_, part, found) in starts.items():
        out = os.path.join(scratch, name, part)
        table = spark.read.text(out) if name == "modes" else spark.read.parquet(out)
        assert table.where(found).count() > 0, name
