"""The corpus history against the corpus in force at every moment.  All deliveries and songs are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from songdata import song_line

from songlens.operators import history as hs
from songlens.operators.deliveries import current_corpus
from songlens.plans import queries
from songlens.schema import FIELD_NAMES

REGISTER = "delivery_id long, landed_at timestamp, replaces_id long"
LINES = "delivery_id long, line_no long, line string"
DAY = dt.datetime(2026, 1, 1)


def _day(n):
    return DAY + dt.timedelta(n)


def _check_every_moment(register, lines, history):
    """At each landing the history holds exactly the corpus in force; versions and changes follow from the texts."""
    moments = sorted({r.landed_at for r in register.collect()})
    rows = sorted(history.collect(), key=lambda r: (r.track_id, r.version))
    for moment in moments:
        corpus = current_corpus(register.where(f"landed_at <= timestamp'{moment}'"), lines).where("reason is null")
        held = sorted((r.track_id, r.line) for r in rows if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment))
        assert held == sorted((r.track_id, r.line) for r in corpus.collect())
    before = None
    for row in rows:
        assert row.valid_from in moments and (row.valid_to is None or row.valid_from < row.valid_to)
        if before is None or before.track_id != row.track_id:
            assert row.version == 1 and row.changed_fields == []
        else:
            assert row.version == before.version + 1 and before.valid_to <= row.valid_from
            assert before.valid_to < row.valid_from or before.line != row.line
            fields = zip(FIELD_NAMES, before.line.split("\t"), row.line.split("\t"))
            assert row.changed_fields == [name for name, old, new in fields if old != new]
        before = row
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_history_holds_the_corpus_of_every_moment(spark, scratch, seed):
    rng = random.Random(seed)
    register = [(i, _day(rng.randrange(14)), rng.choice([None, rng.randrange(26), rng.randrange(26), i])) for i in range(24)]
    text = lambda: rng.choice(["", "short", song_line(track_id=""), *[song_line(track_id=f"T{rng.randrange(12)}", year=rng.randrange(3))] * 7])
    lines = [(i, n, text()) for i in range(25) for n in range(5)]
    register, lines = spark.createDataFrame(register, REGISTER), spark.createDataFrame(lines, LINES)
    rows = _check_every_moment(register, lines, hs.corpus_history_job(register, lines, scratch))
    assert max(r.version for r in rows) > 3


def test_history_of_the_delivered_songs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    history = queries.corpus_history_job(spark, folder, scratch)
    deliveries, lines = (queries.read_table(spark, folder, name) for name in ("deliveries", "delivery_lines"))
    _check_every_moment(deliveries, lines, history)


def test_periods_join_across_deliveries_and_break_at_gaps(spark, scratch):
    one, two = song_line(track_id="A", year=1990), song_line(track_id="A", year=1991, title="new")
    other = song_line(track_id="B")
    register = [(1, _day(0), None), (2, _day(1), 1), (3, _day(2), 2), (4, _day(3), None), (5, _day(4), 4), (6, _day(5), None)]
    texts = {1: one, 2: one, 3: other, 4: one, 5: two, 6: two}
    register, lines = spark.createDataFrame(register, REGISTER), spark.createDataFrame([(i, 1, t) for i, t in texts.items()], LINES)
    for _ in range(2):  # a rerun replaces the history
        history = hs.corpus_history_job(register, lines, scratch)
    rows = [tuple(r)[1:] for r in history.where("track_id = 'A'").orderBy("version").collect()]
    changed = ["title", "year"]
    assert rows == [(1, _day(0), _day(2), one, []), (2, _day(3), _day(4), one, []), (3, _day(4), None, two, changed)]
    assert hs.corpus_at(history, _day(2)).select("track_id").collect() == [("B",)]
    corrections = {r.field: (r.n_changes, r.n_tracks, r.median_days) for r in hs.field_corrections(history).collect()}
    assert corrections == {"title": (1, 1, 1.0), "year": (1, 1, 1.0)}


def test_no_delivery_has_no_history(spark, scratch):
    empty = hs.corpus_history_job(spark.createDataFrame([], REGISTER), spark.createDataFrame([], LINES), scratch)
    assert empty.columns == ["track_id", "version", "valid_from", "valid_to", "line", "changed_fields"] and empty.count() == 0
