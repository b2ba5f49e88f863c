"""The corpus stream, stopped and restarted, equals the batch job after every wave.  All deliveries are made up."""

from __future__ import annotations

import datetime as dt
import random

from songdata import song_line

from songlens.operators.deliveries import current_corpus
from songlens.streaming import corpus_stream as cs

COLUMNS = ["track_id", "delivery_id", "line_no", "landed_at", "line", "n_lines"]


def test_corpus_stream_equals_the_batch_job_after_every_wave(spark, scratch):
    rng = random.Random(12)
    deliveries = [(i, dt.datetime(2026, 1, 1 + i // 2), rng.choice([None, None, rng.randrange(24), i])) for i in rng.sample(range(24), 24)]
    text = lambda i: rng.choice(["", "short", song_line(), *[song_line(track_id=f"T{rng.randrange(30)}", year=i)] * 6])
    lines = [(i, n, text(i)) for i, *_ in deliveries if i != 5 for n in range(8)]
    register = spark.createDataFrame(deliveries, "delivery_id long, landed_at timestamp, replaces_id long")
    lines = spark.createDataFrame(lines, "delivery_id long, line_no long, line string")
    inbox, out, progress = (f"{scratch}/{name}" for name in ("inbox", "out", "progress"))
    arrived = register.join(lines, "delivery_id", "left")
    sizes = []
    for first, last in ((0, 7), (7, 15), (15, 24), (24, 24)):
        wave = [f"delivery_id IN ({', '.join(str(d[0]) for d in sorted(deliveries, key=lambda d: d[1])[a:b]) or 'NULL'})" for a, b in ((first, last), (0, last))]
        arrived.where(wave[0]).repartition(3, "delivery_id").write.mode("append").parquet(inbox)
        cs.current_corpus_stream(spark, inbox, out, progress, max_files_per_trigger=2).awaitTermination()
        wanted = current_corpus(register.where(wave[1]), lines).where("reason IS NULL").select(COLUMNS)
        got = cs.corpus_in_force(spark, out)
        assert got.columns == COLUMNS and sorted(got.collect()) == sorted(wanted.collect())
        sizes.append(got.count())
    assert min(sizes) > 5


def test_no_delivery_yet_is_an_empty_corpus(spark, scratch):
    assert cs.corpus_in_force(spark, scratch).count() == 0
