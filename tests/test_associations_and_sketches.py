"""Term associations and delivery summaries against plain Python.  All songs are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from songdata import song_line

from songlens import lexicon as lx
from songlens.operators import associations, sketches


def test_term_pairs_are_counted_by_artist(spark):
    rng = random.Random(3)
    words = ["rock", "Rock", "dreamy", "jazz", "é", "new", ""]
    rows = [(f"A{rng.randrange(25)}", rng.sample(words, rng.randint(0, 4))) for _ in range(60)]
    rows += [("", ["rock", "jazz"]), ("A1", None), (None, ["x", "y"]), ("Z", []), *rows[:9]]
    owned = {}
    for artist, terms in rows:
        if artist and terms:
            owned.setdefault(artist, set()).update(terms)
    n, wanted = len(owned), {}
    for a, b in itertools.combinations(sorted(set(itertools.chain(*owned.values()))), 2):
        n_a, n_b, both = (sum(x <= own for own in owned.values()) for x in ({a}, {b}, {a, b}))
        if both:
            table = [(both, n_a * n_b), (n_a - both, n_a * (n - n_b)), (n_b - both, (n - n_a) * n_b), (n - n_a - n_b + both, (n - n_a) * (n - n_b))]
            g2 = 2 * sum(seen * math.log(seen * n / chance) for seen, chance in table if seen)
            wanted[a, b] = (n_a, n_b, both, both * n / (n_a * n_b), g2)
    pairs = associations.term_associations(spark.createDataFrame(rows, "artist_id string, terms array<string>"))
    got = {(r.term_a, r.term_b): tuple(r[2:]) for r in pairs.collect()}
    assert got.keys() == wanted.keys() and all(got[k] == pytest.approx(wanted[k], abs=1e-7) for k in wanted)
    hints = [tuple(r)[:2] for r in associations.term_suggestions(pairs, lx.default_lexicon(spark)).collect()]
    expected = [(x, y, -v[4]) for (a, b), v in wanted.items() for x, y in ((a, b), (b, a)) if v[3] > 1 and x in ("Rock", "dreamy", "é", "new", "") and y in ("rock", "jazz")]
    assert hints == [(x, y) for x, y, _ in sorted(expected, key=lambda r: (r[0], round(r[2], 9), r[1]))]


def test_summaries_are_kept_and_merged(spark, scratch):
    rng = random.Random(6)
    register = [(i, dt.datetime(2026, 1 + i % 3, 1 + i)) for i in range(9)] + [(9, dt.datetime(2026, 5, 31, 23, 59))]
    songs = [(i % 9, f"A{int(rng.paretovariate(0.4)) % 3000}", rng.choice([rng.gauss(-9, 4)] * 30 + ["NaN", "--"])) for i in range(12_000)]
    lines = [(d, i, song_line(track_id=i, artist_id=a, loudness=x)) for i, (d, a, x) in enumerate(songs)]
    lines += [(0, 90_000, ""), (77, 1, lines[0][2])]
    lines = spark.createDataFrame(lines, "delivery_id long, line_no long, line string")
    deliveries = spark.createDataFrame(register, "delivery_id long, landed_at timestamp")
    sketches.update_summaries(deliveries.where("delivery_id < 5"), lines, f"{scratch}/summaries")
    unread = lines.where("delivery_id >= 5")  # the first summaries are not worked out again
    summaries = sketches.update_summaries(deliveries, unread, f"{scratch}/summaries")
    assert summaries.count() == 10
    months = {r.month: r for r in sketches.monthly_figures(summaries).collect()}
    assert months[dt.date(2026, 5, 1)][1:] == (1, 0, 0, None, None, None)
    for month in range(1, 4):
        row, own = months[dt.date(2026, month, 1)], [(a, x) for d, a, x in songs if d % 3 == month - 1]
        artists, values = len({a for a, _ in own}), sorted(x for _, x in own if not isinstance(x, str))
        assert (row.n_deliveries, row.n_songs) == (3, len(own)) and abs(row.n_artists - artists) <= 0.05 * artists
        for p, figure in zip((10, 50, 90), row[4:], strict=True):
            assert sum(x < figure for x in values) <= (p + 1) / 100 * len(values)
            assert sum(x <= figure for x in values) >= (p - 1) / 100 * len(values)
