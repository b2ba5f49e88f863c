"""Artist influence and similar songs against plain computations.  All tracks are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from songlens.operators import influence, similarity


def exact_influence(rows):
    names = sorted({x for a, listed in rows for x in [a, *(listed or [])] if x is not None})
    at, lists = {x: i for i, x in enumerate(names)}, {x: set() for x in names}
    for artist, listed in rows:
        lists[artist] |= {x for x in listed or [] if x is not None and x != artist}
    n = len(names)
    moves = np.array([[1 / len(own) if x in own else 0 for x in names] if (own := lists[a]) else [1 / n] * n for a in names])
    values = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    return {x: (sum(x in own for own in lists.values()), values[at[x]]) for x in names}


def _influence(spark, rows):
    tracks = spark.createDataFrame(rows, "artist_id string, similar_artists array<string>")
    return {r.artist_id: (r.n_listed_by, r.influence) for r in influence.artist_influence(tracks).collect()}


def test_influence_is_close_to_the_exact_solution(spark):
    rng = random.Random(5)
    rows = [(f"A{rng.randrange(40)}", rng.choice([None, [], [rng.choice(["A1", f"A{rng.randrange(60)}", None]) for _ in range(4)]])) for _ in range(80)]
    rows += [("X", ["Y"]), ("Y", ["X"]), ("Z", ["Z"]), ("Z", ["Z"])]  # a closed pair, and one that lists itself alone
    wanted, got = exact_influence(rows), _influence(spark, rows * 2)
    assert got.keys() == wanted.keys() and sum(v for _, v in got.values()) == pytest.approx(1)
    for name, (listed_by, value) in wanted.items():
        assert got[name][0] == listed_by and got[name][1] == pytest.approx(value, rel=5e-4)


def test_influence_without_lists_or_tracks(spark):
    assert _influence(spark, [("A", None), ("B", [])]) == {"A": (0, 0.5), "B": (0, 0.5)}
    assert _influence(spark, []) == {}


def _timbre(rng, centre, n):
    return [float(c + rng.gauss(0, 4)) for _ in range(n) for c in centre]


def test_similar_songs_are_the_nearest_ones(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_SONGS", 60)
    rng = random.Random(1)
    rows = [(f"T{i}", _timbre(rng, [rng.gauss(0, 20) for _ in range(12)], rng.randint(1, 5))) for i in range(900)]
    rows += [(f"far{i}", [1e4 * i + 1] * 12) for i in range(3)]  # alone in their cells
    rows += rows[:20] + [("T3", _timbre(rng, [0] * 12, 2))]
    rows += [(f"C{i}", rows[7][1]) for i in range(40)]  # many copies of one recording
    rows += [("bad", None), ("bad", []), ("bad", [1.0]), ("bad", [1.0] * 11 + [None]), ("bad", [float("nan")] * 12)]
    tracks = spark.createDataFrame(rows, "track_id string, segments_timbre array<float>").repartition(5)
    means = {}
    for track, values in rows:
        if track != "bad":
            means.setdefault(track, []).append(np.float32(values).astype(float).reshape(-1, 12))
    names, points = list(means), np.array([np.concatenate(x).mean(0) for x in means.values()])
    at = {name: i for i, name in enumerate(names)}
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    np.fill_diagonal(distances, np.inf)
    tenth = np.sort(distances, 1)[:, 9]
    result = similarity.similar_songs(tracks).collect()
    lists = {}
    for r in result:
        assert r.distance == pytest.approx(distances[at[r.track_id], at[r.neighbour_id]], abs=1e-6)
        lists.setdefault(r.track_id, []).append((r.rank, r.distance, r.neighbour_id))
    assert len(lists) == len(names)
    for own in lists.values():
        own.sort()
        assert [r for r, *_ in own] == list(range(1, 11)) and len({x for *_, x in own}) == 10
        assert [d for _, d, _ in own] == sorted(d for _, d, _ in own)
    close = sum(r.distance <= tenth[at[r.track_id]] + 1e-6 for r in result)
    assert close > 0.95 * len(result)


def test_few_songs_list_all_others(spark):
    tracks = spark.createDataFrame([("A", [0.0] * 12), ("B", [1.0] * 12), ("C", [0.0] * 12)], "track_id string, segments_timbre array<float>")
    found = {(r.track_id, r.rank, r.neighbour_id) for r in similarity.similar_songs(tracks).collect()}
    assert found == {("A", 1, "C"), ("A", 2, "B"), ("C", 1, "A"), ("C", 2, "B"), ("B", 1, "A"), ("B", 2, "C")}
    assert similarity.similar_songs(tracks.limit(0)).count() == 0
