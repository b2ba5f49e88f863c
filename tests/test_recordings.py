"""Groups of equal recordings against comparing all pairs.  All names and titles are made up."""

from __future__ import annotations

import random
import unicodedata

import numpy as np

from songlens.operators import recordings


def _plain(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text).lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_comparing_all(rows):
    rows = sorted({(t, _plain(n), _plain(s), float(np.float32(d))) for t, n, s, d in rows if t and n and s and d is not None and np.isfinite(d)})
    rows = [r for r in rows if r[1] and r[2]]
    group = {r[0]: r[0] for r in rows}
    for i, (a, name, title, length) in enumerate(rows):
        for b, other, second, seconds in rows[:i]:
            if name == other and abs(length - seconds) <= 2 and 10 * _edits(title, second) <= max(len(title), len(second)) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {t: low if g == high else g for t, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(t, g, sizes[g]) for t, g in group.items() if sizes[g] > 1}


def test_groups_equal_those_from_comparing_all(spark):
    rng = random.Random(9)
    titles = ["".join(rng.choice("abcde ") for _ in range(rng.choice([3, 8, 9, 10, 19, 21, 45, 130]))) for _ in range(25)] + ["Éa ß!", "aaaaaaaaaaaaaaaaaaaa", "٣ ٤"]
    rows = []
    for i in range(500):
        title = list(rng.choice(titles))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5, 13])):
            at = rng.randrange(len(title))
            title[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "x", "Y"])
            title = title or ["z"]
        rows.append((f"T{rng.randrange(420)}", rng.choice(["Ann", "ANN!", "á b", "Bo", "ab"]), "".join(title), rng.choice([rng.uniform(100, 130), 101.5, 103.5])))
    rows += [("", "Ann", "x", 1.0), ("N1", None, "x", 1.0), ("N2", "!", "x", 1.0), ("N3", "Ann", "x", float("nan")), ("N4", "Ann", "x", None), *rows[:30]]
    songs = spark.createDataFrame(rows, "track_id string, artist_name string, title string, duration float")
    wanted = by_comparing_all(rows)
    assert {tuple(r) for r in recordings.same_recordings(songs).collect()} == wanted and len({g for _, g, _ in wanted}) > 10
    assert recordings.same_recordings(songs.limit(0)).count() == 0


def test_long_chains_are_one_group(spark):
    links = spark.range(300).selectExpr("lpad(id, 4, '0') AS a", "lpad(id + 1, 4, '0') AS b").where("a != '0150'")
    found = {r.node: r.group for r in recordings.connected_groups(links).collect()}
    assert found == {f"{i:04}": "0000" if i <= 150 else "0151" for i in range(301) if i not in (0, 151)}
