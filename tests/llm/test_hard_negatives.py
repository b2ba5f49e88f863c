"""Hard negatives against plain Python on small invented vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from songlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<float>, bucket string"


def by_comparing_all(rows, every=10, scale=256):
    clean = {
        i: (label, [math.floor(scale * float(np.float32(x))) for x in vector])
        for i, label, vector in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = set()
    for anchor in (i for i in clean if i % every == 0):
        label, own = clean[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (_, v) in clean.items() if i != anchor and len(v) == len(own))
        for high, positive in [(-s, i) for s, i in ranked if clean[i][0] == label][:5]:
            fitting = [(-s, i) for s, i in ranked if clean[i][0] != label and 80 * high <= -100 * s <= 100 * high]
            out |= {(anchor, positive, n + 1, i, high, score) for n, (score, i) in enumerate(fitting[:5])}
    return out


def _rows(n: int, seed: int, dims: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        size = rng.choice([0.01, 0.3, 1, 3])
        rows.append((i, label, [size * (c + rng.gauss(0, 0.8)) for c in centres[rng.choice([label, rng.randrange(4)])]]))
    return rows


def test_mined_rows_equal_those_from_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(hn, "SEEDS", 100)
    monkeypatch.setattr(hn, "BUCKET_ROWS", 40)
    rows = _rows(600, 1)
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)]  # many equal vectors: ties
    rows += [(2000, 1, [0.0] * 6), (2010, 2, None), (2020, None, [1.0] * 6), (2030, 1, [float("nan")] * 6)]
    rows += [(2040, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2050, 1, [2.0, 1.0]), (2051, 1, [1.0, 1.0]), (2052, 2, [1.0, 0.9]), (2060, 3, [])]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == by_comparing_all(rows)
    assert hn.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_sorted_coordinates_rule_out_most_vectors_but_no_match():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 16)), 100, axis=0) + rng.normal(size=(20_000, 16)) / 5
    vectors = np.floor(256 * vectors / np.sqrt((vectors**2).sum(1))[:, None])
    bucket = hn.Bucket(np.arange(20_000), np.zeros(20_000), vectors)
    anchors = vectors[::1000]
    least = [float(np.sort(vectors @ a)[-30]) for a in anchors]
    for anchor, low, (near, scores) in zip(anchors, least, bucket.scored(anchors, least), strict=True):
        assert set(np.flatnonzero(vectors @ anchor >= low)) <= set(near) and len(near) < 2_000
        assert np.array_equal(scores, vectors[near] @ anchor)
