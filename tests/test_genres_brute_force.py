"""Genre classification against a plain-Python float32 reference on random songs."""

from __future__ import annotations

import random

import numpy as np

from songlens import lexicon as lx
from songlens.operators import genres

# Term pieces: keywords, near misses (case, spacing) and words matching nothing.
PIECES = ["rock", "Rock", "pop", "jazz", "delta blues", "grime", "beat", "dub", "ska", "latin",
          "bolero", "soul", "funk", "house", "opera", "r&b", "folk", "trance", "noise", "spoken word", " ", ""]
FREQS = [0.0, 0.1, 0.2, 0.3, 0.5, 1.0, -1.0, 0.25, 0.125, 1e-8, 3.4e38, float("nan")]


def _random_songs(seed: int, n: int):
    rng = random.Random(seed)
    songs = []
    for key in range(n):
        terms = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(0, 8))]
        freqs = [rng.choice(FREQS) for _ in terms] + [rng.choice(FREQS) for _ in range(rng.randint(0, 1))]
        songs.append((key, terms, freqs))
    return songs


def _reference(terms, freqs):
    scores = np.zeros(len(lx.GENRES) - 1, dtype=np.float32)
    # Sums of huge frequencies overflow to infinity, as float32 arithmetic does.
    with np.errstate(over="ignore"):
        for term, freq in zip(terms, freqs):
            for ord_, genre in enumerate(lx.GENRES[:-1]):
                for keyword in lx.DEFAULT_KEYWORDS[genre]:
                    if keyword in term:
                        scores[ord_] = np.float32(scores[ord_] + np.float32(freq))
    best, primary, secondary = np.float32(0.0), lx.OTHER_ORD, lx.OTHER_ORD
    for ord_, score in enumerate(scores):
        if score > best:
            best, primary, secondary = score, ord_, primary
    return lx.GENRES[primary], lx.GENRES[secondary]


def test_classification_matches_a_float32_reference(spark):
    songs = _random_songs(seed=7, n=600)
    df = spark.createDataFrame(songs, "case long, terms array<string>, freqs array<float>")
    lexicon = lx.default_lexicon(spark)
    got = {r.case: (r.primary_genre, r.secondary_genre) for r in genres.classify(df, lexicon, ["case"]).collect()}
    expected = {key: _reference(terms, np.asarray(freqs, dtype=np.float32)) for key, terms, freqs in songs}
    assert got == expected
