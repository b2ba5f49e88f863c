"""Genre scores, primary and secondary genre, and the crossover matrix, on hand-derived cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from songlens import lexicon as lx
from songlens.functions import split_floats, split_strings
from songlens.operators import crossover, genres

# (terms, frequencies, primary, secondary), each list as raw comma-separated text.
CASES = [
    ("rock", "1", "ROCK", "OTHER"),
    ("rock,pop", "1,0.5", "ROCK", "OTHER"),
    ("rock,pop", "0.5,1", "POP", "ROCK"),
    ("pop,rock", "1,1", "ROCK", "OTHER"),
    ("rock,jazz,blues", "0.25,1,0.75", "JAZZ", "ROCK"),
    ("rock,pop,jazz", "0.5,0.5,1", "JAZZ", "ROCK"),
    ("delta blues,jazz", "0.5,0.75", "BLUES", "JAZZ"),
    ("grime", "1", "HIP_HOP", "OTHER"),
    ("breakbeat", "1", "ROCK", "OTHER"),
    ("reggaeton", "1", "REGGAE", "OTHER"),
    ("Rock", "1", "OTHER", "OTHER"),
    ("", "", "OTHER", "OTHER"),
    ("jazz", "0", "OTHER", "OTHER"),
    ("rock rock,pop", "0.5,0.75", "POP", "ROCK"),
    ("rock,,pop", "0.25,1,0.125", "POP", "ROCK"),
    ("rock,pop", "NaN,0.5", "POP", "OTHER"),
    ("pop,pop,rock", "0.5,0.5,0.75", "POP", "ROCK"),
    ("jazz,folk", "-1,0.25", "FOLK", "OTHER"),
    ("rock,punk,pop", "0.1,0.2,0.3", "ROCK", "OTHER"),
    ("jazz", "1", "JAZZ", "OTHER"),
]


@pytest.fixture()
def songs(spark):
    rows = [(i, terms, freqs) for i, (terms, freqs, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "case long, terms_text string, freqs_text string")
    return raw.select(
        "case",
        split_strings(F.col("terms_text")).alias("terms"),
        split_floats(F.col("freqs_text")).alias("freqs"),
    )


@pytest.fixture()
def lexicon(spark):
    return lx.default_lexicon(spark)


def test_default_lexicon_has_164_entries(spark):
    lexicon = lx.default_lexicon(spark)
    assert lexicon.count() == 164
    assert lexicon.select("keyword").distinct().count() == 161


def test_primary_and_secondary_genre_of_each_case(songs, lexicon):
    got = {r.case: (r.primary_genre, r.secondary_genre) for r in genres.classify(songs, lexicon, ["case"]).collect()}
    assert got == {i: (p, s) for i, (_, _, p, s) in enumerate(CASES)}


def test_float32_tie_is_kept(songs, lexicon):
    scores = genres.genre_scores(songs, lexicon, ["case"]).where(F.col("case") == 18).collect()
    by_genre = {r.genre: r.score for r in scores}
    assert by_genre["ROCK"] == by_genre["POP"]


def test_two_keywords_in_one_term_score_twice(songs, lexicon):
    scores = {r.genre: r.score for r in genres.genre_scores(songs, lexicon, ["case"]).where(F.col("case") == 6).collect()}
    assert scores == {"JAZZ": 0.75, "BLUES": 1.0}


def test_songs_with_too_few_frequencies_are_left_out(spark, lexicon):
    raw = spark.createDataFrame([(1, "rock,pop", "1")], "case long, t string, f string")
    songs = raw.select("case", split_strings(F.col("t")).alias("terms"), split_floats(F.col("f")).alias("freqs"))
    assert genres.classify(songs, lexicon, ["case"]).count() == 0


def test_crossover_matrix_of_the_cases(songs, lexicon):
    classified = genres.classify(songs, lexicon, ["case"])
    matrix = crossover.crossover_matrix(crossover.genre_pair_counts(classified)).collect()
    assert len(matrix) == 256
    off_diagonal = {
        (r.primary_genre, r.secondary_genre): round(r.pct, 2)
        for r in matrix
        if r.primary_genre != r.secondary_genre and r.pct != 0
    }
    assert off_diagonal == {
        ("ROCK", "OTHER"): 100.0,
        ("POP", "ROCK"): 80.0,
        ("POP", "OTHER"): 20.0,
        ("HIP_HOP", "OTHER"): 100.0,
        ("JAZZ", "ROCK"): 66.67,
        ("JAZZ", "OTHER"): 33.33,
        ("FOLK", "OTHER"): 100.0,
        ("BLUES", "JAZZ"): 100.0,
        ("REGGAE", "OTHER"): 100.0,
    }
    assert all(r.pct == 100.0 for r in matrix if r.primary_genre == r.secondary_genre)
    totals = {r.primary_genre: r.total for r in matrix if r.secondary_genre == "ROCK"}
    assert totals["ROCK"] == 5 and totals["POP"] == 5 and totals["OTHER"] == 3 and totals["EDM"] == 0


def test_crossover_table_cells(songs, lexicon):
    classified = genres.classify(songs, lexicon, ["case"])
    table = crossover.crossover_table(crossover.crossover_matrix(crossover.genre_pair_counts(classified))).collect()
    assert [r.primary_genre for r in table] == list(lx.GENRES)
    jazz = table[lx.GENRE_ORD["JAZZ"]]
    assert (jazz.ROCK, jazz.OTHER, jazz.JAZZ, jazz.POP) == ("66.67", "33.33", "100.00", "0.00")


def test_secondary_is_other_or_earlier_than_primary(songs, lexicon):
    for r in genres.classify(songs, lexicon, ["case"]).collect():
        assert r.secondary_genre == "OTHER" or lx.GENRE_ORD[r.secondary_genre] < lx.GENRE_ORD[r.primary_genre]


def test_lexicon_check_reasons(spark):
    rows = [
        ("JAZZ", "fusion"), ("JAZZ", "fusion"), ("rock", "punk"), ("ROCK ", "x"), ("K_POP", "k-pop"),
        ("FOLK", "   "), ("FOLK", ""), ("AMBIENT", None), ("OTHER", "christmas"), ("EDM", "UK garage"), (None, "x"),
    ]
    got = {(r.genre, r.keyword): (r.status, r.n_entries) for r in lx.lexicon_check(spark.createDataFrame(rows, "genre string, keyword string")).collect()}
    assert got == {
        ("JAZZ", "fusion"): ("accepted", 2), ("rock", "punk"): ("unknown_genre", 1), ("ROCK ", "x"): ("unknown_genre", 1),
        ("K_POP", "k-pop"): ("unknown_genre", 1), ("FOLK", "   "): ("no_keyword", 1), ("FOLK", ""): ("no_keyword", 1),
        ("AMBIENT", None): ("no_keyword", 1), ("OTHER", "christmas"): ("other_genre", 1), ("EDM", "UK garage"): ("accepted", 1),
        (None, "x"): ("unknown_genre", 1),
    }


def test_lexicon_keyword_under_two_genres_scores_both(spark):
    entries = spark.createDataFrame([("WORLD", "zouk"), ("LATIN", "zouk"), ("LATIN", "zouk")], "genre string, keyword string")
    lexicon = lx.accepted_lexicon(entries)
    songs = spark.createDataFrame([(1, ["zouk music"], [1.0])], "case long, terms array<string>, freqs array<float>")
    scores = {r.genre: r.score for r in genres.genre_scores(songs, lexicon, ["case"]).collect()}
    assert scores == {"WORLD": 1.0, "LATIN": 1.0}


def test_a_large_lexicon_matches_like_a_plain_substring_test(spark):
    # 50,000 made-up keywords of one to six characters from a small alphabet, so that many occur in each term.
    rng = random.Random(5)
    text = lambda longest: "".join(rng.choice("abcdefghijklmnop é") for _ in range(rng.randint(1, longest)))
    keywords = sorted({word for word in (text(6) for _ in range(60_000)) if word.strip()})[:50_000]
    terms = ["", "aaaa", "ab ab ab", *(text(20) for _ in range(40))]
    lexicon = spark.createDataFrame([(i % 15, "G", word) for i, word in enumerate(keywords)], "genre_ord int, genre string, keyword string")
    rows = spark.createDataFrame(list(enumerate([*terms, None])), "case int, term string")
    got = sorted((r.case, r.keyword or "") for r in genres.match_keywords(rows, lexicon).collect())
    expected = [(i, word) for i, term in enumerate(terms) for word in [k for k in keywords if k in term] or [""]]
    assert got == sorted([*expected, (len(terms), "")])
