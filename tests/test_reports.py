"""The combined reports on a few songs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from songdata import lines_table, song_line

from songlens import lexicon as lx
from songlens.operators import comparison, deliveries, genres
from songlens.plans import queries
from songlens.schema import FIELD_NAMES, typed_song_schema
from songlens.sources import scan_lines


def _line(track, artist, terms, freqs, year, loudness):
    return song_line(track_id=track, artist_id=artist, artist_terms=terms, artist_terms_freq=freqs, year=year, loudness=loudness)


LINES = [
    _line("T1", "A", "rock,punk rock", "0.5,0.25", 1999, -6),  # ROCK: 0.5 + 0.25 twice
    _line("T2", "A", "jazz", "1", 1999, -8),  # JAZZ
    _line("T3", "A", "rock", "1", 1999, -10),  # ROCK
    _line("T4", "B", "polka dots,noise,noise", "1,0.5,0.5", 0, -4),  # WORLD
    _line("T5", "B", "noise", "1", 2001, "n/a"),  # OTHER, no loudness
    _line("T6", "B", "noise,rock", "1", 2001, -3),  # one frequency short: cannot be classified
    "",
]

# track, mode, year, loudness, tempo, terms
TRACKS = [
    ("S1", 0, 1999, -10.0, 19.0, ["jazz"]),
    ("S2", 1, 1999, -12.0, 100.0, ["jazz"]),
    ("S3", 1, 2001, -2.0, 100.4, ["jazz"]),
    ("S4", 1, 0, -5.0, None, ["folk"]),
    ("S5", None, 2001, -4.0, 300.0, ["folk"]),
]


@pytest.fixture()
def folder(spark, scratch):
    lines_table(spark, [("f.tsv", i, line) for i, line in enumerate(LINES, 1)]).write.parquet(f"{scratch}/song_lines.parquet")
    songs = []
    for track, mode, year, loudness, tempo, terms in TRACKS:
        song = dict.fromkeys(FIELD_NAMES)
        song.update(track_id=track, mode=mode, year=year, loudness=loudness, tempo=tempo)
        song.update(artist_terms=terms, artist_terms_freq=[1.0] * len(terms))
        songs.append(tuple(song[name] for name in FIELD_NAMES))
    spark.createDataFrame(songs, typed_song_schema()).write.parquet(f"{scratch}/tracks.parquet")
    entries = [("JAZZ", "rock"), ("FOLK", "noise"), ("FOLK", "noise"), ("NONE", "jazz")]
    spark.createDataFrame(entries, "genre string, keyword string").write.parquet(f"{scratch}/genre_terms.parquet")
    return scratch


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_genre_share(spark, folder):
    rows = _rows(queries.genre_share(spark, folder), "primary_genre", "n_songs", "share")
    assert len(rows) == 16
    assert {r for r in rows if r[1]} == {("ROCK", 2, 0.4), ("JAZZ", 1, 0.2), ("WORLD", 1, 0.2), ("OTHER", 1, 0.2)}


def test_genre_by_year(spark, folder):
    rows = _rows(queries.genre_by_year(spark, folder), "year", "primary_genre", "n_songs", "share")
    assert rows == {(1999, "ROCK", 2, 2 / 3), (1999, "JAZZ", 1, 1 / 3), (2001, "OTHER", 1, 1.0)}


def test_artist_genre_profile(spark, folder):
    rows = _rows(queries.artist_genre_profile(spark, folder), "artist_id", "primary_genre", "n_songs", "share")
    assert rows == {("A", "ROCK", 2, 2 / 3), ("A", "JAZZ", 1, 1 / 3), ("B", "WORLD", 1, 0.5), ("B", "OTHER", 1, 0.5)}


def test_loudness_trend_by_genre(spark, folder):
    rows = _rows(queries.loudness_trend_by_genre(spark, folder), "year", "primary_genre", "n_songs", "avg_loudness")
    assert rows == {(1999, "ROCK", 2, -8.0), (1999, "JAZZ", 1, -8.0)}


def test_loudness_trend_by_mode(spark, folder):
    rows = {tuple(r) for r in queries.loudness_trend_by_mode(spark, folder).collect()}
    assert {(r[0], r[-1]) for r in rows} == {(1999, -10.0), (1999, -12.0), (2001, -2.0)}


def test_all_sources_loudness_trend(spark, folder):
    rows = _rows(queries.all_sources_loudness_trend(spark, folder), "year", "n_songs", "avg_loudness")
    assert rows == {(1999, 5, -46 / 5), (2001, 3, -3.0)}


def test_tempo_histogram_by_genre(spark, folder):
    rows = _rows(queries.tempo_histogram_by_genre(spark, folder), "primary_genre", "tempo_class", "n_songs")
    assert rows == {("JAZZ", 20, 1), ("JAZZ", 108, 2), ("FOLK", 270, 1)}


def test_mode_share_by_genre(spark, folder):
    rows = _rows(queries.mode_share_by_genre(spark, folder), "primary_genre", "n_minor", "n_major", "major_share")
    assert rows == {("JAZZ", 1, 2, 2 / 3), ("FOLK", 0, 1, 1.0)}


def test_keyword_hits(spark, folder):
    rows = _rows(queries.keyword_hits(spark, folder), "genre", "keyword", "n_terms", "n_songs", "weight")
    assert rows == {
        ("ROCK", "rock", 3, 2, 1.75), ("ROCK", "punk", 1, 1, 0.25), ("JAZZ", "jazz", 1, 1, 1.0), ("WORLD", "polka", 1, 1, 1.0)
    }


def test_keyword_hits_with_lexicon(spark, folder):
    rows = _rows(queries.keyword_hits_with_lexicon(spark, folder), "genre", "keyword", "n_terms", "n_songs", "weight")
    assert rows == {("JAZZ", "rock", 3, 2, 1.75), ("FOLK", "noise", 3, 2, 2.0)}


def test_unmatched_terms(spark, folder):
    assert _rows(queries.unmatched_terms(spark, folder), "term", "n_songs", "n_occurrences") == {("noise", 3, 4)}


def test_lexicon_changes(spark, folder):
    rows = _rows(queries.lexicon_changes(spark, folder), "track_id", "primary_default", "primary_hand_kept")
    assert rows == {("T1", "ROCK", "JAZZ"), ("T2", "JAZZ", "OTHER"), ("T3", "ROCK", "JAZZ"), ("T4", "WORLD", "FOLK"), ("T5", "OTHER", "FOLK")}


def test_mode_comparison(spark, folder):
    rows = {r.measure: tuple(r)[1:] for r in queries.mode_comparison(spark, folder).collect()}
    n_minor, n_major, mean_minor, mean_major, sd_minor, sd_major, gap = rows["loudness"]
    assert (n_minor, n_major, mean_minor, sd_minor) == (1, 3, -10.0, None)
    # Major: -12, -5 and -2. At -10, all minor songs and a third of the major ones are reached.
    assert (mean_major, sd_major, gap) == pytest.approx((-19 / 3, (79 / 3) ** 0.5, 2 / 3))
    assert rows["tempo"][:2] == (1, 2) and rows["tempo"][-1] == 1.0


def test_mode_comparison_without_songs(spark, folder):
    none = spark.read.parquet(f"{folder}/tracks.parquet").where("false")
    rows = {tuple(r) for r in comparison.mode_comparison(none).collect()}
    assert rows == {(m, 0, 0, None, None, None, None, None) for m in ("loudness", "tempo")}


def test_loudness_growth(spark, folder):
    rows = {r.genre: tuple(r)[1:] for r in queries.loudness_growth(spark, folder).collect()}
    # Jazz: -10 and -12 in 1999, -2 in 2001. All: also -4 in 2001.
    assert rows["JAZZ"] == pytest.approx((3, 2, 4.5, 54 / 56))
    assert rows["ALL"] == pytest.approx((4, 2, 4.0, 64 / 68))
    assert rows["FOLK"] == (1, 1, None, None) and len(rows) == 3


def test_genre_gap_fill(spark):
    rows = [
        ("S1", "A", ["jazz"], ["B"]), ("S2", "A", ["folk"], None), ("S3", "B", ["folk"], None), ("S4", "B", ["noise"], ["C"]),
        ("S5", "C", ["noise"], ["A", "A", None]), ("S6", "C", [], ["A", "B"]), ("S7", "D", None, None),
    ]
    songs = [(*row, [1.0]) for row in rows]
    tracks = spark.createDataFrame(songs, "track_id string, artist_id string, terms array<string>, similar_artists array<string>, freqs array<float>")
    got = {tuple(r) for r in genres.genre_gap_fill(tracks, lx.default_lexicon(spark)).collect()}
    assert got == {("S4", "OTHER", 0, 0), ("S5", "JAZZ", 1, 2), ("S6", "FOLK", 2, 3), ("S7", "OTHER", 0, 0)}


def test_current_corpus(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n)
    register = spark.createDataFrame(
        [(1, day(1), None), (2, day(5), 1), (3, day(3), None), (4, day(3), 99)],
        "delivery_id long, landed_at timestamp, replaces_id long",
    )
    a, b, c, nameless = song_line(track_id="A"), song_line(track_id="B"), song_line(track_id="C"), song_line()
    delivered = [(1, 1, a), (2, 1, a), (2, 2, b), (2, 3, b), (3, 1, a), (3, 2, c), (4, 1, c), (4, 2, ""), (4, 3, "C"), (4, 4, nameless), (5, 1, a)]
    lines = spark.createDataFrame(delivered, "delivery_id long, line_no long, line string")
    for _ in range(2):
        kept = deliveries.current_corpus_job(register, lines, scratch)
    assert _rows(kept, "track_id", "delivery_id", "line_no", "n_lines") == {("A", 2, 1, 2), ("B", 2, 3, 2), ("C", 4, 1, 2)}
    left_out = _rows(spark.read.parquet(f"{scratch}/left_out"), "delivery_id", "line_no", "reason")
    assert left_out == {
        (1, 1, "replaced"), (2, 2, "older"), (3, 1, "older"), (3, 2, "older"), (4, 2, "empty"), (4, 3, "too_few_fields"),
        (4, 4, "no_track_id"), (5, 1, "unlisted"),
    }
    assert sorted(r.line for r in scan_lines(spark, f"{scratch}/files").collect()) == sorted([a, b, c])
