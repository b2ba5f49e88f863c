"""Quality reports on hand-built rows."""

from __future__ import annotations

from songdata import lines_table, song_line

from songlens.operators import quality
from songlens.schema import FIELD_NAMES, typed_song_schema
from songlens.sources import records


def _track(track_id, year, loudness, timbre):
    values = {name: None for name in FIELD_NAMES}
    values.update(track_id=track_id, year=year, loudness=loudness, segments_timbre=timbre)
    return tuple(values[n] for n in FIELD_NAMES)


def test_track_copies(spark):
    nan = float("nan")
    rows = [
        _track("A", 1999, nan, [1.0, 2.0]), _track("A", 1999, nan, [1.0, 2.0]),
        _track("B", 1999, -5.0, [1.0, 2.0]), _track("B", 1999, -5.0, [1.0, 3.0]),
        _track("C", None, -5.0, None), _track("C", 2001, -6.0, None), _track("C", 2001, -6.0, None),
        _track("D", 2000, -1.0, None),
    ]
    tracks = spark.createDataFrame(rows, typed_song_schema())
    got = {r.track_id: (r.n_rows, r.n_years, r.n_loudness, r.identical) for r in quality.track_copies(tracks).collect()}
    assert got == {"A": (2, 1, 1, True), "B": (2, 1, 1, False), "C": (3, 2, 2, False)}


def test_bad_line_summary_reports_the_first_fault(spark):
    rows = [
        ("f", 1, ""), ("f", 2, song_line(53)), ("f", 3, song_line(year="x", loudness="y")),
        ("f", 4, song_line(year=1999, loudness="-7,5", mode=0, tempo=1)), ("f", 5, song_line(year=1, loudness=1, mode="", tempo=1)),
        ("f", 6, song_line(year=1, loudness=1, mode=1, tempo="12O.5")), ("f", 7, song_line(year=1, loudness=1, mode=1, tempo=1)),
        ("g", 9, ""), ("g", 3, ""),
    ]
    got = {(r.file_path, r.reason): (r.n_lines, r.first_line_no) for r in quality.bad_line_summary(lines_table(spark, rows)).collect()}
    assert got == {
        ("f", "empty"): (1, 1), ("f", "too_few_fields"): (1, 2), ("f", "bad_year"): (1, 3),
        ("f", "bad_loudness"): (1, 4), ("f", "bad_mode"): (1, 5), ("f", "bad_tempo"): (1, 6), ("g", "empty"): (2, 3),
    }


def test_term_list_check(spark):
    rows = [
        ("f", 1, song_line(track_id="a", artist_terms="rock,pop", artist_terms_freq="1")),
        ("f", 2, song_line(track_id="b", artist_terms="rock", artist_terms_freq="x")),
        ("f", 3, song_line(track_id="c", artist_terms="rock", artist_terms_freq="1,2")),
        ("f", 4, song_line(track_id="d", artist_terms=",rock,", artist_terms_freq="NaN,")),
        ("f", 5, song_line(track_id="e", artist_terms="rock,pop", artist_terms_freq="x")),
    ]
    parsed = records.parse_songs(lines_table(spark, rows), fields=("track_id", "artist_terms", "artist_terms_freq"))
    got = {r.track_id: (r.n_terms, r.n_freqs, r.problem) for r in quality.term_list_check(parsed).collect()}
    assert got == {"a": (2, 1, "too_few_freqs"), "b": (1, 1, "bad_freq"), "c": (1, 2, "extra_freqs"), "e": (2, 1, "too_few_freqs")}


def test_duplicate_lines_report(spark):
    from datetime import datetime

    rows = [
        ("a", 1, datetime(2026, 3, 1), "x\ty"), ("a", 2, datetime(2026, 3, 1), "x\ty"),
        ("b", 1, datetime(2026, 1, 1), "x\ty"), ("b", 2, datetime(2026, 1, 1), "x\ty "),
        ("c", 1, datetime(2026, 2, 1), ""), ("c", 2, datetime(2026, 2, 1), ""),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, landed_at timestamp, line string")
    got = [(r.line, r.n_copies, r.n_files, r.first_landed_at) for r in quality.duplicate_lines_report(lines).collect()]
    assert got == [("x\ty", 3, 2, datetime(2026, 1, 1))]


def test_delivery_inventory_finds_files_repeated_line_for_line(spark):
    from datetime import datetime

    def rows(path, day, texts):
        return [(path, i + 1, datetime(2026, 1, day), t) for i, t in enumerate(texts)]

    good = song_line(track_id="T")
    data = (
        rows("a.tsv", 5, ["x", good, ""])
        + rows("a-resend.tsv", 9, ["x", good, ""])
        + rows("a-again.tsv", 12, ["x", good, ""])
        + rows("a-early-copy.tsv", 2, ["x", good, ""])
        + rows("reordered.tsv", 6, [good, "x", ""])
        + rows("changed.tsv", 7, ["x", good, "y"])
    )
    lines = spark.createDataFrame(data, "file_path string, line_no long, landed_at timestamp, line string")
    got = {r.file_path: (r.n_lines, r.n_bad_lines, r.repeat_of) for r in quality.delivery_inventory(lines).collect()}
    assert got == {
        "a-early-copy.tsv": (3, 2, None),
        "a.tsv": (3, 2, "a-early-copy.tsv"),
        "a-resend.tsv": (3, 2, "a-early-copy.tsv"),
        "a-again.tsv": (3, 2, "a-early-copy.tsv"),
        "reordered.tsv": (3, 2, None),
        "changed.tsv": (3, 2, None),
    }


def test_a_line_with_a_windows_line_end_has_a_bad_year(spark):
    rows = [("f", 1, song_line(year=1999, loudness=-1, mode=0, tempo=99) + "\r")]
    assert [r.reason for r in quality.bad_line_summary(lines_table(spark, rows)).collect()] == ["bad_year"]


def test_resend_gaps(spark):
    deliveries = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 1), (6, 5)], "delivery_id long, replaces_id long"
    )
    lines = spark.createDataFrame(
        [
            (1, 1, "A\tx"), (1, 2, "B\tx"), (1, 3, "B\tx"), (1, 4, "C\tx"), (1, 5, "plain"),
            # moved, one copy of B corrected, C gone, D new, the line without a tab repeated
            (2, 1, "plain"), (2, 2, "B\tx"), (2, 3, "B\ty"), (2, 4, "A\tx"), (2, 5, "D\tx"), (2, 6, "plain"),
            # equal to the file it replaces
            (3, 1, "plain"), (3, 2, "B\tx"), (3, 3, "B\ty"), (3, 4, "A\tx"), (3, 5, "D\tx"), (3, 6, "plain"),
            (4, 1, "not compared"), (6, 1, ""),
        ],
        "delivery_id long, line_no long, line string",
    )
    got = {tuple(r) for r in quality.resend_gaps(deliveries, lines).collect()}
    assert got == {
        (2, 1, "changed", 3, 3, "B\ty", "B\tx"),
        (2, 1, "removed", None, 4, None, "C\tx"),
        (2, 1, "added", 5, None, "D\tx", None),
        (2, 1, "added", 6, None, "plain", None),
        *((5, 1, "removed", None, n, None, line) for n, line in enumerate(["A\tx", "B\tx", "B\tx", "C\tx", "plain"], 1)),
        (6, 5, "added", 1, None, "", None),
    }
