"""Checking, cutting and typing song lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from songdata import lines_table, song_line

from songlens.schema import FIELD_NAMES
from songlens.sources import records


@pytest.fixture()
def lines(spark):
    rows = [
        ("a.tsv", 1, song_line(track_id="T1", year=1999, loudness=-7.5, mode=0, tempo=120.25)),
        ("a.tsv", 2, ""),
        ("a.tsv", 3, " "),
        ("a.tsv", 4, song_line(53, track_id="T53")),
        ("a.tsv", 5, song_line(53, track_id="T53tab") + "\t"),
        ("a.tsv", 6, song_line(55, track_id='"quoted', year=2001) + "extra"),
        ("b.tsv", 1, song_line(track_id="T1", year=1999, loudness=-7.5, mode=0, tempo=120.25)),
        ("b.tsv", 2, song_line(track_id="Tbad", year="", loudness="--", mode="2", tempo="abc")),
    ]
    return lines_table(spark, rows)


def test_validate_gives_each_line_its_reason(lines):
    got = {(r.file_path, r.line_no): r.error for r in records.validate_songs(lines).collect()}
    assert got == {
        ("a.tsv", 1): None, ("a.tsv", 2): "empty", ("a.tsv", 3): "too_few_fields",
        ("a.tsv", 4): "too_few_fields", ("a.tsv", 5): None, ("a.tsv", 6): None,
        ("b.tsv", 1): None, ("b.tsv", 2): None,
    }


def test_parse_keeps_raw_text_and_ignores_extra_fields(lines):
    parsed = records.parse_songs(lines)
    assert parsed.columns == ["file_path", "line_no", *FIELD_NAMES]
    got = {(r.file_path, r.line_no): r for r in parsed.collect()}
    assert set(got) == {("a.tsv", 1), ("a.tsv", 5), ("a.tsv", 6), ("b.tsv", 1), ("b.tsv", 2)}
    assert got[("a.tsv", 6)].track_id == '"quoted' and got[("a.tsv", 6)].year == "2001"
    assert got[("a.tsv", 5)].year == ""
    assert got[("a.tsv", 1)].loudness == "-7.5"


def test_select_fields_never_changes_which_lines_are_kept(lines):
    few = records.select_fields(records.parse_songs(lines, fields=["year"]), ["year"])
    all_fields = records.parse_songs(lines)
    key = lambda df: sorted((r.file_path, r.line_no) for r in df.collect())
    assert key(few) == key(all_fields)


def test_cast_fields_lenient_gives_null_per_column(lines):
    got = {(r.file_path, r.line_no): r for r in records.cast_fields(lines).collect()}
    bad = got[("b.tsv", 2)]
    assert (bad.year, bad.loudness, bad.mode, bad.tempo) == (None, None, 2, None)
    good = got[("a.tsv", 1)]
    assert (good.year, good.loudness, good.mode, good.tempo) == (1999, -7.5, 0, 120.25)


def test_cast_fields_strict_fails_on_text_that_is_not_a_number(lines):
    with pytest.raises(Exception, match="is not a number"):
        records.cast_fields(lines, strict=True).collect()


def test_strict_check_fails_and_names_the_fault(lines):
    with pytest.raises(Exception, match="empty song line|fewer than 54 fields"):
        records.check_well_formed(lines).collect()


def test_strict_check_is_not_skipped_by_later_filters_or_projections(spark, lines):
    good_only = records.check_well_formed(lines).where(F.col("file_path") == "b.tsv").select("line_no")
    with pytest.raises(Exception, match="empty song line|fewer than 54 fields"):
        good_only.collect()


def test_strict_check_passes_good_lines_unchanged(spark):
    rows = [("x.tsv", 1, song_line(track_id="T"))]
    assert records.check_well_formed(lines_table(spark, rows)).collect()[0].line == rows[0][2]


def test_type_songs_types_every_field(spark):
    line = song_line(
        track_id="T", year=1999, artist_latitude="nan", artist_terms=",rock,, pop,",
        artist_terms_freq="1,0.5", artist_mbtags_count="1,,-2", segments_timbre="1,x",
    )
    row = records.type_songs(lines_table(spark, [("f", 1, line)])).first()
    assert row.year == 1999 and row.artist_latitude != row.artist_latitude
    assert row.artist_terms == ["rock", " pop"] and row.artist_terms_freq == [1.0, 0.5]
    assert row.artist_mbtags_count == [1, -2] and row.segments_timbre is None
    assert row.title == "" and row.similar_artists == []
