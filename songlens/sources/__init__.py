"""Reading song data: folders of raw song files, song-line tables and typed tables."""

from songlens.sources.records import (
    cast_fields,
    check_well_formed,
    line_error,
    parse_songs,
    select_fields,
    type_songs,
    validate_songs,
    well_formed,
)
from songlens.sources.song_files import number_lines, position_lines, scan_lines, scan_song_files
from songlens.sources.tables import read_table

__all__ = [
    "cast_fields",
    "check_well_formed",
    "line_error",
    "number_lines",
    "position_lines",
    "parse_songs",
    "read_table",
    "scan_lines",
    "scan_song_files",
    "select_fields",
    "type_songs",
    "validate_songs",
    "well_formed",
]
