"""The 54-field song record.

A song line holds these fields in this order, separated by tabs.  The kinds
name the Spark type a field gets once typed: ``string``, ``int``, ``float``
(32-bit) or ``array<...>`` for comma-separated lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names and kinds of the song record, in record order (positions 0 to 53).
SONG_FIELDS: tuple[tuple[str, str], ...] = (
    ("track_id", "string"),
    ("analysis_sample_rate", "int"),
    ("artist_7digitalid", "int"),
    ("artist_familiarity", "float"),
    ("artist_hotttnesss", "float"),
    ("artist_id", "string"),
    ("artist_latitude", "float"),
    ("artist_location", "string"),
    ("artist_longitude", "float"),
    ("artist_mbid", "string"),
    ("artist_mbtags", "array<string>"),
    ("artist_mbtags_count", "array<int>"),
    ("artist_name", "string"),
    ("artist_playmeid", "int"),
    ("artist_terms", "array<string>"),
    ("artist_terms_freq", "array<float>"),
    ("artist_terms_weight", "array<float>"),
    ("audio_md5", "string"),
    ("bars_confidence", "array<float>"),
    ("bars_start", "array<float>"),
    ("beats_confidence", "array<float>"),
    ("beats_start", "array<float>"),
    ("danceability", "float"),
    ("duration", "float"),
    ("end_of_fade_in", "float"),
    ("energy", "float"),
    ("key", "int"),
    ("key_confidence", "float"),
    ("loudness", "float"),
    ("mode", "int"),
    ("mode_confidence", "float"),
    ("release", "string"),
    ("release_7digitalid", "int"),
    ("sections_confidence", "array<float>"),
    ("sections_start", "array<float>"),
    ("segments_confidence", "array<float>"),
    ("segments_loudness_max", "array<float>"),
    ("segments_loudness_max_time", "array<float>"),
    ("segments_loudness_start", "array<float>"),
    ("segments_pitches", "array<float>"),
    ("segments_start", "array<float>"),
    ("segments_timbre", "array<float>"),
    ("similar_artists", "array<string>"),
    ("song_hotttnesss", "float"),
    ("song_id", "string"),
    ("start_of_fade_out", "float"),
    ("tatums_confidence", "array<float>"),
    ("tatums_start", "array<float>"),
    ("tempo", "float"),
    ("time_signature", "int"),
    ("time_signature_confidence", "float"),
    ("title", "string"),
    ("track_7digitalid", "int"),
    ("year", "int"),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in SONG_FIELDS)
FIELD_KIND: dict[str, str] = dict(SONG_FIELDS)
FIELD_INDEX: dict[str, int] = {name: i for i, name in enumerate(FIELD_NAMES)}
N_FIELDS = len(SONG_FIELDS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "array<string>": T.ArrayType(T.StringType()),
    "array<int>": T.ArrayType(T.IntegerType()),
    "array<float>": T.ArrayType(T.FloatType()),
}


def typed_song_schema() -> T.StructType:
    """Spark schema of a typed songs table (the 54 fields, all nullable)."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in SONG_FIELDS])
