"""Turning each kind of input into the songs the analyses read.

Song lines (raw text) and tracks (typed columns) become the same shape:
``year``, ``mode``, ``loudness``, ``tempo`` and the artist ``terms`` and
``freqs`` lists, plus the key columns of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.functions.lists import is_float_list, split_tokens
from songlens.functions.numbers import is_float_text, is_int_text
from songlens.sources.records import EMPTY, TOO_FEW_FIELDS, raw_field, typed_field, well_formed

LINE_KEYS = ("file_path", "line_no")


def line_fault(line: Column, numbers: tuple[tuple[str, str], ...] = (), terms: bool = False) -> Column:
    """The first fault that keeps a line out of an analysis, or null.

    ``numbers`` lists (field, 'int' or 'float') that must be numbers;
    ``terms`` asks for a usable term/frequency pair of lists.
    """
    fault = F.when(line == "", F.lit(EMPTY)).when(~well_formed(line), F.lit(TOO_FEW_FIELDS))
    for name, kind in numbers:
        text = raw_field(line, name)
        ok = is_int_text(text) if kind == "int" else is_float_text(text)
        fault = fault.when(~ok, F.lit(f"bad_{name}"))
    if terms:
        n_terms = F.size(split_tokens(raw_field(line, "artist_terms")))
        freq_text = raw_field(line, "artist_terms_freq")
        fault = fault.when(F.size(split_tokens(freq_text)) < n_terms, F.lit("too_few_freqs")).when(
            ~is_float_list(freq_text), F.lit("bad_freq")
        )
    return fault


def line_numbers(lines: DataFrame, *keys: str) -> DataFrame:
    """Well-formed lines with year, mode, loudness and tempo typed (null where not a number)."""
    line = F.col("line")
    return lines.where(well_formed(line)).select(
        *keys, *[typed_field(line, n, any_case=False).alias(n) for n in ("year", "mode", "loudness", "tempo")]
    )


def line_terms(lines: DataFrame, *keys: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Lines that can be classified: keys, carried typed fields, track_id, terms and freqs.

    A line is kept when well-formed, every frequency token is a number and
    there are at least as many frequencies as terms.  The test runs on the
    field text (one regular expression and two token counts), so the filter
    Catalyst pushes below the projection stays cheap.
    """
    line = F.col("line")
    terms_text = raw_field(line, "artist_terms")
    freqs_text = raw_field(line, "artist_terms_freq")
    usable = (
        well_formed(line)
        & is_float_list(freqs_text)
        & (F.size(split_tokens(freqs_text)) >= F.size(split_tokens(terms_text)))
    )
    return lines.where(usable).select(
        *keys,
        raw_field(line, "track_id").alias("track_id"),
        *[typed_field(line, n, any_case=False).alias(n) for n in carry],
        split_tokens(terms_text).alias("terms"),
        split_tokens(freqs_text).try_cast("array<float>").alias("freqs"),
    )


def track_terms(tracks: DataFrame) -> DataFrame:
    """Tracks with the term lists named as the classifier reads them."""
    return tracks.withColumnRenamed("artist_terms", "terms").withColumnRenamed("artist_terms_freq", "freqs")
