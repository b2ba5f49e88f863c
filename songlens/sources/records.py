"""Song records: checking, cutting and typing raw song lines.

A song line holds 54 fields separated by tabs, with no quoting, escaping or
trimming.  A line is well-formed when it is not empty and has at least 54
fields (53 tabs); fields after the 54th are ignored, and a trailing tab gives
an empty last field.

All functions take a DataFrame with a ``line`` column and keep the other
columns the caller names in ``keys`` (for example file_path and line_no).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.functions.lists import split_floats, split_ints, split_tokens
from songlens.functions.numbers import parse_float, parse_int
from songlens.schema import FIELD_INDEX, FIELD_KIND, FIELD_NAMES, N_FIELDS

DEFAULT_KEYS = ("file_path", "line_no")

EMPTY = "empty"
TOO_FEW_FIELDS = "too_few_fields"


def well_formed(line: Column) -> Column:
    """True for a non-empty line with at least 54 tab-separated fields.

    ``substring_index`` stops at the 53rd tab without cutting the line into
    fields, which keeps this test cheap on lines of hundreds of kilobytes.
    """
    return F.octet_length(F.substring_index(line, "\t", N_FIELDS - 1)) < F.octet_length(line)


def line_error(line: Column) -> Column:
    """'empty', 'too_few_fields' or null for a usable song line."""
    return (
        F.when(line == "", F.lit(EMPTY))
        .when(~well_formed(line), F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(None).cast("string"))
    )


# Fields before this position lie ahead of the long analysis lists (bars,
# beats, sections, segments, tatums), so reading up to them is cheap.
EARLY_FIELDS = FIELD_INDEX["bars_confidence"]


def raw_field(line: Column, name: str) -> Column:
    """The text of one field of a well-formed line.

    A field ahead of the long analysis lists is read with byte-level
    ``substring_index``, which only scans and copies the short start of the
    line.  A later field comes from one cut of the whole line, shared by all
    such fields of the same projection or filter (Spark's code generation
    evaluates the common ``split`` once per row).  Neither access fails on a
    short line, which matters because shared subexpressions may be evaluated
    before a well-formedness test has ruled the line out.
    """
    index = FIELD_INDEX[name]
    if index < EARLY_FIELDS:
        return F.substring_index(F.substring_index(line, "\t", index + 1), "\t", -1)
    return field_of(cut_line(line), name)


def cut_line(line: Column) -> Column:
    """All fields of a line as an array, cut once (for taking many fields of each line)."""
    return F.split(line, "\t", N_FIELDS + 1)


def field_of(fields: Column, name: str) -> Column:
    """One field from the array made by :func:`cut_line` (null when the line is short)."""
    return F.get(fields, FIELD_INDEX[name])


def convert(text: Column, kind: str, any_case: bool = True) -> Column:
    """Field text converted to its kind; a value that is not a number is null."""
    if kind == "string":
        return text
    if kind == "int":
        return parse_int(text)
    if kind == "float":
        return parse_float(text, any_case=any_case)
    if kind == "array<string>":
        return split_tokens(text)
    if kind == "array<int>":
        return split_ints(text)
    return split_floats(text, any_case=any_case)


def typed_field(line: Column, name: str, any_case: bool = True) -> Column:
    """One field of a line converted to its type; a value that is not a number is null."""
    return convert(raw_field(line, name), FIELD_KIND[name], any_case)


def _keys(df: DataFrame, keys: Sequence[str] | None) -> list[str]:
    if keys is None:
        return [k for k in DEFAULT_KEYS if k in df.columns]
    return list(keys)


def unskippable(check: Column) -> Column:
    """A row filter that later filters cannot be merged into or pushed below.

    The nondeterministic ``spark_partition_id() >= 0`` is always true, but it
    stops Catalyst from combining this filter with filters placed after it or
    pushing those into the scan, so every input row reaches ``check``.
    """
    return check & (F.spark_partition_id() >= F.lit(0))


def _where_line(df: DataFrame) -> Column:
    parts = [F.lit("file "), F.coalesce(F.col("file_path"), F.lit("?"))] if "file_path" in df.columns else []
    if "line_no" in df.columns:
        parts += [F.lit(" line "), F.col("line_no").cast("string")]
    return F.concat(*parts) if parts else F.lit("a song line")


def check_well_formed(lines: DataFrame) -> DataFrame:
    """Return the lines unchanged, failing the job on an empty or short line.

    Strict mode: the whole job fails, and the error names the
    fault (empty line, or fewer than 54 fields) and where it was found.
    """
    where = _where_line(lines)
    check = (
        F.when(F.col("line") == "", F.raise_error(F.concat(F.lit("empty song line at "), where)))
        .when(
            ~well_formed(F.col("line")),
            F.raise_error(F.concat(F.lit("song line with fewer than 54 fields at "), where)),
        )
        .otherwise(F.lit(True))
    )
    return lines.where(unskippable(check))


def validate_songs(lines: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Every line with the reason it is not a usable song record, or null: keys, line, error."""
    return lines.select(*_keys(lines, keys), "line", line_error(F.col("line")).alias("error"))


def parse_songs(
    lines: DataFrame, keys: Sequence[str] | None = None, fields: Iterable[str] | None = None
) -> DataFrame:
    """Well-formed lines cut into named text fields: keys, then the fields (all 54 by default)."""
    names = list(FIELD_NAMES if fields is None else fields)
    unknown = [n for n in names if n not in FIELD_INDEX]
    if unknown:
        raise ValueError(f"unknown song fields: {unknown}")
    keep = _keys(lines, keys)
    cut = lines.where(well_formed(F.col("line"))).select(*keep, cut_line(F.col("line")).alias("_fields"))
    return cut.select(*keep, *[field_of(F.col("_fields"), n).alias(n) for n in names])


def select_fields(parsed: DataFrame, fields: Iterable[str] | None = None, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep the requested raw fields of parsed songs, in the order asked; none keeps all 54."""
    names = list(FIELD_NAMES if fields is None else fields)
    return parsed.select(*_keys(parsed, keys), *names)


CAST_FIELDS = ("year", "mode", "loudness", "tempo")


def cast_fields(lines: DataFrame, strict: bool = False, keys: Sequence[str] | None = None) -> DataFrame:
    """Year and mode as int, loudness and tempo as float32, for well-formed lines.

    Lenient: a field that is not a number is null in its own column.  Strict:
    the job fails on the first well-formed line with such a field.
    """
    line = F.col("line")
    typed = lines.where(well_formed(line)).select(
        *_keys(lines, keys),
        *([line] if strict else []),
        *[typed_field(line, n, any_case=False).alias(n) for n in CAST_FIELDS],
    )
    if not strict:
        return typed
    bad = None
    for n in CAST_FIELDS:
        cond = F.col(n).isNull()
        msg = F.concat(F.lit(f"{n} is not a number at "), _where_line(typed), F.lit(": "), raw_field(line, n))
        bad = F.when(cond, F.raise_error(msg)) if bad is None else bad.when(cond, F.raise_error(msg))
    return typed.where(unskippable(bad.otherwise(F.lit(True)))).drop("line")


def type_songs(lines: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Well-formed lines as typed songs: keys and the 54 fields with their types.

    Numbers follow the strict grammar, with NaN and Infinity in any case; a
    scalar that is not a number is null, and so is a list with such an element.
    """
    keep = _keys(lines, keys)
    cut = lines.where(well_formed(F.col("line"))).select(*keep, cut_line(F.col("line")).alias("_fields"))
    return cut.select(*keep, *[convert(field_of(F.col("_fields"), n), FIELD_KIND[n]).alias(n) for n in FIELD_NAMES])
