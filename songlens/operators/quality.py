"""Reports on faulty, repeated and inconsistent song input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.functions.lists import is_float_list, split_tokens
from songlens.functions.numbers import is_float_text, is_int_text
from songlens.sources.records import EMPTY, TOO_FEW_FIELDS, line_error, raw_field, well_formed
from songlens.schema import FIELD_NAMES

# Number fields checked by the line report, in the order their faults are reported.
CHECKED_NUMBERS = (("year", "int"), ("loudness", "float"), ("mode", "int"), ("tempo", "float"))


def line_reason(line) -> "F.Column":
    """The first fault of a song line: empty, too_few_fields, bad_year, bad_loudness, bad_mode, bad_tempo; else null."""
    reason = F.when(line == "", F.lit(EMPTY)).when(~well_formed(line), F.lit(TOO_FEW_FIELDS))
    for name, kind in CHECKED_NUMBERS:
        text = raw_field(line, name)
        ok = is_int_text(text) if kind == "int" else is_float_text(text)
        reason = reason.when(~ok, F.lit(f"bad_{name}"))
    return reason


def bad_line_summary(lines: DataFrame) -> DataFrame:
    """Bad lines per file and reason: file_path, reason, n_lines, first_line_no."""
    return (
        lines.select("file_path", "line_no", line_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Non-empty line texts found in more than one row: line, n_copies, n_files, first_landed_at.

    Lines are compared byte for byte.  Rows are counted by a SHA-256
    fingerprint of the text (with its byte length), so no line text is
    aggregated: each repeated fingerprint keeps the file and line number of its
    first copy, and the text is fetched by joining on these.
    """
    filled = lines.where(F.col("line") != "")
    keyed = filled.select(
        "line_no",
        F.sha2(F.col("line"), 256).alias("fp"),
        F.octet_length("line").alias("n_bytes"),
        "file_path",
        "landed_at",
    )
    per_file = keyed.groupBy("fp", "n_bytes", "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.min("line_no").alias("line_no")
    )
    repeated = (
        per_file.groupBy("fp", "n_bytes")
        .agg(
            F.sum("n").alias("n_copies"),
            F.count(F.lit(1)).alias("n_files"),
            F.min("first").alias("first_landed_at"),
            F.min(F.struct("file_path", "line_no")).alias("copy"),
        )
        .where(F.col("n_copies") > 1)
        .select("copy.file_path", "copy.line_no", "n_copies", "n_files", "first_landed_at")
    )
    # A row that was delivered twice under one line number gives its text once.
    found = filled.select("file_path", "line_no", "line").join(repeated, ["file_path", "line_no"])
    return found.dropDuplicates(["file_path", "line_no"]).select("line", "n_copies", "n_files", "first_landed_at")


def term_list_check(parsed: DataFrame) -> DataFrame:
    """Well-formed lines whose frequency list does not line up with the term list.

    Input: parsed songs with file_path, line_no, track_id, artist_terms and
    artist_terms_freq as raw text.  Columns: file_path, line_no, track_id,
    n_terms, n_freqs, problem ('too_few_freqs', 'bad_freq' or 'extra_freqs').
    """
    terms = split_tokens(F.col("artist_terms"))
    freqs = split_tokens(F.col("artist_terms_freq"))
    n_terms = F.size(terms)
    n_freqs = F.size(freqs)
    bad = ~is_float_list(F.col("artist_terms_freq"))
    problem = (
        F.when(n_freqs < n_terms, F.lit("too_few_freqs"))
        .when(bad, F.lit("bad_freq"))
        .when(n_freqs > n_terms, F.lit("extra_freqs"))
    )
    return parsed.select(
        "file_path",
        "line_no",
        "track_id",
        n_terms.alias("n_terms"),
        n_freqs.alias("n_freqs"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def _distinct_with_null(col: str):
    """Distinct values of a column in a group, null counting as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def track_copies(tracks: DataFrame) -> DataFrame:
    """Tracks held by more than one row: track_id, n_rows, n_years, n_loudness, identical.

    Distinct loudness values treat NaN as equal to NaN.  ``identical`` tells
    whether all rows of the track are equal in all 54 columns, lists compared
    element by element.  The ids held by several rows are found first with a
    compact count; only those tracks' rows are then compared whole, so long
    lists are shuffled for repeated tracks alone.
    """
    repeated_ids = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("track_id")
    copies = tracks.join(repeated_ids, "track_id", "left_semi")
    row = F.struct(*[F.col(c) for c in FIELD_NAMES])
    return (
        copies.groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _distinct_with_null("year").alias("n_years"),
            _distinct_with_null("loudness").alias("n_loudness"),
            (F.min(row) == F.max(row)).alias("identical"),
        )
        .select(
            "track_id",
            "n_rows",
            F.col("n_years").cast("long").alias("n_years"),
            F.col("n_loudness").cast("long").alias("n_loudness"),
            "identical",
        )
    )


def delivery_inventory(lines: DataFrame) -> DataFrame:
    """Per delivered file: file_path, landed_at, n_lines, n_bad_lines, repeat_of.

    ``repeat_of`` names the earliest file (by landing time, then path) whose
    lines are the same as this file's, line for line, when that file is not
    this one.  Files are first grouped by a fingerprint (line count and an
    exact sum of per-line hashes); each file is then checked line by line
    against the earliest file of its group only, so the work stays linear
    even when a file is resent many times.  A reported repeat is always
    exact; a repeat is missed only if a different file shares the
    fingerprint and landed first (odds about 2^-64).
    """
    keyed = lines.select(
        "file_path",
        "line_no",
        "landed_at",
        F.sha2(F.col("line"), 256).alias("line_fp"),
        line_error(F.col("line")).alias("fault"),
    )
    per_file = keyed.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("fault").alias("n_bad_lines"),
        F.sum(F.xxhash64("line_no", "line_fp").cast("decimal(38,0)")).alias("content_fp"),
    )
    per_content = per_file.groupBy("n_lines", "content_fp").agg(
        F.min(F.struct("landed_at", "file_path"))["file_path"].alias("first_file"), F.count(F.lit(1)).alias("n_files")
    )
    candidates = (
        per_file.join(per_content.where(F.col("n_files") > 1), ["n_lines", "content_fp"])
        .where(F.col("file_path") != F.col("first_file"))
        .select("file_path", "first_file")
    )
    candidate_lines = keyed.join(candidates, "file_path").select("file_path", "first_file", "line_no", "line_fp")
    first_lines = keyed.select(
        F.col("file_path").alias("first_file"), "line_no", F.col("line_fp").alias("first_fp")
    ).join(candidates.select("first_file").distinct(), "first_file", "left_semi")
    mismatched = (
        candidate_lines.join(first_lines, ["first_file", "line_no"], "left")
        .where(F.col("first_fp").isNull() | (F.col("line_fp") != F.col("first_fp")))
        .select("file_path")
        .distinct()
    )
    repeats = candidates.join(mismatched, "file_path", "left_anti").select(
        "file_path", F.col("first_file").alias("repeat_of")
    )
    return per_file.join(repeats, "file_path", "left").select(
        "file_path", "landed_at", "n_lines", "n_bad_lines", "repeat_of"
    )


def resend_gaps(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of a resent file that differ from the file it replaces.

    Returns delivery_id (the resend), replaces_id, change, line_no, old_line_no,
    line and old_line.  Lines equal byte for byte cancel one for one, so moved
    lines are no difference.  The others pair up by song, in line order: a pair is
    'changed', a line without a partner 'added' or 'removed'.  A resend of a
    file that is not listed is left out; a file without lines counts as empty.
    """
    listed = deliveries.select(F.col("delivery_id").alias("replaces_id"))
    resends = deliveries.select("delivery_id", "replaces_id").join(listed, "replaces_id")
    lines = lines.dropDuplicates(["delivery_id", "line_no"])
    new = resends.join(lines, "delivery_id").select("delivery_id", "replaces_id", "line_no", "line", F.lit(True).alias("new"))
    old_lines = lines.withColumnRenamed("delivery_id", "replaces_id")
    old = resends.join(old_lines, "replaces_id").select("delivery_id", "replaces_id", "line_no", "line", F.lit(False).alias("new"))

    text = F.sha2("line", 256)
    both = new.union(old).withColumn("text", text).withColumn("song", F.sha2(F.substring_index("line", "\t", 1), 256))
    same = Window.partitionBy("delivery_id", "new", "text").orderBy("line_no")
    numbered = both.withColumn("copy", F.row_number().over(same))
    partners = F.count(F.lit(1)).over(Window.partitionBy("delivery_id", "text", "copy"))
    left = numbered.withColumn("partners", partners).where(F.col("partners") == 1)
    turn = F.row_number().over(Window.partitionBy("delivery_id", "new", "song").orderBy("line_no"))
    place = F.struct("line_no", "line")
    pairs = (
        left.withColumn("turn", turn)
        .groupBy("delivery_id", "replaces_id", "song", "turn")
        .agg(F.max(F.when(F.col("new"), place)).alias("now"), F.max(F.when(~F.col("new"), place)).alias("before"))
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return pairs.select(
        "delivery_id",
        "replaces_id",
        change.alias("change"),
        F.col("now.line_no").alias("line_no"),
        F.col("before.line_no").alias("old_line_no"),
        F.col("now.line").alias("line"),
        F.col("before.line").alias("old_line"),
    )
