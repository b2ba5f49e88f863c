"""The analyses as whole jobs over a folder tree of raw song files.

Each job takes the input folder, reads every file under it at any depth and
keeps the lines it can use.  The others are set aside with their file, line
number and reason instead of failing the job; ``strict=True`` restores the
all-or-nothing behaviour of failing on the first bad line.

The set-aside list numbers lines, which costs one extra pass over the input
(see :mod:`songlens.sources.song_files`), so it is only computed when asked
for with :meth:`SongFileJob.set_aside`.  Numbered lines are stored in the
session's shared folder; jobs given an output folder delete them when done, and
:func:`songlens.runtime.release_stored` does so for other results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens import lexicon as lx
from songlens.operators import audio, crossover, genres
from songlens.plans.songs import line_fault, line_terms
from songlens.runtime import n_stored, release_stored
from songlens.sources.records import line_error, type_songs, typed_field, unskippable
from songlens.sources.song_files import number_lines, scan_song_files

SET_ASIDE_COLUMNS = ("file_path", "line_no", "line", "reason")


@dataclass
class SongFileJob:
    """A job over song files: its result, and the lines it set aside."""

    result: DataFrame
    positioned: DataFrame
    fault: Column
    numbered: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def set_aside(self) -> DataFrame:
        """Lines the job left out: file_path, line_no, line, reason."""
        if self.numbered is not None:
            return self.numbered.withColumn("reason", self.fault).where(F.col("reason").isNotNull()).select(*SET_ASIDE_COLUMNS)
        return set_aside_lines(self.positioned, self.fault)


def set_aside_lines(positioned: DataFrame, fault: Column) -> DataFrame:
    """The lines with a fault: file_path, line_no, line, reason.  Only their text is stored for numbering."""
    marked = positioned.withColumn("reason", fault)
    marked = marked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return number_lines(marked).where(F.col("reason").isNotNull()).select(*SET_ASIDE_COLUMNS)


def _strict(positioned: DataFrame, fault: Column) -> DataFrame:
    """Fail the job on the first line with a fault, naming the fault and the file."""
    message = F.concat(F.lit("bad song line ("), fault, F.lit(") in file "), F.col("file_path"))
    return positioned.where(unskippable(F.when(fault.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))))


def _scan(spark: SparkSession, root: str, fault: Column, strict: bool) -> DataFrame:
    positioned = scan_song_files(spark, root)
    return _strict(positioned, fault) if strict else positioned


def loudness_trend_job(spark: SparkSession, root: str, strict: bool = False) -> SongFileJob:
    """Mean loudness per known year, sorted by year: year, avg_loudness.

    Songs are well-formed lines whose year (int) and loudness (float) are
    numbers; year 0 is left out and negative years stay.
    """
    fault = line_fault(F.col("line"), (("year", "int"), ("loudness", "float")))
    positioned = _scan(spark, root, fault, strict)
    line = F.col("line")
    songs = positioned.where(fault.isNull()).select(
        typed_field(line, "year").alias("year"), typed_field(line, "loudness", any_case=False).alias("loudness")
    )
    return SongFileJob(audio.sort_trend(audio.loudness_by_year(songs)), positioned, fault)


def mode_histograms_job(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> SongFileJob:
    """Loudness and tempo histograms of minor and major songs: series, bucket, n_songs.

    A song enters a series when its mode and that series' measure are
    numbers.  With ``out`` the four series are written there as text
    ('bucket count' lines, bucket ascending) and the result is read back.
    Lines set aside: malformed ones and those whose mode, loudness or tempo
    is not a number.
    """
    fault = line_fault(F.col("line"), (("mode", "int"), ("loudness", "float"), ("tempo", "float")))
    positioned = _scan(spark, root, fault, strict)
    line = F.col("line")
    songs = positioned.where(line_error(line).isNull()).select(
        *[typed_field(line, n, any_case=False).alias(n) for n in ("mode", "loudness", "tempo")]
    )
    series = audio.series_histograms(songs)
    result = audio.export_histograms(series, out) if out else series
    return SongFileJob(result, positioned, fault)


def classify_lines(positioned: DataFrame, lexicon: DataFrame, keys=("file_path",), carry=()) -> DataFrame:
    """Primary and secondary genre of the classifiable lines of a scan."""
    songs = line_terms(positioned, *keys, carry=carry)
    return genres.classify(songs, lexicon, [*keys, "track_id"], carry)


def genre_crossover_job(spark: SparkSession, root: str, strict: bool = False) -> SongFileJob:
    """The 16 x 16 crossover matrix of the songs under ``root``.

    Result columns: primary_genre, secondary_genre, n_songs, total, pct.
    ``extra['table']`` is the wide report with cells to two decimals.  Lines
    set aside: malformed ones, and songs with a frequency that is not a
    number or fewer frequencies than terms.
    """
    fault = line_fault(F.col("line"), terms=True)
    positioned = _scan(spark, root, fault, strict)
    lexicon = lx.default_lexicon(spark)
    pairs = crossover.genre_pair_counts(classify_lines(positioned, lexicon))
    matrix = crossover.crossover_matrix(pairs)
    job = SongFileJob(crossover.matrix_columns(matrix), positioned, fault)
    job.extra["table"] = crossover.crossover_table(matrix)
    return job


def genre_labels_job(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> SongFileJob:
    """Primary and secondary genre of every classifiable line.

    Result columns: file_path, line_no, track_id, primary_genre,
    secondary_genre.  With ``out`` the labels are written as Parquet to
    ``<out>/labels`` and the lines left out to ``<out>/set_aside``
    (both replaced), and the result is the labels table read back.
    """
    fault = line_fault(F.col("line"), terms=True)
    before = n_stored()
    positioned = _scan(spark, root, fault, strict)
    numbered = number_lines(positioned)
    lexicon = lx.default_lexicon(spark)
    labels = classify_lines(numbered, lexicon, keys=("file_path", "line_no"))
    job = SongFileJob(labels, positioned, fault, numbered)
    if out:
        labels.write.mode("overwrite").parquet(f"{out}/labels")
        job.set_aside().write.mode("overwrite").parquet(f"{out}/set_aside")
        job.result, job.numbered = spark.read.parquet(f"{out}/labels"), None
        release_stored(spark, before)
    return job


def song_ingest_job(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> SongFileJob:
    """Load song files into a typed 54-field songs table with a quarantine.

    Result columns: file_path, line_no and the 54 typed fields, one row per
    well-formed line.  Empty and short lines go to the quarantine only, as
    file_path, line_no, line, reason.  With ``out`` both are written as
    Parquet (``<out>/songs`` and ``<out>/quarantine``, replacing earlier
    output) and the result is the songs table read back.
    """
    before = n_stored()
    fault = line_error(F.col("line"))
    positioned = _scan(spark, root, fault, strict)
    numbered = number_lines(positioned)
    songs = type_songs(numbered)
    job = SongFileJob(songs, positioned, fault, numbered)
    if out:
        songs.write.mode("overwrite").parquet(f"{out}/songs")
        job.set_aside().write.mode("overwrite").parquet(f"{out}/quarantine")
        job.result, job.numbered = spark.read.parquet(f"{out}/songs"), None
        release_stored(spark, before)
    return job


FOLD_BUCKETS = 1024
_PARTIAL_SCHEMA = "file_uri string, split_start long, year int, partial float, n long"


def _float32_partials(batches):
    """Float32 running sums per (split, year) in line order, one scan partition at a time."""
    sums: dict = {}
    counts: dict = {}
    for pdf in batches:
        for key, group in pdf.groupby(["file_uri", "split_start", "year"], sort=False):
            values = group["loudness"].to_numpy(dtype=np.float32)
            start = np.asarray([sums.get(key, 0.0)], dtype=np.float32)
            # np.add.accumulate adds one value at a time in float32, as a running total does.
            sums[key] = np.add.accumulate(np.concatenate([start, values]), dtype=np.float32)[-1]
            counts[key] = counts.get(key, 0) + len(values)
    if sums:
        rows = [(k[0], int(k[1]), int(k[2]), float(v), counts[k]) for k, v in sums.items()]
        yield pd.DataFrame(rows, columns=["file_uri", "split_start", "year", "partial", "n"])


def float32_loudness_trend(spark: SparkSession, root: str) -> DataFrame:
    """Loudness trend in 32-bit float arithmetic: year, n_songs, sum_loudness, avg_loudness.

    Loudness values are summed as 32-bit floats, first within each input
    split in line order, then across splits, and divided in float32, the way
    a job keeping float totals per split would.  Concretely: running float32
    sums per split and year inside each scan task, then float32 folds of the
    partial sums in a fixed order, and a float32 division by the song count.  The partials are folded in
    two levels (within 1024 buckets of files, then across buckets), so no
    single list grows with the number of input splits.
    """
    fault = line_fault(F.col("line"), (("year", "int"), ("loudness", "float")))
    positioned = scan_song_files(spark, root)
    line = F.col("line")
    songs = positioned.where(fault.isNull()).select(
        "file_uri",
        "split_start",
        typed_field(line, "year").alias("year"),
        typed_field(line, "loudness", any_case=False).alias("loudness"),
    )
    partials = songs.mapInPandas(_float32_partials, _PARTIAL_SCHEMA)
    zero = F.lit(0.0).cast("float")
    in_bucket = F.array_sort(F.collect_list(F.struct("file_uri", "split_start", "partial")))
    per_bucket = partials.groupBy("year", F.pmod(F.xxhash64("file_uri"), F.lit(FOLD_BUCKETS)).alias("bucket")).agg(
        F.aggregate(in_bucket, zero, lambda acc, p: acc + p["partial"]).alias("partial"),
        F.sum("n").alias("n"),
    )
    across = F.array_sort(F.collect_list(F.struct("bucket", "partial")))
    per_year = per_bucket.groupBy("year").agg(
        F.aggregate(across, zero, lambda acc, p: acc + p["partial"]).alias("sum_loudness"),
        F.sum("n").alias("n_songs"),
    )
    avg = (F.col("sum_loudness").cast("double") / F.col("n_songs").cast("float").cast("double")).cast("float")
    return per_year.where(F.col("year") != 0).select("year", "n_songs", "sum_loudness", avg.alias("avg_loudness"))
