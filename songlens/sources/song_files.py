"""Scanning a folder tree of song text files.

Songs are delivered as UTF-8 text files, one song per line, in folders of any
depth.  Spark's text source reads them in parallel: a large file is cut into
several splits, and small files are packed together into one task.  Only
``\\n`` ends a line, so a stray carriage return stays part of its line.

Line numbers are not part of what the text source returns.  They are rebuilt
without ever gathering a whole file in one task:

1. each line gets ``row_id`` (``monotonically_increasing_id``) right at the
   scan, which is consecutive within a split because a split is read in order;
2. a small table holds, per split, its first ``row_id`` and its number of
   lines, and from it the number of lines in the earlier splits of the same
   file;
3. line_no = lines in earlier splits + (row_id - first row_id of the split) + 1.

The split table has one row per split, so it is tiny next to the data.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlens.runtime import store

SCHEME_AND_HOST = r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _root_path(root: str) -> str:
    """The path part of a folder, absolute, as it appears in decoded file URIs.

    Everything after scheme and host belongs to it, ``#`` and ``?`` included.
    """
    scheme = re.match(SCHEME_AND_HOST, root)
    path = root[scheme.end() :] if scheme else os.path.abspath(root)
    return re.sub("/{2,}", "/", path).rstrip("/")


def relative_path(file_uri, root: str):
    """Path of a scanned file relative to the root folder.

    The file URI is decoded first (``url_decode`` reads '+' as a space, so
    literal plus signs are protected).  Then its scheme and host are cut off, and
    after them the root folder, which the rest starts with.
    """
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, rf"\A{SCHEME_AND_HOST}", "")
    return F.substr(path, F.lit(len(_root_path(root)) + 2))


def scan_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, at any depth, with its position.

    Columns: file_path (relative to root), line, and the position columns
    file_uri, split_start and row_id used by :func:`number_lines`.  Empty
    lines are kept; repeated lines give repeated rows.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
    )
    return position_lines(lines, root)


def position_lines(lines: DataFrame, root: str) -> DataFrame:
    """Attach file and split positions to the rows of a text scan (batch or micro-batch)."""
    return lines.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as (file_path, line)."""
    return scan_song_files(spark, root).select("file_path", "line")


def split_offsets(positioned: DataFrame) -> DataFrame:
    """Per split: the first row_id and the number of lines in earlier splits of its file."""
    per_split = positioned.groupBy("file_uri", "split_start").agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    earlier = Window.partitionBy("file_uri").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_split.select(
        "file_uri",
        "split_start",
        "first_row_id",
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"),
    )


def number_lines(positioned: DataFrame) -> DataFrame:
    """Add line_no (1-based, per file) to positioned lines and drop the position columns.

    Row ids depend on how Spark cuts the files into splits, which may differ from one
    read to the next.  So the lines are stored first, and both the ids and
    the split table come from that one read.  Filter by content only afterwards:
    every line counts.

    The split table is stored, too: Spark then knows how small it is and sends it to the
    lines, instead of shuffling their text to join the two.
    """
    stored = store(positioned)
    numbered = stored.join(store(split_offsets(stored)), ["file_uri", "split_start"]).withColumn(
        "line_no",
        F.col("lines_before") + (F.col("row_id") - F.col("first_row_id")) + F.lit(1),
    )
    return numbered.drop("file_uri", "split_start", "row_id", "first_row_id", "lines_before")
