"""Structured Streaming versions of the song jobs.

Each stream watches a folder tree for new song files (files already there
count as arrived) and keeps its output current.  Progress lives in the
``checkpoint`` folder: stopping the query at any point and starting it again
with the same checkpoint neither loses nor repeats a file, because the file
source records which files each micro-batch read, and every output write is
either a full replacement or keyed by the micro-batch id, so a replayed
batch overwrites exactly what its first attempt wrote.

* :func:`loudness_trend_stream` and :func:`mode_histograms_stream` keep
  running counts and sums in Spark's state store (complete output mode) and
  republish the whole result after each batch.
* :func:`song_ingest_stream` and :func:`genre_labels_stream` append each
  batch's rows under ``batch_id=<n>``.
* :func:`genre_crossover_stream` classifies each batch and stores the
  running pair counts under ``batch_id=<n>``: the previous batch's counts
  plus this batch's (at most 256 rows), then republishes the 256-cell matrix.
  A batch only starts after the previous one committed, so its running
  counts are there; a replayed batch recomputes the same table.

* :func:`set_aside_stream` lists the lines that these analyses leave out.

The ``trigger`` argument is passed to ``DataStreamWriter.trigger``; the
default processes everything that has arrived and then stops.
``max_files_per_trigger`` bounds how many new files one micro-batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songlens import lexicon as lx
from songlens.operators import audio, crossover, genres
from songlens.plans.jobs import SET_ASIDE_COLUMNS, classify_lines
from songlens.plans.songs import line_fault
from songlens.runtime import temporary_tables
from songlens.sources.records import line_error, type_songs, typed_field
from songlens.sources.song_files import number_lines, relative_path

DEFAULT_TRIGGER = {"availableNow": True}
NEVER_TOO_OLD = "36500d"


def watch_song_files(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_file_age: str = NEVER_TOO_OLD
) -> DataFrame:
    """A stream of the lines of song files landing under ``root``: file_path, line, file_uri, split_start.

    The file source skips a file whose modification time is older than the
    newest file it has seen by more than ``max_file_age``.  The default never
    skips one.  Spark then remembers every file seen on the driver (some 100
    bytes each); where old files cannot arrive, a shorter age such as ``30d``
    bounds that memory.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.option("maxFileAge", max_file_age).load(root)
    return lines.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _start(stream: DataFrame, handle_batch, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _positioned(batch: DataFrame) -> DataFrame:
    """A micro-batch of lines with row ids for line numbering (rows are still in scan order)."""
    return batch.withColumn("row_id", F.monotonically_increasing_id())


def song_ingest_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Append typed songs to ``<out>/songs`` and other lines to ``<out>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            numbered = number_lines(_positioned(batch))
            type_songs(numbered).write.mode("overwrite").parquet(f"{out}/songs/batch_id={batch_id}")
            bad = numbered.withColumn("reason", line_error(F.col("line"))).where(F.col("reason").isNotNull())
            bad.select(*SET_ASIDE_COLUMNS).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return _start(watch_song_files(spark, root, max_files_per_trigger, max_file_age), handle, checkpoint, trigger)


def loudness_trend_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Republish the per-year mean loudness to ``<out>`` (Parquet: year, avg_loudness) after each batch."""
    fault = line_fault(F.col("line"), (("year", "int"), ("loudness", "float")))
    line = F.col("line")
    songs = watch_song_files(spark, root, max_files_per_trigger, max_file_age).where(fault.isNull()).select(
        typed_field(line, "year").alias("year"),
        typed_field(line, "loudness", any_case=False).cast("double").alias("loudness"),
    )
    running = songs.where(F.col("year") != 0).groupBy("year").agg(
        F.sum("loudness").alias("sum_loudness"), F.count(F.lit(1)).alias("n_songs")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        trend = batch.select("year", (F.col("sum_loudness") / F.col("n_songs")).alias("avg_loudness"))
        trend.orderBy("year").write.mode("overwrite").parquet(out)

    return _start(running, publish, checkpoint, trigger, mode="complete")


def mode_histograms_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Rewrite the four histogram series in ``<out>`` after each batch."""
    line = F.col("line")
    songs = watch_song_files(spark, root, max_files_per_trigger, max_file_age).where(line_error(line).isNull()).select(
        *[typed_field(line, n, any_case=False).alias(n) for n in ("mode", "loudness", "tempo")]
    )
    running = audio.series_histograms(songs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        audio.export_histograms(batch, out)

    return _start(running, publish, checkpoint, trigger, mode="complete")


def genre_crossover_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Keep the crossover matrix current in ``<out>/matrix``; running pair counts go to ``<out>/pair_counts``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lexicon = lx.default_lexicon(session)
        pairs = crossover.genre_pair_counts(classify_lines(batch, lexicon))
        if batch_id > 0:
            previous = session.read.parquet(f"{out}/pair_counts/batch_id={batch_id - 1}")
            pairs = (
                pairs.unionByName(previous)
                .groupBy("primary_genre", "secondary_genre")
                .agg(F.sum("n_songs").cast("long").alias("n_songs"))
            )
        pairs.coalesce(1).write.mode("overwrite").parquet(f"{out}/pair_counts/batch_id={batch_id}")
        running = session.read.parquet(f"{out}/pair_counts/batch_id={batch_id}")
        matrix = crossover.matrix_columns(crossover.crossover_matrix(running))
        matrix.write.mode("overwrite").parquet(f"{out}/matrix")

    return _start(watch_song_files(spark, root, max_files_per_trigger, max_file_age), handle, checkpoint, trigger)


def genre_labels_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Append the genre labels of each new file's lines to ``<out>/labels``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with temporary_tables(session):
            lexicon = lx.default_lexicon(session)
            labels = classify_lines(number_lines(_positioned(batch)), lexicon, keys=("file_path", "line_no"))
            labels.write.mode("overwrite").parquet(f"{out}/labels/batch_id={batch_id}")

    return _start(watch_song_files(spark, root, max_files_per_trigger, max_file_age), handle, checkpoint, trigger)


# What keeps a line out of each analysis; the labels leave out the same lines as the crossover.
ANALYSIS_FAULTS = {
    "loudness_trend": {"numbers": (("year", "int"), ("loudness", "float"))},
    "mode_histograms": {"numbers": (("mode", "int"), ("loudness", "float"), ("tempo", "float"))},
    "genre_crossover": {"terms": True},
}


def set_aside_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Append to ``<out>/set_aside`` the lines that an analysis cannot use: file_path, line_no, analysis, reason, line."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            found = [
                F.struct(F.lit(name).alias("analysis"), line_fault(F.col("line"), **needs).alias("reason"))
                for name, needs in ANALYSIS_FAULTS.items()
            ]
            faults = F.filter(F.array(*found), lambda f: f["reason"].isNotNull())
            marked = _positioned(batch).withColumn("faults", faults)
            marked = marked.withColumn("line", F.when(F.size("faults") > 0, F.col("line")))
            listed = number_lines(marked).select("file_path", "line_no", F.explode("faults").alias("fault"), "line")
            listed.select("file_path", "line_no", "fault.analysis", "fault.reason", "line").write.mode(
                "overwrite"
            ).parquet(f"{out}/set_aside/batch_id={batch_id}")

    return _start(watch_song_files(spark, root, max_files_per_trigger, max_file_age), handle, checkpoint, trigger)
