"""The song corpus in force, built from all deliveries and their resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.runtime import store, temporary_tables
from songlens.sources.records import line_error

PLACE = ("delivery_id", "line_no")


def line_fates(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """What becomes of each delivered line: delivery_id, line_no, track_id, landed_at, n_lines and reason.

    ``reason`` is null for the lines in force.  Of each track, the line from the delivery that landed last counts, then
    the one with the highest delivery_id and line_no; ``n_lines`` says how many lines
    competed for it.  Reasons, the first that applies: unlisted (its delivery is
    not registered), replaced (another delivery replaces that one), empty,
    too_few_fields, no_track_id, older.

    ``deliveries`` has a row per delivery_id and ``lines`` one per delivery_id and line_no.  Only places and track ids
    are compared, so the long texts stay where they are.
    """
    replaced = deliveries.where(F.col("replaces_id") != F.col("delivery_id")).select(
        F.col("replaces_id").alias("delivery_id"), F.lit(True).alias("replaced")
    )
    register = deliveries.select("delivery_id", "landed_at").join(replaced.distinct(), "delivery_id", "left")
    track = F.substring_index("line", "\t", 1)
    fault = F.coalesce(line_error(F.col("line")), F.when(track == "", F.lit("no_track_id")))
    reason = F.when(F.col("landed_at").isNull(), "unlisted").when(F.col("replaced"), "replaced").otherwise(F.col("fault"))
    places = lines.select(*PLACE, F.when(fault.isNull(), track).alias("track"), fault.alias("fault"))
    judged = places.join(register, "delivery_id", "left").select(*PLACE, "track", "landed_at", reason.alias("reason"))
    latest = (
        judged.where(F.col("reason").isNull())
        .groupBy(F.col("track").alias("track_id"))
        .agg(F.max(F.struct("landed_at", *PLACE)).alias("last"), F.count(F.lit(1)).alias("n_lines"))
        .select("last.delivery_id", "last.line_no", "track_id", "n_lines")
    )
    older = F.when(F.col("track_id").isNull(), F.lit("older"))
    return judged.join(latest, list(PLACE), "left").select(
        *PLACE, "track_id", "landed_at", "n_lines", F.coalesce("reason", older).alias("reason")
    )


def current_corpus(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered line with its text and what becomes of it (see :func:`line_fates`)."""
    fates = line_fates(deliveries, lines)
    return lines.select(*PLACE, "line").join(fates, list(PLACE)).select(
        "track_id", *PLACE, "landed_at", "line", "n_lines", "reason"
    )


def lines_in_force(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """The places of the lines that count: delivery_id, line_no."""
    return line_fates(deliveries, lines).where(F.col("reason").isNull()).select(*PLACE)


def current_corpus_job(deliveries: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write the corpus in force to ``out`` and return it: track_id, delivery_id, line_no, landed_at, line, n_lines.

    ``<out>/files`` holds its lines as text, the input folder for the analysis jobs;
    ``<out>/songs`` the result and ``<out>/left_out`` all other lines with
    their reason, both as Parquet.  A rerun replaces all three.
    """
    spark = lines.sparkSession
    with temporary_tables(spark):
        fates, texts = store(line_fates(deliveries, lines)), lines.select(*PLACE, "line")
        kept = texts.join(fates.where(F.col("reason").isNull()), list(PLACE))
        kept.select("track_id", *PLACE, "landed_at", "line", "n_lines").write.mode("overwrite").parquet(f"{out}/songs")
        left_out = texts.join(fates.where(F.col("reason").isNotNull()), list(PLACE))
        left_out.select(*PLACE, "line", "reason").write.mode("overwrite").parquet(f"{out}/left_out")
    songs = spark.read.parquet(f"{out}/songs")
    songs.select("line").write.mode("overwrite").option("lineSep", "\n").text(f"{out}/files")
    return songs
