"""Keeping the song corpus in force current as deliveries land.

Deliveries arrive in a watched folder as Parquet files, each file with whole deliveries.
A resend takes back every line of the file it replaces, which can bring older lines of other files back into
force.  So each batch looks again at the tracks it touches: those of its own lines, and those of
the deliveries it replaces.  For these it compares all lines delivered so far, by their places
alone, and writes what changed.  Everything is written under the number of the batch, so a batch that is
repeated after a stop overwrites its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songlens.operators.deliveries import PLACE
from songlens.runtime import path_exists, store, temporary_tables
from songlens.sources.records import well_formed
from songlens.streaming.song_streams import DEFAULT_TRIGGER, NEVER_TOO_OLD

DELIVERED = "delivery_id bigint, landed_at timestamp, replaces_id bigint, line_no bigint, line string"
_PLACES = "delivery_id bigint, landed_at timestamp, replaces_id bigint, line_no bigint, track_id string, batch int"
_CHANGES = "track_id string, delivery_id bigint, line_no bigint, landed_at timestamp, line string, n_lines bigint, batch int"


def _changes(spark: SparkSession, out: str, number: int) -> DataFrame:
    """The line now in force for each track that batch ``number`` touches; null where none is left."""
    history = spark.read.schema(_PLACES).parquet(f"{out}/places").where(F.col("batch") <= number)
    fresh = history.where(F.col("batch") == number)
    replaces = F.col("replaces_id") != F.col("delivery_id")
    looked_at = fresh.select("delivery_id").unionByName(fresh.where(replaces).select(F.col("replaces_id").alias("delivery_id")))
    songs = history.where(F.col("track_id").isNotNull())
    tracks = store(songs.join(looked_at.distinct(), "delivery_id", "left_semi").select("track_id").distinct())
    replaced = history.where(replaces).select(F.col("replaces_id").alias("delivery_id")).distinct()
    rivals = songs.join(tracks, "track_id", "left_semi").join(replaced, "delivery_id", "left_anti")
    last = F.max(F.struct("landed_at", *PLACE, "batch")).alias("last")
    latest = store(rivals.groupBy("track_id").agg(last, F.count(F.lit(1)).alias("n_lines")).select("track_id", "last.*", "n_lines"))
    texts = spark.read.schema(f"{DELIVERED}, batch int").parquet(f"{out}/delivered").select("batch", *PLACE, "line")
    return tracks.join(latest.join(texts, ["batch", *PLACE]), "track_id", "left").select(
        "track_id", *PLACE, "landed_at", "line", "n_lines"
    )


def current_corpus_stream(
    spark: SparkSession,
    inbox: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = NEVER_TOO_OLD,
) -> StreamingQuery:
    """Keep the corpus in ``out`` equal to the batch job over all deliveries processed so far.

    Rows of ``inbox`` have delivery_id, landed_at, replaces_id, line_no and line; a delivery without lines is one row with
    a null line_no.  Read the corpus with :func:`corpus_in_force`.
    """
    reader = spark.readStream.schema(DELIVERED).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def handle(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        delivered = f"{out}/delivered/batch={number}"
        batch.write.mode("overwrite").parquet(delivered)
        track = F.when(well_formed(F.col("line")), F.nullif(F.substring_index("line", "\t", 1), F.lit("")))
        places = session.read.schema(DELIVERED).parquet(delivered).withColumn("track_id", track).drop("line")
        places.write.mode("overwrite").parquet(f"{out}/places/batch={number}")
        with temporary_tables(session):
            _changes(session, out, number).write.mode("overwrite").parquet(f"{out}/changes/batch={number}")

    stream = reader.parquet(inbox).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def corpus_in_force(spark: SparkSession, out: str) -> DataFrame:
    """The corpus after the last finished batch: track_id, delivery_id, line_no, landed_at, line, n_lines."""
    if not path_exists(spark, f"{out}/changes"):
        return spark.createDataFrame([], _CHANGES).drop("batch")
    changes = spark.read.schema(_CHANGES).parquet(f"{out}/changes")
    newest = changes.groupBy("track_id").agg(F.max("batch").alias("batch"))
    return changes.join(newest, ["track_id", "batch"]).where(F.col("delivery_id").isNotNull()).drop("batch")
