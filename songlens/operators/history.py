"""Every past state of the song corpus, built from all deliveries and their resends.

A delivery is in force from its landing until the first delivery that replaces it lands.  Within a track, the
line of the delivery that landed last covers those of earlier ones for as long as it is in force.  So a
single pass over a track's deliveries in landing order finds which line counted when.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.operators.deliveries import PLACE
from songlens.runtime import store, temporary_tables
from songlens.schema import FIELD_NAMES, N_FIELDS
from songlens.sources.records import cut_line, well_formed

HISTORY = "track_id string, version bigint, valid_from timestamp, valid_to timestamp, line string, changed_fields array<string>"
ALWAYS = 2**63 - 1  # end of a period that lasts, in microseconds
_VERSIONS = "track_id string, version bigint, since bigint, until bigint, delivery_id bigint, line_no bigint"


def delivery_periods(deliveries: DataFrame) -> DataFrame:
    """When each delivery is in force, in microseconds: delivery_id, since, until.  Those that never are, are left out."""
    landed = F.unix_micros("landed_at")
    replaced = (
        deliveries.where(F.col("replaces_id") != F.col("delivery_id"))
        .groupBy(F.col("replaces_id").alias("delivery_id"))
        .agg(F.min(landed).alias("until"))
    )
    periods = deliveries.select("delivery_id", landed.alias("since")).join(replaced, "delivery_id", "left")
    return periods.withColumn("until", F.coalesce("until", F.lit(ALWAYS))).where("since < until")


class _Track:
    """The versions of one track, from its lines in landing order."""

    def __init__(self, track_id: str) -> None:
        self.track_id, self.count, self.since = track_id, 0, 0
        self.covered: list[tuple] = []  # lines in force, the latest last; each ends before those below it
        self.open: list | None = None  # the version that the next period may lengthen

    def add(self, since: int, until: int, text: str, place: tuple) -> Iterator[tuple]:
        yield from self.advance(since)
        while self.covered and self.covered[-1][0] <= until:
            self.covered.pop()
        self.covered.append((until, text, place))
        self.since = since

    def advance(self, now: int) -> Iterator[tuple]:
        """Settle which lines counted up to ``now``."""
        while self.covered and self.since < now:
            until, text, place = self.covered[-1]
            yield from self.period(min(until, now), text, place)
            if until <= now:
                self.covered.pop()

    def period(self, until: int, text: str, place: tuple) -> Iterator[tuple]:
        if self.open and self.open[1:3] == [self.since, text]:
            self.open[1] = until
        else:
            yield from self.close()
            self.open = [self.since, until, text, place]
        self.since = until

    def close(self) -> Iterator[tuple]:
        if self.open:
            self.count += 1
            since, until, _, place = self.open
            yield self.track_id, self.count, since, until, *place


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Versions of all tracks of a partition, sorted by track, landing and delivery."""
    names, track = [field.split()[0] for field in _VERSIONS.split(", ")], None

    def finish() -> Iterator[tuple]:
        if track:
            yield from track.advance(ALWAYS)
            yield from track.close()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] + [pa.int64()] * 5
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for given in batches:
        rows: list[tuple] = []
        for track_id, since, until, text, *place in zip(*(c.to_pylist() for c in given.columns), strict=True):
            if track is None or track.track_id != track_id:
                rows += finish()
                track = _Track(track_id)
            rows += track.add(since, until, text, tuple(place))
        yield batch(rows)
    yield batch(list(finish()))


def corpus_history(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per track and longest unbroken period with the same line in force.

    Returns track_id, version (1, 2, ... by time), valid_from, valid_to (null if it lasts), line and
    changed_fields: the fields whose text differs from the track's previous version, in
    record order.  A track that goes and comes back gets a new version, even with equal text.

    Which lines count follows :func:`songlens.operators.deliveries.line_fates`.  Texts are compared by SHA-256, and single
    fields by a 64-bit hash.  A track's deliveries pass through one task as a stream of places without texts.

    Stores the hashes in the session's shared folder; :func:`songlens.runtime.release_stored` deletes them.
    """
    track = F.substring_index("line", "\t", 1)
    songs = lines.where(well_formed(F.col("line")) & (track != "")).select(
        *PLACE,
        track.alias("track_id"),
        F.sha2("line", 256).alias("text"),
        F.transform(F.slice(cut_line(F.col("line")), 1, N_FIELDS), lambda field: F.xxhash64(field)).alias("fields"),
    )
    songs = store(songs.join(delivery_periods(deliveries), "delivery_id"))
    last = F.max(F.struct("line_no", "text", "since", "until")).alias("last")
    rivals = songs.groupBy("track_id", "delivery_id").agg(last)
    in_order = (
        rivals.select("track_id", "last.since", "last.until", "last.text", "delivery_id", "last.line_no")
        .repartition("track_id")
        .sortWithinPartitions("track_id", "since", "delivery_id")
    )
    versions = store(in_order.mapInArrow(_versions, _VERSIONS))
    fields = versions.join(songs.select(*PLACE, "fields"), list(PLACE)).select("track_id", "version", "fields")
    before = fields.select("track_id", (F.col("version") + 1).alias("version"), F.col("fields").alias("old"))
    names = F.array(*map(F.lit, FIELD_NAMES))
    changed = F.filter(names, lambda _, i: F.get("fields", i) != F.get("old", i))
    changes = fields.join(before, ["track_id", "version"]).select("track_id", "version", changed.alias("changed"))
    return (
        versions.join(changes, ["track_id", "version"], "left")
        .join(lines.select(*PLACE, "line"), list(PLACE))
        .select(
            "track_id",
            "version",
            F.timestamp_micros("since").alias("valid_from"),
            F.when(F.col("until") < ALWAYS, F.timestamp_micros("until")).alias("valid_to"),
            "line",
            F.coalesce("changed", F.array().cast("array<string>")).alias("changed_fields"),
        )
    )


def corpus_history_job(deliveries: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write the corpus history to ``out`` as Parquet, replacing an earlier one, and return it."""
    spark = lines.sparkSession
    with temporary_tables(spark):
        corpus_history(deliveries, lines).write.mode("overwrite").parquet(out)
    return spark.read.schema(HISTORY).parquet(out)


def corpus_at(history: DataFrame, moment) -> DataFrame:
    """The corpus as it stood at a time: the rows of a history valid then."""
    moment = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def field_corrections(history: DataFrame) -> DataFrame:
    """How often corrections change each field: field, n_changes, n_tracks, and median_days from the version it replaced.

    Only changes between versions that follow each other without a gap count; fields never corrected are left out.
    """
    before = history.select("track_id", (F.col("version") + 1).alias("version"), F.col("valid_from").alias("since"), F.col("valid_to").alias("valid_from"))
    follows = history.join(before, ["track_id", "version", "valid_from"])
    days = (F.unix_micros("valid_from") - F.unix_micros("since")) / F.lit(86_400_000_000)
    return (
        follows.select("track_id", days.alias("days"), F.explode("changed_fields").alias("field"))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_distinct("track_id").alias("n_tracks"),
            F.percentile("days", F.lit(0.5)).alias("median_days"),
        )
    )
