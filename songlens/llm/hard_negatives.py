"""Mining hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products of vectors in whole numbers.  The search is exact and avoids most of them:

1. Vectors are dealt into buckets of similar length.  A bucket whose longest vector cannot
   reach the score an anchor needs is skipped.
2. Each bucket keeps a sorted list of values per coordinate.  A score of at least s
   means an angle of at most a between anchor and vector, so each
   coordinate must lie in a range around the anchor's own.  The ranges of the anchor's largest
   coordinates are cut out of the sorted lists and intersected.
3. Only what remains is scored.

The score an anchor needs at least comes from a bounded sample of vectors: what the k-th best
of them reaches, the k-th best of all reaches, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlens.runtime import store

SCALE = 256
BUCKET_ROWS = 50_000
LENGTH_STEP = 1.1
SEEDS = 10_000
FOCUS = 4
TOGETHER = 32
_SLACK = 1e-9

_VECTOR = "vec_id bigint, label bigint, dims int, length double, vector array<double>"
_FOUND = "anchor_id bigint, wanted int, vec_id bigint, score bigint"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of one length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(vectors.flatten()) else 0)


def _best(scores: np.ndarray, ids: np.ndarray, floor: float, ceiling: float, k: int) -> np.ndarray:
    """Positions of the k highest scores within the limits; ties go to smaller ids."""
    inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
    if len(inside) > k:
        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
    return inside[np.lexsort((ids[inside], -scores[inside]))][:k]


class Bucket:
    """Vectors of similar length with a sorted list of values per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Positions of all vectors that may score ``least`` or more; None if too few can be ruled out to pay."""
        length = np.sqrt((anchor**2).sum())
        if least <= 0:
            return None
        if least > length * self.longest * (1 + _SLACK):
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(min(1.0, least / (length * self.longest)))
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - _SLACK
        high = np.cos(np.maximum(0.0, own - angle)) + _SLACK
        starts = [np.searchsorted(self.sorted[:, f], x) for f, x in zip(focus, low, strict=True)]
        ends = [np.searchsorted(self.sorted[:, f], x, "right") for f, x in zip(focus, high, strict=True)]
        fewest = int(np.argmin(np.subtract(ends, starts)))
        if ends[fewest] - starts[fewest] > len(self.ids) / 2:
            return None
        found = self.order[starts[fewest] : ends[fewest], focus[fewest]]
        for f, a, b in zip(focus, low, high, strict=True):
            values = self.directions[found, f]
            found = found[(values >= a) & (values <= b)]
        return found

    def scored(self, anchors: np.ndarray, least: list[float]) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
        """For each anchor, positions that include all with a score of ``least`` or more, and their scores.

        Anchors for which the ranges rule out little are scored together against the whole bucket.
        """
        near = [self.candidates(anchor, x) for anchor, x in zip(anchors, least, strict=True)]
        wide = [i for i, found in enumerate(near) if found is None]
        table = dict(zip(wide, anchors[wide] @ self.vectors.T, strict=True)) if wide else {}
        for i, found in enumerate(near):
            yield (slice(None), table[i]) if found is None else (found, self.vectors[found] @ anchors[i])


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Labelled vectors in whole numbers (``floor(scale * x)``) with their number of components and length.

    Rows without a label or vector, and vectors with a null or non-finite component, are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.size("vector").alias("dims"), whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return rows.select("vec_id", "label", "dims", length.alias("length"), "vector")


def _dealt(rows: DataFrame) -> DataFrame:
    """Add ``bucket``: vectors with as many components and of similar length, at most about BUCKET_ROWS of them."""
    step = F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(LENGTH_STEP)))
    rows = rows.withColumn("step", step)
    # One row per step of length, however many vectors there are.
    steps = rows.groupBy("dims", "step").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return rows.join(F.broadcast(steps), ["dims", "step"]).select(
        *rows.columns[:-1], F.concat_ws(":", "dims", "step", part).alias("bucket")
    )


class Seeds:
    """A sample of the vectors, from which anchors learn what score they need at least."""

    def __init__(self, rows: DataFrame) -> None:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).toPandas()
        self.by_dims = {
            dims: (own["vec_id"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"]).astype(float))
            for dims, own in sample.groupby("dims")
        }

    def raise_floors(self, asked: dict, same_label: bool, k: int) -> list[float]:
        if asked["dims"] not in self.by_dims:
            return asked["floors"]
        ids, labels, vectors = self.by_dims[asked["dims"]]
        usable = ((labels == asked["label"]) == same_label) & (ids != asked["vec_id"])
        scores = (vectors @ np.array(asked["vector"]))[usable]
        floors = []
        for floor, ceiling in zip(asked["floors"], asked["ceilings"], strict=True):
            best = _best(scores, ids[usable], floor, ceiling, k)
            floors.append(float(scores[best[-1]]) if len(best) == k else floor)
        return floors


def best_in_ranges(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, seeds: Seeds) -> DataFrame:
    """For each anchor and wanted range of scores, the ``k`` best vectors of the same or of other labels.

    ``anchors`` are rows of vectors with the lists floors and ceilings, one entry per wanted range.
    Returns anchor_id, wanted (position of the range), vec_id and score.
    """
    shared = rows.sparkSession.sparkContext.broadcast(seeds)
    ranges = "floors array<double>, ceilings array<double>"

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = [shared.value.raise_floors(asked, same_label, k) for asked in batch.to_pylist()]
            place = batch.schema.get_field_index("floors")
            yield batch.set_column(place, "floors", pa.array(floors, pa.list_(pa.float64())))

    asked = anchors.select("vec_id", "label", "dims", "length", "vector", "floors", "ceilings").mapInArrow(prepare, f"{_VECTOR}, {ranges}")
    buckets = rows.groupBy("bucket", F.col("dims").alias("of")).agg(F.max("length").alias("longest"))
    least = F.array_min("floors")
    reaches = (F.col("dims") == F.col("of")) & ((least <= 0) | (least <= F.col("length") * F.col("longest") * (1 + _SLACK)))
    routed = asked.join(buckets, reaches).select("bucket", "vec_id", "label", "vector", "floors", "ceilings")
    nothing = F.lit(None).cast("array<double>")
    stream = rows.select("bucket", "vec_id", "label", "vector", nothing.alias("floors"), nothing.alias("ceilings")).unionByName(routed)
    ordered = stream.repartition("bucket").sortWithinPartitions("bucket", F.col("floors").isNotNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, parts, bucket = None, [], None
        for batch in batches:
            found, first = [], 0
            groups = pc.run_end_encode(batch.column(0))
            for key, last in zip(groups.values.to_pylist(), groups.run_ends.to_pylist(), strict=True):
                run = batch.slice(first, last - first)
                first = last
                if key != name:
                    name, parts, bucket = key, [], None
                is_anchor = run.column(4).is_valid().to_numpy(zero_copy_only=False)
                n = int(np.searchsorted(is_anchor, True))
                if n:
                    own = run.slice(0, n)
                    parts.append((own.column(1).to_numpy(), own.column(2).to_numpy(), _matrix(own.column(3))))
                if n < len(run) and bucket is None:
                    bucket, parts = Bucket(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
                for start in range(n, len(run), TOGETHER):
                    block = run.slice(start, TOGETHER).to_pylist()
                    scored = bucket.scored(np.array([x["vector"] for x in block], float), [min(x["floors"]) for x in block])
                    for asked, (near, scores) in zip(block, scored, strict=True):
                        ids = bucket.ids[near]
                        usable = ((bucket.labels[near] == asked["label"]) == same_label) & (ids != asked["vec_id"])
                        scores = np.where(usable, scores, np.nan)
                        for wanted, (floor, ceiling) in enumerate(zip(asked["floors"], asked["ceilings"], strict=True)):
                            best = _best(scores, ids, floor, ceiling, k)
                            found += [(asked["vec_id"], wanted, i, int(s)) for i, s in zip(ids[best], scores[best], strict=True)]
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor_id", "wanted", "vec_id", "score"])

    best_first = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    ranked = ordered.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80, scale: int = SCALE
) -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and vector; ``is_anchor`` picks the anchors among them.  An anchor's
    positives are the ``positives`` rows of its label with the highest scores.  Its negatives have
    another label and score at most as high as the positive, but at least ``lowest_percent`` of it;
    the ``negatives`` best are returned, fewer if there are no more.  Ties go to smaller ids.

    Rows without an id, label or vector, and vectors with a null or non-finite component, take no
    part.  Vectors are compared with those of as many components.  Repeated rows are candidates
    each on their own; other columns are ignored.  Scores are exact below 2**53.
    """
    rows = store(_dealt(whole_vectors(vectors.where(F.col("vec_id").isNotNull()), scale)))
    seeds, anchors = Seeds(rows), rows.where(is_anchor).dropDuplicates(["vec_id"])
    everything = {"floors": F.array(F.lit(float("-inf"))), "ceilings": F.array(F.lit(float("inf")))}
    nearest = best_in_ranges(rows, anchors.withColumns(everything), True, positives, seeds)
    # Scores below 0 have no negatives: a share of them would lie above them.
    of_anchor = nearest.where(F.col("score") >= 0).groupBy(F.col("anchor_id").alias("vec_id"))
    chosen = of_anchor.agg(F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives"))
    chosen = store(chosen)
    floors = F.transform("positives", lambda p: F.ceil(p["score"].cast("decimal(20,0)") * lowest_percent / 100).cast("double"))
    limits = {"floors": floors, "ceilings": F.transform("positives", lambda p: p["score"].cast("double"))}
    found = best_in_ranges(rows, anchors.join(chosen, "vec_id").withColumns(limits), False, negatives, seeds)
    positive = F.get("positives", F.col("wanted"))
    return found.withColumnRenamed("vec_id", "negative_id").join(chosen, F.col("anchor_id") == F.col("vec_id")).select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        "negative_id",
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
