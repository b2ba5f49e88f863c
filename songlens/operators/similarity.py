"""Songs that sound alike: a nearest-neighbour join of the catalogue with itself.

Songs of equal timbre are handled as one, so copies cost nothing extra.  Timbres are dealt into cells
around centres taken from a sample.  Each timbre is compared with those of the cells
nearest to it; how many cells that takes is measured on sampled songs, whose
true neighbours are found by comparing them with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.runtime import store

PARTS = 12  # timbre values of a segment
CELL_SONGS = 2_000
MAX_CELLS = 20_000
TRIALS = 200
RECALL = 0.98


def _segment_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the 12 values over the segments of each usable row, and the number of segments."""
    for batch in batches:
        ids, sums, counts = [], [], []
        for row, values in enumerate(batch.column(1)):
            if values.is_valid and len(values) and len(values) % PARTS == 0 and not values.values.null_count:
                segments = values.values.to_numpy(zero_copy_only=False).astype(float).reshape(-1, PARTS)
                if np.isfinite(segments).all():
                    ids.append(row)
                    sums.append(segments.sum(0))
                    counts.append(len(segments))
        columns = np.array(sums).reshape(-1, PARTS).T
        tracks = batch.column(0).take(pa.array(ids, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [tracks, pa.array(counts, pa.int64()), *map(pa.array, columns)], ["track_id", "n", *[f"s{i}" for i in range(PARTS)]]
        )


def track_timbres(tracks: DataFrame) -> DataFrame:
    """Mean timbre per track over all segments of its rows: track_id, timbre (12 doubles).

    Rows without timbre values, with a number of them that is no multiple of 12, or with a null, NaN or infinite one are ignored.
    """
    schema = "track_id string, n bigint, " + ", ".join(f"s{i} double" for i in range(PARTS))
    sums = tracks.select("track_id", "segments_timbre").mapInArrow(_segment_sums, schema)
    means = F.array(*[F.sum(f"s{i}") / F.sum("n") for i in range(PARTS)])
    return sums.groupBy("track_id").agg(means.alias("timbre"))


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, PARTS)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, good enough for ranking."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


class Cells:
    """Centres, each standing for the timbres nearest to it."""

    def __init__(self, sample: np.ndarray, n_cells: int) -> None:
        centres = sample[:n_cells]
        for _ in range(4):
            own = _distances(sample, centres).argmin(1)
            sizes = np.bincount(own, minlength=len(centres))
            sums = np.stack([np.bincount(own, sample[:, i], len(centres)) for i in range(PARTS)], 1)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        self.centres = centres

    def nearest(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each point, the nearest first."""
        distances = _distances(points, self.centres)
        if n < len(self.centres):
            near = np.argpartition(distances, n - 1)[:, :n]
            return np.take_along_axis(near, np.take_along_axis(distances, near, 1).argsort(1), 1)
        return distances.argsort(1)


def _drop_sparse(points: DataFrame, cells: Cells, least: int) -> None:
    """Give up cells with fewer than ``least`` timbres, so that any cell can answer a question alone."""

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(cells.nearest(_points(batch.column(0)), 1)[:, 0].astype(np.int64))], ["cell"])

    sizes = points.select("timbre").mapInArrow(homes, "cell bigint").groupBy("cell").count().toPandas()  # a row per cell
    full = sizes.loc[sizes["count"] >= least, "cell"].to_numpy()
    cells.centres = cells.centres[np.sort(full)] if len(full) else cells.centres[:1]


def _needed_cells(points: DataFrame, cells: Cells, trials: np.ndarray, k: int) -> int:
    """How many cells must be searched to find RECALL of the true neighbours of the trial songs."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _points(batch.column(1))
            distances = _distances(trials, own)
            best = np.argsort(distances, 1)[:, : k + 1]
            homes = cells.nearest(own, 1)[:, 0][best]
            trial = np.repeat(np.arange(len(trials)), best.shape[1])
            found = [trial, np.take_along_axis(distances, best, 1).ravel(), homes.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["trial", "distance", "cell"])

    order = Window.partitionBy("trial").orderBy("distance")
    found = points.mapInArrow(nearest, "trial bigint, distance double, cell bigint").withColumn("rank", F.row_number().over(order))
    found = found.where(F.col("rank") <= k + 1).toPandas()  # k + 1 rows a trial: the song itself is one
    places = np.argsort(cells.nearest(trials, len(cells.centres)), 1)
    return int(np.quantile(places[found["trial"], found["cell"]], RECALL, method="higher")) + 1


def similar_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs nearest in timbre to each song: track_id, rank, neighbour_id, distance.

    ``distance`` is exact.  About ``RECALL`` of all true neighbours are found; others are replaced by
    songs a little farther away, so each song lists ``k`` others, or all if there are fewer.  Tracks without usable timbre are left out.
    """
    timbres = store(track_timbres(tracks))
    # Of many songs with equal timbre, the first few can stand for all.
    by_id = Window.partitionBy("timbre").orderBy("track_id")
    members = timbres.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    points = store(members.groupBy("timbre").agg(F.array_sort(F.collect_list("track_id")).alias("tracks")).select(
        F.col("tracks")[0].alias("point"), "timbre", "tracks"
    ))
    n = points.count()
    n_cells = min(MAX_CELLS, max(1, math.ceil(n / CELL_SONGS)))
    sample = points.select("timbre").orderBy(F.xxhash64("point")).limit(max(TRIALS, 5 * n_cells)).toPandas()["timbre"]
    empty = "track_id string, rank int, neighbour_id string, distance double"
    if sample.empty:
        return tracks.sparkSession.createDataFrame([], empty)
    sample = np.stack(sample)
    cells = Cells(sample, n_cells)
    _drop_sparse(points, cells, k + 1)
    visits = _needed_cells(points.select("point", "timbre"), cells, sample[:TRIALS], k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each point once as a member of its cell, and once as a question to each cell it visits."""
        for batch in batches:
            near = cells.nearest(_points(batch.column(1)), visits)
            for cell, asks in [(near[:, 0], False), *((near[:, i], True) for i in range(near.shape[1]))]:
                columns = [pa.array(cell.astype(np.int64)), pa.array(np.full(len(cell), asks)), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "asks", "point", "timbre"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of a cell come first; each question is then answered from them."""
        own, names, rows = None, [], []
        for batch in batches:
            runs, first, found = pc.run_end_encode(batch.column(0)), 0, []
            for cell, last in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                run, first = batch.slice(first, last - first), last
                if cell != own:
                    own, names, rows = cell, [], []
                split = int(np.searchsorted(run.column(1).to_numpy(zero_copy_only=False), True))
                if split:
                    names.append(run.column(2).slice(0, split).cast(pa.string()))
                    rows.append(_points(run.column(3).slice(0, split)))
                if split == len(run):
                    continue
                names, rows = [pa.concat_arrays(names)], [np.concatenate(rows)]
                for start in range(split, len(run), 256):
                    asked = run.slice(start, 256)
                    questions = _points(asked.column(3))
                    distances = _distances(questions, rows[0])
                    best = np.argpartition(distances, k, 1)[:, : k + 1] if len(rows[0]) > k + 1 else np.argsort(distances, 1)
                    exact = np.sqrt(((questions[:, None, :] - rows[0][best]) ** 2).sum(2))
                    askers = asked.column(2).take(pa.array(np.repeat(np.arange(len(asked)), best.shape[1])))
                    found.append(pa.RecordBatch.from_arrays(
                        [askers.cast(pa.string()), names[0].take(pa.array(best.ravel())), pa.array(exact.ravel())], ["point", "near", "distance"]
                    ))
            yield from found

    id_columns = "point string, timbre array<double>"
    routed = points.select("point", "timbre").mapInArrow(route, f"cell bigint, asks boolean, {id_columns}")
    ordered = routed.repartition("cell").sortWithinPartitions("cell", "asks")
    pairs = ordered.mapInArrow(search, "point string, near string, distance double")
    nearest_first = Window.partitionBy("point").orderBy("distance", "near")
    pairs = pairs.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k + 1)
    listed = pairs.join(points.select(F.col("point").alias("near"), "tracks"), "near").select("point", "distance", F.explode("tracks").alias("track"))
    best = Window.partitionBy("point").orderBy("distance", "track")
    lists = (
        listed.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .groupBy("point")
        .agg(F.array_sort(F.collect_list(F.struct("place", "track", "distance"))).alias("near"))
        .join(points.select("point", "timbre"), "point")
    )
    others = F.slice(F.filter("near", lambda x: x["track"] != F.col("track_id")), 1, k)
    found = timbres.join(lists, "timbre").select("track_id", F.posexplode(others).alias("position", "other"))
    return found.select("track_id", (F.col("position") + 1).alias("rank"), F.col("other.track").alias("neighbour_id"), F.col("other.distance").alias("distance"))
