"""Approximate nearest neighbours by largest inner product.

A tree of k-means centres is fitted on a bounded sample and sends every vector
to a leaf.  A query walks the tree best bin first: a priority queue always
opens the node whose centre is nearest.  How many leaves it visits is
calibrated: for some queries the true neighbours are computed over all vectors, and
the visits widen until the target share of them lies in visited leaves.

Leaves are gathered in cells of similar size and cut where they are too large;
a query goes only to cells that hold one of its leaves, and scores
are exact.  Each vector is sent to its cell once, and the queries stream past it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 200
CELL_ROWS = 20_000
QUERIES_TOGETHER = 128


class CentreTree:
    """Hierarchical k-means: ``centres[i]`` belongs to node i; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE) -> None:
        self.centres, self.children, self.leaf = [sample.mean(0)], [[]], [-1]
        rng = np.random.default_rng(11)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            parts = self._cluster(rows, branches, rng) if len(rows) > branches * leaf_sample / 2 else []
            for part in parts if len(parts) > 1 else []:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), part))
                self.centres.append(part.mean(0))
                self.children.append([])
                self.leaf.append(-1)
        ends = [i for i, below in enumerate(self.children) if not below]
        for number, node in enumerate(ends):
            self.leaf[node] = number
        self.n_leaves, self.centres = len(ends), np.array(self.centres)

    @staticmethod
    def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
        centres = rows[rng.choice(len(rows), k, replace=False)]
        for _ in range(8):
            own = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            centres = np.array([rows[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
        own = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        return [rows[own == j] for j in range(k) if (own == j).any()]

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest centre at every level."""
        leaf = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, index = waiting.pop()
            below = self.children[node]
            if not below:
                leaf[index] = self.leaf[node]
                continue
            centres = self.centres[below]
            own = (rows[index] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            waiting += [(child, index[own == j]) for j, child in enumerate(below) if (own == j).any()]
        return leaf

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        score = -(self.centres @ query)
        queue, found = [(score[0], 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (score[child], child))
        return found


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length, only finite components and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k largest finite scores of each row; ties go to smaller ids, and columns are in id order."""
    order = np.argsort(-score, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(score)), order.shape[1])
    columns = order.ravel()
    found = np.isfinite(score[rows, columns])
    return rows[found], columns[found]


def _top(scored: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def calibrated_visits(vectors: DataFrame, queries: DataFrame, tree: CentreTree, k: int, recall: float) -> int:
    """How many leaves a query must visit so that ``recall`` of its true neighbours lie in them."""
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toPandas()
    if chosen.empty:
        return 1
    ids, rows = chosen["vec_id"].to_numpy(), np.stack(chosen["vector"]).astype(float)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            own, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            scores = np.where(ids[:, None] == own, -np.inf, rows @ vectors.T)
            query, column = _best(scores, own, k)
            columns = [ids[query], own[column], scores[query, column], tree.assign(vectors)[column]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score", "leaf"])

    found = _top(vectors.mapInArrow(score, "query_id bigint, vec_id bigint, score double, leaf bigint"), k).toPandas()
    place = {i: {leaf: n for n, leaf in enumerate(tree.visits(row, tree.n_leaves))} for i, row in zip(ids, rows, strict=True)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(found["query_id"], found["leaf"], strict=True)])
    visits = 1
    while len(needed) and np.searchsorted(needed, visits, "right") < recall * len(needed):
        visits = min(tree.n_leaves, visits + max(1, visits // 8))
    return visits


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id and vector (an array of numbers); other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, ties ordered by
    vec_id.  Rows with the query's own id are no candidates.

    Vectors that are null, zero, hold null or non-finite components, or differ
    in length from most usable ones take no part.  Repeated rows are
    candidates each on their own.  ``recall`` is the share of true neighbours
    that calibration aims at, averaged over queries.
    """
    spark = vectors.sparkSession
    size = F.size("vector")
    lengths = vectors.where(usable(F.col("vector"), size)).groupBy(size.alias("n")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = common["n"] if common else 0
    clean = lambda df: df.where(usable(F.col("vector"), dimensions)).select("vec_id", F.col("vector").cast("array<double>"))
    vectors, queries = clean(vectors), clean(queries)
    result = "query_id bigint, vec_id bigint, score double"
    if not common:
        return spark.createDataFrame([], f"query_id bigint, rank int, {result.partition(', ')[2]}")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    tree = CentreTree(np.stack(sample["vector"]).astype(float))
    visits = calibrated_visits(vectors, queries, tree, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.assign(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], ["vec_id", "vector", "leaf"])

    rows = vectors.mapInArrow(assign, "vec_id bigint, vector array<double>, leaf bigint")
    sizes = {r["leaf"]: r["count"] for r in rows.groupBy("leaf").count().collect()}  # a row per leaf
    # Cells of each leaf: (first cell, number of cells), filled in turn.
    cells, used, filled = {}, 0, 0
    for leaf, n in sorted(sizes.items()):
        if filled and filled + n > CELL_ROWS:
            used, filled = used + 1, 0
        parts = max(1, math.ceil(n / CELL_ROWS))
        cells[leaf] = (used, parts)
        used, filled = (used + parts, 0) if parts > 1 else (used, filled + n)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, cell, leaves = [], [], []
            for row, query in enumerate(_matrix(batch.column(1))):
                wanted: dict[int, list[int]] = {}
                for leaf in tree.visits(query, visits):
                    start, parts = cells.get(leaf, (0, 0))
                    for number in range(start, start + parts):
                        wanted.setdefault(number, []).append(leaf)
                source += [row] * len(wanted)
                cell += wanted
                leaves += wanted.values()
            taken = batch.take(pa.array(source, pa.int64()))
            columns = [*taken.columns, pa.array(cell, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "query", "cell", "leaves"])

    routed = queries.mapInArrow(route, "query_id bigint, query array<double>, cell bigint, leaves array<bigint>")
    starts = F.create_map(*[F.lit(x) for leaf, (start, _) in cells.items() for x in (leaf, start)])
    parts = F.create_map(*[F.lit(x) for leaf, (_, n) in cells.items() for x in (leaf, n)])
    cell = starts[F.col("leaf")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")])
    own_leaf = F.array(F.col("leaf").cast("bigint")).alias("leaves")
    placed = rows.select(cell.cast("bigint").alias("cell"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vector", own_leaf)
    asked = routed.select("cell", F.lit(True).alias("asks"), F.col("query_id").alias("id"), F.col("query").alias("vector"), "leaves")
    ordered = placed.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a cell come first and are kept; its queries then stream past them."""
        name, kept = None, []
        for batch in batches:
            runs, first, found = pc.run_end_encode(batch.column(0)), 0, []
            for cell, last in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                run, first = batch.slice(first, last - first), last
                if cell != name:
                    name, kept = cell, []
                split = int(np.searchsorted(run.column(1).to_numpy(zero_copy_only=False), True))
                if split:
                    own = run.slice(0, split)
                    kept.append((own.column(2).to_numpy(), _matrix(own.column(3)), own.column(4).flatten().to_numpy()))
                if split == len(run) or not kept:
                    continue
                kept = [tuple(np.concatenate(c) for c in zip(*kept, strict=True))]
                ids, vectors, leaf = kept[0]
                for start in range(split, len(run), QUERIES_TOGETHER):
                    part = run.slice(start, QUERIES_TOGETHER)
                    names = part.column(2).to_numpy()
                    visited = np.zeros((len(names), tree.n_leaves), bool)
                    for row, leaves in enumerate(part.column(4).to_pylist()):
                        visited[row, leaves] = True
                    scores = _matrix(part.column(3)) @ vectors.T
                    scores[~visited[:, leaf] | (names[:, None] == ids)] = -np.inf
                    query, column = _best(scores, ids, k)
                    found.append((names[query], ids[column], scores[query, column]))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    scored = ordered.mapInArrow(search, result)
    return _top(scored, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
