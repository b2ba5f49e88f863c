"""Grouping near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams collapse into one representative first.  The
representatives are then joined along chosen paths (Christiani and Pagh): every set is
split by a few sampled tokens into nodes, sets that share a token meet in a
node, and large nodes are split again.  Small nodes are compared by brute force
on min-hash sketches; in nodes that stay large because all their sets are
alike, a tree of links connects the sets with similar sketches.  The runs,
each with other tokens, are repeated until the target recall.

Texts connected so far form a group, and each text is in one group only.  Within
a group all pairs are compared on the n-gram sets themselves, block against block
in large groups.  Tasks return a count of links for each text and one link
that ties it to its class, so the pairs of a large group never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.sieve import mark_likely
from songlens.llm.text_arrays import Words, mix, slices, window_hashes
from songlens.runtime import store

SHINGLE = 5
THRESHOLD = 0.8
COORDINATES = 64
SMALL_NODE = 48
MAX_NODE = 200_000
PART_ROWS = 50_000
WHOLE_GROUP = 256
MAX_BLOCK = 4096
PART_GRAMS = 2_000_000
PAIRS_AT_ONCE = 1 << 17
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram hash) pairs in order; a text shorter than ``size`` words is one n-gram."""
    words = Words(texts)
    hashes = words.hashes()
    whole = np.flatnonzero(words.whole(size))
    docs, keys = [words.doc[whole]], [window_hashes(hashes, size)[whole]]
    for length in range(1, size):
        short = np.flatnonzero(words.count == length)
        if len(short):
            docs.append(short)
            keys.append(window_hashes(hashes, length)[words.first[short]])
    doc, key = np.concatenate(docs), np.concatenate(keys)
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    return doc[new], key[new]


def first_picks(threshold: float, recall: float) -> int:
    """How many tokens of each set to sample, so that similar sets meet in a node.

    A pair at the threshold shares a given token with that probability, and meets unless it misses all picks;
    half of the meetings are counted as lost to later splits.
    """
    return min(COORDINATES, math.ceil(math.log(1 - recall) / math.log(1 - threshold / 2)))


def sketches(docs: DataFrame, size: int, picks: int) -> DataFrame:
    """Per document: a 128-bit digest of its n-gram set, a min-hash sketch and ``picks`` tokens; null for texts without words.

    The tokens are the first values of the sketch in 32 bits.  The 16 bits in the sketch are enough to compare two
    sets, but among many documents nearly every set has some unrelated one with the same 16 bits.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, key = shingles(batch.column(1), size)
            filled, first = np.unique(doc, return_index=True)
            values = np.zeros((len(batch), COORDINATES), "<u2")
            tokens = np.zeros((len(batch), picks), "<u4")
            digests = np.zeros((2, len(batch)), np.uint64)
            if len(key):
                for j, factor in enumerate(_FACTORS):
                    lowest = np.minimum.reduceat((key * factor) >> np.uint64(24), first)
                    values[filled, j] = mix(lowest) >> np.uint64(48)
                    if j < picks:
                        tokens[filled, j] = mix(lowest) >> np.uint64(32)
                for j in (0, 1):
                    digests[j, filled] = np.add.reduceat(mix(key + np.uint64(j)), first)
            empty = np.ones(len(batch), bool)
            empty[filled] = False
            columns = [pa.array(d.view(np.int64), mask=empty) for d in digests]
            for matrix in (values, tokens):
                rows = [None if e else v.tobytes() for e, v in zip(empty, matrix, strict=True)]
                columns.append(pa.array(rows, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "high", "low", "sketch", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, high bigint, low bigint, sketch binary, tokens binary"
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, COORDINATES)


def first_nodes(sets: DataFrame) -> DataFrame:
    """Send each set (set_id, tokens) to one node for each of its tokens."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(len(batch), -1)
                for place, token in enumerate(tokens.T.astype(np.uint64)):
                    node = mix((token | np.uint64(place << 32)) + np.uint64(1))
                    yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(0)], ["node", "set_id"])

    return sets.select("set_id", "tokens").mapInArrow(send, "node bigint, set_id bigint")


def _split(sets: DataFrame, picks: int) -> DataFrame:
    """Send each set (set_id, sketch, node) to a child node for each of ``picks`` sampled tokens; each node draws its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = _sketch_matrix(batch.column(1))
            parent = batch.column(2).to_numpy().view(np.uint64)
            for pick in range(picks):
                place = mix(parent + np.uint64(pick + 1)) % np.uint64(COORDINATES)
                token = sketch[np.arange(len(batch)), place.astype(np.int64)].astype(np.uint64) | (place << np.uint64(16))
                node = mix(parent * np.uint64(31) + token + np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(0)], ["node", "set_id"])

    return sets.select("set_id", "sketch", "node").mapInArrow(split, "node bigint, set_id bigint")


class _Matcher:
    """Links within nodes, from the sketches of their members."""

    def __init__(self, sketch: np.ndarray, least: int) -> None:
        self.sketch, self.least, self.links = sketch, least, []

    def pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        alike = (self.sketch[left] == self.sketch[right]).sum(1) >= self.least
        self.links.append(np.stack([left[alike], right[alike]]))

    def node(self, members: np.ndarray, depth: int = 0) -> None:
        if len(members) <= SMALL_NODE:
            a, b = np.triu_indices(len(members), 1)
            self.pairs(members[a], members[b])
        elif depth == 4:
            self.trees(members)
        else:
            rng = np.random.default_rng(len(members) + depth)
            for place in rng.choice(COORDINATES, 2, replace=False):
                order = members[np.argsort(self.sketch[members, place], kind="stable")]
                value = self.sketch[order, place]
                for child in np.split(order, np.flatnonzero(value[1:] != value[:-1]) + 1):
                    if len(child) > 1:
                        self.node(child, 4 if len(child) > 0.5 * len(members) else depth + 1)

    def trees(self, members: np.ndarray) -> None:
        """Connect members with similar sketches by trees: each member found looks for similar ones among the rest."""
        rest = members
        while len(rest) > 1:
            found, rest = rest[:1], rest[1:]
            while len(found) and len(rest):
                n = max(1, PAIRS_AT_ONCE // len(rest))
                some, found = found[:n], found[n:]
                alike = (self.sketch[some][:, None] == self.sketch[rest]).sum(2) >= self.least
                new = alike.any(0)
                self.links.append(np.stack([some[alike.argmax(0)[new]], rest[new]]))
                found, rest = np.concatenate([found, rest[new]]), rest[~new]


def ties(links: np.ndarray) -> np.ndarray:
    """One link (smallest id, id) for every other id that ``links`` (two rows of ids) connect to it."""
    ids, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while True:
        lower, least = label.copy(), np.minimum(label[a], label[b])
        for place in (a, b, label[a], label[b]):
            np.minimum.at(lower, place, least)
        lower = lower[lower]
        if (lower == label).all():
            return np.stack([ids[label], ids])[:, label != np.arange(len(ids))]
        label = lower


def least_matches(threshold: float, recall: float) -> int:
    """The most equal places to ask of two sketches without losing more than 1 - ``recall`` of pairs at the threshold."""
    missed = 0.0
    for n in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, n) * threshold**n * (1 - threshold) ** (COORDINATES - n)
        if missed > 1 - recall:
            return n
    return COORDINATES


def candidate_links(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs (a < b) of set ids that connect all sets with similar sketches, directly or through others; ``sets`` has set_id, sketch and tokens and is stored."""
    nodes, ready = first_nodes(sets), []
    sets = sets.select("set_id", "sketch")
    for depth in range(8):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        nodes = store(nodes.join(sizes, "node"))
        ready.append(nodes.where(F.col("n") <= MAX_NODE).select("node", "set_id"))
        large = nodes.where(F.col("n") > MAX_NODE)
        if large.isEmpty():
            break
        if depth < 7:
            nodes = _split(large.join(sets, "set_id"), 2)
        else:  # near-identical sets: cut the node into blocks and let every two blocks meet
            n_blocks = F.ceil(F.col("n") * 2 / MAX_NODE)
            block = F.pmod(F.xxhash64("set_id"), n_blocks)
            other = F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1))
            blocks = large.select("node", "set_id", block.alias("block"), other.alias("other")).where("block != other")
            pair = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
            ready.append(blocks.select(pair.alias("node"), "set_id"))
    members = ready[0]
    for more in ready[1:]:
        members = members.unionByName(more)
    n_parts = max(1, math.ceil(members.count() / PART_ROWS))
    least = least_matches(threshold, recall)

    def link(part: pa.Table) -> pa.Table:
        part = part.combine_chunks().sort_by([("node", "ascending"), ("set_id", "ascending")])
        ids, node = part["set_id"].to_numpy(), part["node"].to_numpy()
        matcher = _Matcher(_sketch_matrix(part["sketch"]), least)
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        size = np.diff(np.append(first, len(node)))
        matcher.pairs(first[size == 2], first[size == 2] + 1)
        for start, n in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
            matcher.node(np.arange(start, start + n))
        links = ties(ids[np.concatenate(matcher.links, axis=1)])
        return pa.table({"a": links[0], "b": links[1]})

    with_sketch = members.join(sets, "set_id").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(n_parts)))
    return with_sketch.groupBy("part").applyInArrow(link, "a bigint, b bigint").distinct()


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The n-gram set of each document as 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, key = shingles(batch.column(1), size)
            cuts = np.searchsorted(doc, np.arange(len(batch) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(cuts), pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["set_id", "grams"])

    return docs.mapInArrow(collect, "set_id bigint, grams array<int>")


def connected(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in ``links`` (a, b): the smallest id connected to it.

    Each round takes the smallest label among the neighbours and then the label of
    that label, so distances halve from round to round.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).toDF("id", "other"))
    labels = store(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("label")))
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next"))
        jump = labels.toDF("next", "further")
        moved = store(lower.join(jump, "next").select("id", F.least("next", "further").alias("next"), "label"))
        changed = not moved.where(F.col("next") != F.col("label")).isEmpty()
        labels = moved.select("id", F.col("next").alias("label"))
        if not changed:
            return labels.toDF("id", "class_id")


def _common(keys: np.ndarray, size: np.ndarray, n_left: int, first_right: int) -> np.ndarray:
    """How many n-grams each of the first ``n_left`` sets shares with each set from ``first_right`` on."""
    common = np.zeros((n_left, len(size) - first_right), np.float32)
    row = np.repeat(np.arange(len(size)), size)
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], (np.cumsum(new[shared]) - 1)
    width = max(64, (1 << 22) // len(size))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(size), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[:n_left] @ has[first_right:].T
    return common


def _compare(keys: np.ndarray, size: np.ndarray, n_left: int, first_right: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, label) of each set: how many it has across the two sides, and the first set connected to it.

    With ``first_right`` 0, both sides are the whole and each pair counts once.
    """
    common = _common(keys, size, n_left, first_right)
    alike = np.empty(common.shape, bool)
    for start in range(0, n_left, 256):
        part = common[start : start + 256].astype(float)
        alike[start : start + 256] = part >= threshold * (size[start : min(start + 256, n_left), None] + size[first_right:] - part)
    links = np.zeros(len(size), np.int64)
    if first_right == 0:
        np.fill_diagonal(alike, False)
        links += alike.sum(1)
    else:
        links[:n_left], links[first_right:] = alike.sum(1), alike.sum(0)
    label, open_ = np.arange(len(size)), links > 0
    for first in np.flatnonzero(open_):
        if not open_[first]:
            continue
        found = np.array([first])
        open_[first] = False
        while len(found):
            label[found] = first
            near = np.zeros(len(size), bool)
            near[first_right:] |= alike[found[found < n_left]].any(0)
            if first_right:
                near[:n_left] |= alike[:, found[found >= first_right] - first_right].any(1)
            found = np.flatnonzero(near & open_)
            open_[found] = False
    return links, label


def links_in_groups(grams: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Compare all texts of a group by their n-gram sets.

    ``grams`` has set_id and grams, ``groups`` id and class_id.  Returns rows (a, b, n): text a has
    n links in one pair of blocks and is connected to b there.  The rows of a text add up to all its links.
    """
    sizes = groups.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.when(F.col("n") <= WHOLE_GROUP, 1).otherwise(
        F.greatest(F.least(F.lit(32), F.ceil(F.col("n") / 64)), F.ceil(F.col("n") / MAX_BLOCK))
    )
    placed = groups.join(sizes, "class_id").select(
        F.col("id").alias("set_id"), "class_id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block")
    )
    placed = store(grams.join(placed, "set_id"))
    n_grams = placed.agg(F.sum(F.size("grams") * F.col("blocks"))).first()[0] or 0
    n_parts = max(1, math.ceil(n_grams / PART_GRAMS))
    cell = F.xxhash64("class_id", F.least("block", "other"), F.greatest("block", "other"))
    cells = (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("set_id", "grams", cell.alias("cell"), F.signum(F.col("block") - F.col("other")).cast("int").alias("side"))
        .withColumn("part", F.pmod("cell", F.lit(n_parts)))
    )

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by([("cell", "ascending"), ("side", "ascending"), ("set_id", "ascending")]).combine_chunks()
        ids, cell, side = (part[c].to_numpy() for c in ("set_id", "cell", "side"))
        sets = part["grams"].combine_chunks()
        keys, cuts = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        rows = [np.zeros((3, 0), np.int64)]
        for start, end in zip(first.tolist(), [*first[1:].tolist(), len(cell)], strict=True):
            n_left = end - start if side[start] == 0 else int((side[start:end] < 0).sum())
            first_right = 0 if side[start] == 0 else n_left
            if end - start > 1 and 0 < n_left and first_right < end - start:
                size = np.diff(cuts[start : end + 1])
                links, label = _compare(keys[cuts[start] : cuts[end]], size, n_left, first_right, threshold)
                own = ids[start:end]
                rows.append(np.stack([own, own[label], links])[:, links > 0])
        return pa.table(dict(zip("abn", np.concatenate(rows, axis=1), strict=True)))

    return cells.groupBy("part").applyInArrow(compare, "a bigint, b bigint, n bigint")


def near_duplicate_classes(
    docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE, recall: float = 0.999
) -> DataFrame:
    """Say for every document which class of near duplicates it belongs to.

    ``docs`` has a whole-number doc_id and text; other columns are ignored.
    Returns doc_id, class_id (the smallest doc_id of the class), n_copies (documents
    with the same n-grams, itself included) and n_links (how many other texts are similar to its text).

    A document that resembles no other is a class of its own, as is every text
    without words.  Repeated rows count as copies.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = store(sketches(docs, size, first_picks(threshold, recall)))
    sets = store(
        described.where(F.col("sketch").isNotNull())
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count(F.lit(1)).alias("n_copies"),
            *[F.first(column).alias(column) for column in ("sketch", "tokens")],
        )
    )
    links = store(candidate_links(sets.where("set_id is not null").select("set_id", "sketch", "tokens"), threshold, recall))
    linked = mark_likely(docs, "doc_id", links.select(F.explode(F.array("a", "b")).alias("doc_id"))).where("likely")
    grams = shingle_sets(linked.select("doc_id", "text"), size).dropDuplicates(["set_id"])
    links = store(links_in_groups(grams, connected(links), threshold))
    degree = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = connected(links.where("a != b")).join(degree, "id").withColumnRenamed("id", "set_id")
    known = sets.drop("sketch", "tokens").join(classes, "set_id", "left")
    return described.join(known, ["high", "low"], "left").select(
        "doc_id",
        F.coalesce("class_id", "set_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word sequences."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
