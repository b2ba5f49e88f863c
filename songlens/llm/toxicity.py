"""Scoring documents for toxicity with a sparse linear model.

Features are hashed words, word pairs and pairs with one word skipped, counted
once per document.  The weights come from follow-the-regularised-leader
(proximal) logistic regression: each weight has its own learning rate, and an
L1 penalty leaves most of them at zero, so the model sent to the tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.text_arrays import Words, mix, slices

BITS = 20
TRAINING_DOCUMENTS = 12_000
HELD_OUT = 5

_SEPARATES = np.ones(256, bool)
_SEPARATES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: words of letters and digits, pairs, and pairs around a word; not yet distinct."""
    words = Words(texts, _SEPARATES)
    words.data = _LOWER[words.data]
    one = words.hashes()
    docs, keys = [words.doc], [one]
    for gap, salt in ((1, 3), (2, 5)):
        near = np.flatnonzero(words.whole(gap + 1))
        docs.append(words.doc[near])
        keys.append(mix(one[near] * np.uint64(salt) + one[near + gap]))
    return np.concatenate(docs), (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64)


class ProximalRegression:
    """Logistic regression trained one document at a time."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> None:
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull, self.seen = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, index: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[index]
        scale = (self.smooth + np.sqrt(self.seen[index])) / self.rate + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / scale)

    def learn(self, index: np.ndarray, label: int) -> None:
        """``index`` are the document's distinct features and the bias."""
        weights = self.weights(index)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        seen = self.seen[index]
        step = (np.sqrt(seen + error**2) - np.sqrt(seen)) / self.rate
        self.pull[index] += error - step * weights
        self.seen[index] = seen + error**2


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, epochs: int = 5) -> np.ndarray:
    """Weights by feature (the last is the bias), learnt from at most ``sample`` labelled documents.

    The sample is chosen and ordered by a hash of the id, so training repeats
    exactly.  It goes through one task, as the model learns from one document
    after the other; only weights other than zero reach the driver.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "toxic")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in slices(batches, "text"):
            doc, index = features(batch.column(0))
            pairs = np.unique((doc << BITS) | index)
            cuts = np.searchsorted(pairs, np.arange(1, len(batch)) << BITS)
            parts = np.split((pairs & ((1 << BITS) - 1)).astype(np.int32), cuts)
            examples += [(np.append(p, 1 << BITS), y) for p, y in zip(parts, batch.column(1).to_pylist(), strict=True)]
        model = ProximalRegression()
        for _ in range(epochs):
            for index, label in examples:
                model.learn(index, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    found = ordered.mapInArrow(train, "feature bigint, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[found["feature"]] = found["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return doc_id and score, the probability that a document is toxic.

    Null and empty texts get the score of the bias alone.  Repeated rows get
    equal scores; columns other than doc_id and text are not read.
    """
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[model.value[0]] = model.value[1]
        for batch in slices(batches, "text"):
            doc, index = features(batch.column(1))
            weighty = table[index] != 0
            pairs = np.unique((doc[weighty] << BITS) | index[weighty])
            total = np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], len(batch)) + table[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; the model learns from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
