"""Scoring documents for quality by how well known good and bad texts help to compress them.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad.  A document is compressed with each of them, in pieces short enough for the
dictionary to matter up to the end of long texts.  The difference between the two
sizes, divided by their sum, is its evidence; a logistic curve fitted on
labelled documents outside the dictionaries turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.text_arrays import byte_view, slices
from songlens.llm.toxicity import held_out

TRAINING_DOCUMENTS = 6_000
DICTIONARY_BYTES = 112_640
SAMPLE_BYTES = 32 << 20
PIECE_BYTES = 1024
LEVEL = 3


@dataclass
class CompressionModel:
    """Dictionaries of bad and good text, and the curve from size difference to score."""

    bad: zstandard.ZstdCompressionDict
    good: zstandard.ZstdCompressionDict
    slope: float = 0.0
    offset: float = 0.0

    def __reduce__(self):
        parts = [(d.as_bytes(), d.dict_id() == 0) for d in (self.bad, self.good)]
        return _load_model, (*parts, self.slope, self.offset)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each text; more is better, 0 for an empty one."""
        for dictionary in (self.bad, self.good):
            dictionary.precompute_compress(level=LEVEL)
        bad, good = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False)
            for d in (self.bad, self.good)
        )
        out = np.zeros(len(texts))
        for row, text in enumerate(_buffers(texts)):
            parts = _pieces(text)
            sizes = [sum(len(tool.compress(part)) for part in parts) for tool in (bad, good)]
            out[row] = (sizes[0] - sizes[1]) / max(1, sum(sizes))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -35, 35)))


def _load_model(bad: tuple[bytes, bool], good: tuple[bytes, bool], slope: float, offset: float) -> CompressionModel:
    return CompressionModel(*(_dictionary(data, raw) for data, raw in (bad, good)), slope, offset)


def _dictionary(data: bytes, raw: bool) -> zstandard.ZstdCompressionDict:
    kind = zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_FULLDICT
    return zstandard.ZstdCompressionDict(data, dict_type=kind)


def _buffers(texts: pa.Array) -> list[memoryview]:
    data, offsets = byte_view(texts)
    view = memoryview(data)
    return [view[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _pieces(text: memoryview) -> list[memoryview]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def build_dictionary(pieces: list[bytes]) -> zstandard.ZstdCompressionDict:
    """What recurs in the pieces; with too few of them to learn from, the pieces themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL)
    except (zstandard.ZstdError, ValueError):
        return _dictionary(b"\n".join([b"", *pieces, b""])[-DICTIONARY_BYTES:].rjust(8, b"\n"), True)


def fit_curve(evidence: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to the share of good texts.

    The labels are pulled slightly towards one half, so the curve stays finite when
    the evidence separates them fully, and is flat at one half without any text.
    """
    n_good = good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    scale = evidence.std() or 1.0 if len(evidence) else 1.0
    x = np.stack([evidence / scale, np.ones(len(evidence))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -35, 35)))
        bend = (x * p * (1 - p)) @ x.T + np.eye(2) * 1e-3
        line -= np.linalg.solve(bend, x @ (p - target) + 1e-3 * line)
    return float(line[0] / scale), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> CompressionModel:
    """Learn from at most ``sample`` documents of each label (``quality`` 0 or 1; others are ignored).

    Documents are chosen by a hash of their id, so training repeats exactly.  Two thirds go into
    the dictionaries, with at most 32 MB of text per label; the others
    fit the curve.  Training runs in one task and returns only the finished model.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.max("quality").cast("int").alias("quality"))
    bad, good = (known.where(F.col("quality") == q).orderBy(*order).limit(sample) for q in (0, 1))
    fits_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3)) == 0
    rows = docs.select("doc_id", "text").join(F.broadcast(bad.unionByName(good)), "doc_id")
    rows = rows.withColumn("fits_curve", fits_curve).repartition(1)
    ordered = rows.sortWithinPartitions("fits_curve", *order, "text").select("text", "quality", "fits_curve")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, filled, model = ([], []), [0, 0], None
        evidence, good = [np.empty(0)], [np.empty(0, bool)]
        for batch in slices(batches, "text"):
            labels, curve = batch.column(1).to_pylist(), batch.column(2).to_numpy(zero_copy_only=False)
            n = int(np.searchsorted(curve, True))
            for text, label in zip(_buffers(batch.column(0))[:n], labels, strict=False):
                if filled[label] < SAMPLE_BYTES:
                    pieces[label].extend(map(bytes, _pieces(text)))
                    filled[label] += len(text)
            if n < len(batch):
                model = model or CompressionModel(*map(build_dictionary, pieces))
                evidence.append(model.evidence(batch.column(0).slice(n)))
                good.append(np.array(labels[n:]) == 1)
        model = model or CompressionModel(*map(build_dictionary, pieces))
        model.slope, model.offset = fit_curve(np.concatenate(evidence), np.concatenate(good))
        _, parts = model.__reduce__()
        columns = [[parts[0][0]], [parts[0][1]], [parts[1][0]], [parts[1][1]], [model.slope], [model.offset]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bad", "bad_raw", "good", "good_raw", "slope", "offset"])

    schema = "bad binary, bad_raw boolean, good binary, good_raw boolean, slope double, offset double"
    found = ordered.mapInArrow(train, schema).first()
    if found is None:
        return CompressionModel(build_dictionary([]), build_dictionary([]))
    return _load_model((bytes(found.bad), found.bad_raw), (bytes(found.good), found.good_raw), found.slope, found.offset)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return doc_id and score, the probability that a document is good.

    Whole texts are scored, whatever their length.  Null and empty texts get the score of no evidence.
    Repeated rows get equal scores; columns other than doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(shared.value.score(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; the model learns from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
