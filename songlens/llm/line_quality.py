"""Keeping or rejecting documents by labelling their lines.

A linear-chain conditional random field labels each line of a document as
content or boilerplate: the labels depend on what a line looks like and on the
label of the line before.  Viterbi decoding finds the best sequence, and a
document stays if enough of its words are in content lines.  The model is
trained here on a bounded sample of labelled documents.  Labels are given for whole
documents, so each line first gets a label of its own: a good document may hold a
menu, and a bad one a sentence (see :func:`label_lines`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlens.llm.text_arrays import Words, covered, hash_spans, mix, repeated, seen_before, slices, sums_by, window_hashes

TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 500
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_CONTENT = 0.5
SYMBOLS = b"#*$%&|<>"
FEATURES = (
    "bias", "length", "short line", "capitals", "symbols", "digits", "exclamation marks", "word length",
    "repeated words", "repeated line", "ends a sentence", "distinct words",
)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _DIGIT, _CAPITAL = _flags(SYMBOLS), _flags(b"0123456789"), _flags(bytes(range(65, 91)))
_LETTER = _flags(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


@dataclass
class Lines:
    """The lines of a batch of texts: base counts per text, features and number of words per line."""

    counts: dict[str, np.ndarray]
    first: np.ndarray
    features: np.ndarray
    n_words: np.ndarray


def describe(texts: pa.Array) -> Lines:
    """Split texts at line feeds and measure them."""
    words = Words(texts)
    data, offsets, n_docs = words.data, words.offsets, len(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    per_doc = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(per_doc)])
    doc = np.repeat(np.arange(n_docs), per_doc)

    def total(table: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:], dtype=np.int32)
        return (sums[high] - sums[low]).astype(np.int64)

    word_first = np.searchsorted(words.start, start)
    n_words = np.searchsorted(words.start, end) - word_first
    line_of_word = np.repeat(np.arange(len(start)), n_words)
    own = mix(words.doc.astype(np.uint64) + np.uint64(1))
    hashes = words.hashes()
    triples = window_hashes(hashes, 3)
    inside = np.flatnonzero(words.whole(3))
    hits = np.zeros(len(triples), bool)
    hits[inside] = repeated(triples[inside] ^ own[inside])
    in_repeat = covered(hits, 3, len(hashes))
    line_hash = hash_spans(data, start, end) ^ mix(doc.astype(np.uint64) + np.uint64(1))
    with_word = np.flatnonzero(n_words)
    again = np.zeros(len(start), bool)
    again[with_word] = seen_before(line_hash[with_word])
    new_word = ~seen_before(hashes ^ own)

    starts_character = np.arange(256) & 0xC0 != 0x80
    not_space = np.ones(256, bool)
    not_space[[32, 9, 10, 11, 12, 13]] = False
    counts = {
        "n_words": words.count.astype(np.int64),
        "word_chars": total(starts_character & not_space, offsets[:-1], offsets[1:]),
        "n_symbols": total(_SYMBOL, offsets[:-1], offsets[1:]),
        "n_dup_lines": sums_by(doc, again, n_docs),
        "n_repeat_words": sums_by(words.doc, in_repeat, n_docs),
    }
    size, some = np.maximum(end - start, 1), np.maximum(n_words, 1)
    letters = np.maximum(total(_LETTER, start, end), 1)
    last = np.where(end > start, data[np.maximum(end - 1, 0)], 0) if len(data) else np.zeros(len(end), np.uint8)
    features = np.stack(
        [
            np.ones(len(start)),
            np.log1p(n_words) / 5,
            n_words < 4,
            total(_CAPITAL, start, end) / letters,
            np.minimum(1, total(_SYMBOL, start, end) / some),
            total(_DIGIT, start, end) / size,
            np.minimum(1, total(_flags(b"!"), start, end) / some),
            np.minimum(1, size / some / 20),
            sums_by(line_of_word, in_repeat, len(start)) / some,
            again,
            np.isin(last, list(b".?!")),
            sums_by(line_of_word, new_word, len(start)) / some,
        ],
        axis=1,
    )
    return Lines(counts, first, features, n_words)


class LineField:
    """Chain model with the states boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps  # per feature, for state 1; from state, to state

    @staticmethod
    def _columns(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The texts that have a line number t, and those lines, for t = 0, 1, ..."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        ranked = -sizes[order]
        for t in range(int(sizes.max(initial=0))):
            active = order[: np.searchsorted(ranked, -t)]
            yield active, first[active] + t

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely state of every line (Viterbi)."""
        score = np.zeros((len(first) - 1, 2))
        came_from = np.zeros((len(features), 2), np.int8)
        emission = features @ self.weights
        columns = list(self._columns(first))
        for t, (active, lines) in enumerate(columns):
            if t:
                options = score[active][:, :, None] + self.steps
                came_from[lines] = options.argmax(1)
                score[active] = options.max(1)
            score[active, 1] += emission[lines]
        state, out = score.argmax(1), np.zeros(len(features), np.int8)
        for t, (active, lines) in reversed(list(enumerate(columns))):
            out[lines] = state[active]
            if t:
                state[active] = came_from[lines, state[active]]
        return out

    def expected(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content per line, and expected number of steps between states."""
        emission = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        before, after = np.zeros((len(features), 2)), np.zeros((len(features), 2))
        columns = list(self._columns(first))
        for t, (_, lines) in enumerate(columns):
            if t:
                before[lines] = np.logaddexp.reduce(before[lines - 1][:, :, None] + self.steps, axis=1)
            before[lines] += emission[lines]
        steps = np.zeros((2, 2))
        for t, (_, lines) in reversed(list(enumerate(columns))):
            if t:
                ahead = self.steps + (emission[lines] + after[lines])[:, None, :]
                after[lines - 1] = np.logaddexp.reduce(ahead, axis=2)
                joint = before[lines - 1][:, :, None] + ahead
                steps += np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]).sum(0)
        both = before + after
        return np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1])), steps

    @classmethod
    def train(cls, features: np.ndarray, first: np.ndarray, content: np.ndarray, linked: bool = True, rounds: int = 150) -> LineField:
        """Maximum likelihood of the lines' labels with a Gaussian prior, by gradient steps with per-weight rates.

        Without ``linked``, each line is judged by itself.
        """
        label = content.astype(int)
        follows = np.ones(len(label), bool)
        follows[first[:-1]] = False
        at = np.flatnonzero(follows)
        seen = np.bincount(2 * label[at - 1] + label[at], minlength=4).reshape(2, 2)
        model = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        values, mean, square = np.zeros(features.shape[1] + 4), 0.0, 0.0
        for t in range(1, rounds + 1):
            expected, steps = model.expected(features, first)
            slope = np.concatenate([features.T @ (label - expected), linked * (seen - steps).ravel()]) - values
            slope /= max(1, len(features))
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
            model = cls(values[:-4], values[-4:].reshape(2, 2))
        return model


def label_lines(features: np.ndarray, first: np.ndarray, n_words: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Whether each line of labelled documents is content.

    A model of single lines learns how lines of good and of bad documents look, and each line takes the label
    that fits its looks.  Where these would turn the verdict on a document, all its lines take the document's label.
    """
    sizes = np.diff(first)
    doc, own = np.repeat(np.arange(len(good)), sizes), np.repeat(good.astype(bool), sizes)
    looks = LineField.train(features, first, own, linked=False)
    content = features @ looks.weights > 0
    share = sums_by(doc, content * n_words, len(good)) / np.maximum(1, sums_by(doc, n_words, len(good)))
    return np.where(np.repeat((share >= MIN_CONTENT) == good.astype(bool), sizes), content, own)


def train_line_field(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, max_lines: int = TRAINING_LINES) -> LineField:
    """Fit the chain model on at most ``sample`` documents with a quality label, chosen by a hash of their id.

    Only line features of the sample reach the driver, of each document those of the ``max_lines`` lines in its middle.
    Without any labelled document, every line counts as content.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = describe(batch.column(0))
            sizes = np.diff(lines.first)
            taken = np.minimum(sizes, max_lines)
            first = np.concatenate([[0], np.cumsum(taken)])
            middle = np.arange(first[-1]) + np.repeat(lines.first[:-1] + (sizes - taken) // 2 - first[:-1], taken)
            values = pa.array(lines.features[middle].astype(np.float32).ravel())
            features = pa.ListArray.from_arrays(pa.array((first * len(FEATURES)).astype(np.int32)), values)
            n_words = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(lines.n_words[middle].astype(np.int64)))
            columns = [batch.column(1).cast(pa.int32()), features, n_words]
            yield pa.RecordBatch.from_arrays(columns, ["quality", "features", "n_words"])

    found = rows.mapInArrow(measure, "quality int, features array<float>, n_words array<bigint>").toPandas()
    if found.empty:
        return LineField(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))
    first = np.concatenate([[0], np.cumsum(found["n_words"].map(len))])
    features = np.concatenate(found["features"].to_list()).reshape(-1, len(FEATURES)).astype(float)
    content = label_lines(features, first, np.concatenate(found["n_words"].to_list()), found["quality"].to_numpy())
    return LineField.train(features, first, content)


BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(
    docs: DataFrame,
    model: LineField,
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    min_content: float = MIN_CONTENT,
) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``docs`` has a text column; all columns are returned, followed by the base
    counts, base_failed (too short, or too many words in repeated triples),
    content (share of words in content lines) and kept.  Columns of these names in the
    input are replaced.  Null and empty texts have no words and fail.
    """
    added = [*BASE, "base_failed", "content", "kept"]
    docs = docs.drop(*added)
    if docs.columns.count("text") != 1:
        raise ValueError("documents need one text column")
    names, place = [*docs.columns, *added], docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = describe(batch.column(place))
            n_words = lines.counts["n_words"]
            failed = (n_words < min_words) | (lines.counts["n_repeat_words"] > max_repeated * n_words)
            state = model.decode(lines.features, lines.first)
            doc = np.repeat(np.arange(len(n_words)), np.diff(lines.first))
            content = sums_by(doc, state * lines.n_words, len(n_words)) / np.maximum(n_words, 1)
            columns = [lines.counts[c] for c in BASE] + [failed, content, ~failed & (content >= min_content)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names)

    kinds = [(name, T.LongType()) for name in BASE] + [
        ("base_failed", T.BooleanType()),
        ("content", T.DoubleType()),
        ("kept", T.BooleanType()),
    ]
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, kind) for name, kind in kinds)])
    return docs.mapInArrow(judge, schema)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model).drop("text")
