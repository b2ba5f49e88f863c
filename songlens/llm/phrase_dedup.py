"""Removing word passages that occur earlier in the corpus.

A window of 20 words is a repeat if the same words also start earlier: in a
document with a smaller id, or further up in the same one.  Comparing every
window of the corpus would move more data than the corpus itself, so the work
narrows down first:

1. Each text names some of its short phrases: of the phrases in any 20-word
   window, the one with the smallest hash.  Two equal windows name the same
   phrase, so only phrases named at least twice can lie in a repeated window.
2. These recurring phrases are compiled into Aho-Corasick automata, one per
   shard of documents with the phrases that the shard needs, and each shard
   streams its documents through its automaton to locate every occurrence.
3. Only windows around an occurrence are compared across the corpus, by hash
   and place of first occurrence; a shard sends each distinct window once.

The texts are dealt to shards once and that exchange serves all steps.  Hot
passages cost a row per shard, however many documents share them.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlens.llm.text_arrays import Words, covered, seen_before, sliding, window_hashes

WINDOW = 20
PHRASE = 6
SHARD_BYTES = 8 << 20


class ShardWords:
    """Words, phrases and windows of a shard's documents in order of their ids."""

    def __init__(self, docs: pa.Table, window: int, phrase: int) -> None:
        order = pc.sort_indices(docs, sort_keys=[("doc_id", "ascending"), ("text", "ascending")])
        self.docs = docs.take(order).combine_chunks()
        texts = self.docs["text"]
        self.texts = (texts.chunk(0) if texts.num_chunks else pa.array([], texts.type)).fill_null("")
        self.words = Words(self.texts)
        self.window, self.phrase = window, phrase
        self.hashes = self.words.hashes()
        self.phrases = window_hashes(self.hashes, phrase)
        self.whole = self.words.whole(window)

    def named(self) -> np.ndarray:
        """Positions of the phrases that have the smallest hash in some window within one text."""
        span = self.window - self.phrase + 1
        if not self.whole.any():
            return np.empty(0, np.int64)
        lowest = np.where(self.whole, sliding(self.phrases, span), np.uint64(0))
        edge = np.zeros(span - 1, np.uint64)
        best = sliding(np.concatenate([edge, lowest, edge]), span, np.maximum)
        return np.flatnonzero(best == self.phrases)

    def windows(self) -> np.ndarray:
        return window_hashes(self.hashes, self.window)

    def locate(self, recurring: np.ndarray) -> np.ndarray:
        """Windows that contain a recurring phrase, found with an automaton over the shard's texts."""
        named = self.named()
        named = named[np.isin(self.phrases[named], recurring)]
        if not len(named):
            return np.empty(0, np.int64)
        # One character per byte; each word has a space on both sides, and a line feed parts the documents.
        plain = b"\n".join(b" ".join([b"", *t.encode().split(), b""]) for t in self.texts.to_pylist()).decode("latin-1")
        sizes = self.words.end - self.words.start
        gap_after = np.cumsum(sizes + 1) + 2 * self.words.doc
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        _, each = np.unique(self.phrases[named], return_index=True)
        begins = gap_after[named[each]] - sizes[named[each]] - 1
        ends = gap_after[named[each] + self.phrase - 1] + 1
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            automaton.add_word(plain[begin:end])
        automaton.make_automaton()
        found = np.fromiter((end for end, _ in automaton.iter(plain)), np.int64)
        last = np.searchsorted(gap_after, found)
        starts = np.zeros(len(self.hashes), bool)
        starts[last - self.phrase + 1] = True
        # A window contains the phrase if it starts up to (window - phrase) words before it.
        near = covered(starts[::-1], self.window - self.phrase + 1, len(starts))[::-1]
        return np.flatnonzero(near[: len(self.whole)] & self.whole)


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Returns doc_id, text (the kept words, joined by single spaces), n_words and
    n_removed; other columns are ignored.  Windows are judged on the input, not
    on what is left of it.  Null and empty texts have no words.  A null id
    counts as the largest; of rows with equal ids one counts as the earlier.
    Windows are compared by 64-bit hash: in a corpus with a billion recurring
    windows, a false match is expected in one of thirty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(1, math.ceil(total / shard_bytes))
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard"))
    docs = docs.repartition("shard")

    def name(shard: pa.Table) -> pa.Table:
        words = ShardWords(shard, window, phrase)
        found, n = np.unique(words.phrases[words.named()], return_counts=True)
        number = shard["shard"][0].as_py()
        return pa.table({"part": np.full(len(found), number), "phrase": found.view(np.int64), "n": n})

    named = docs.groupBy("shard").applyInArrow(name, "part bigint, phrase bigint, n bigint")
    everywhere = F.sum("n").over(Window.partitionBy("phrase"))
    recurring = named.withColumn("n", everywhere).where(F.col("n") > 1).select("part", "phrase")

    def locate(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        schema = pa.schema([("part", pa.int64()), ("window", pa.int64()), ("id", pa.int64()), ("start", pa.int64())])
        if not shard.num_rows or not phrases.num_rows:
            return schema.empty_table()
        words = ShardWords(shard, window, phrase)
        near = words.locate(phrases["phrase"].to_numpy().view(np.uint64))
        found, first = np.unique(words.windows()[near], return_index=True)
        start = near[first]
        doc = words.words.doc[start]
        ids = words.docs["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()[doc]
        part = np.full(len(found), shard["shard"][0].as_py())
        columns = [part, found.view(np.int64), ids, start - words.words.first[doc]]
        return pa.table(columns, schema=schema)

    by_shard = docs.groupBy("shard")
    windows = by_shard.cogroup(recurring.groupBy("part")).applyInArrow(
        locate, "part bigint, window bigint, id bigint, start bigint"
    )
    first = F.min(F.struct("id", "start", "part")).over(Window.partitionBy("window"))
    elsewhere = windows.withColumn("first", first).where(F.col("first.part") != F.col("part")).select("part", "window")

    def remove(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        words = ShardWords(shard, window, phrase)
        hashes = words.windows()
        inside = np.flatnonzero(words.whole)
        repeat = np.zeros(len(hashes), bool)
        repeat[inside] = seen_before(hashes[inside])
        if repeats.num_rows:
            repeat[inside] |= np.isin(hashes[inside], repeats["window"].to_numpy().view(np.uint64))
        keep = ~covered(repeat, window, len(words.hashes))
        texts, first = [], words.words.first
        for row, text in enumerate(words.texts.to_pylist()):
            own = keep[first[row] : first[row + 1]]
            parts = text.encode().split()
            texts.append(b" ".join(parts if own.all() else [parts[i] for i in np.flatnonzero(own)]).decode())
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        n_words = words.words.count.astype(np.int64)
        return pa.table(
            {"doc_id": words.docs["doc_id"], "text": texts, "n_words": n_words, "n_removed": n_words - np.diff(kept)}
        )

    return by_shard.cogroup(elsewhere.groupBy("part")).applyInArrow(
        remove, f"doc_id {id_type}, text string, n_words bigint, n_removed bigint"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its words, how many repeat an earlier passage of 20 words, and a hash of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = drop_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
