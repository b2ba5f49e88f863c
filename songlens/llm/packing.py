"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised, ended with a separator id and placed, as they
stream by, into open bins: each goes to the open bin it fills best.  The number
of open bins is fixed.  Their free spaces form a bitset, so the best bin is the
lowest set bit at or above the document's length.  When no bin fits and all are
open, the fullest one closes and makes room for a new bin.

A document is placed when it is read, so the job is one pass without a
shuffle: each task packs what it scans, and leaves at most its last open bins
partly filled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.text_arrays import slices

SEQUENCE_LENGTH = 2048
OPEN_BINS = 4096
CACHED_WORDS = 500_000


class OpenBins:
    """A fixed number of open bins, found by their free space."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0) -> None:
        self.capacity, self.max_open, self.next_id = capacity, max_open, first_id
        self.free = 0  # bit f is set if an open bin has f places left
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) for an item of 1 to ``capacity`` places."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.n_open == self.max_open:
                self._take((self.free & -self.free).bit_length() - 1)
            space, chosen = self.capacity, self.next_id
            self.next_id += 1
        if space > length:
            self.bins[space - length].append(chosen)
            self.free |= 1 << (space - length)
            self.n_open += 1
        return chosen, self.capacity - space

    def _take(self, space: int) -> int:
        bins = self.bins[space]
        chosen = bins.pop()
        if not bins:
            self.free ^= 1 << space
        self.n_open -= 1
        return chosen


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it can be seen, else one above 255."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unseen = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(unseen)}


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    Most of a tokenizer's time goes into rare words.  For byte-level vocabularies with a
    word-end suffix, which drop white space and split letters from symbols,
    each distinct run of letters or symbols is therefore tokenised once and
    remembered.  Words not used for a while are forgotten.  Other vocabularies get whole texts.
    """

    _LETTERS_SYMBOLS = re.compile(rb"([A-Za-z\x80-\xff]+)([!-&(-/:;=-@[-^`{-~]+)")
    _BYTE_LETTERS = _byte_letters()

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _letter_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of the words that consist of letters, also in normal form, and so need no splitting.

        They are normalised together and then looked up one by one.
        """
        texts = [(w, text) for w in words if (text := w.decode()).isalpha()]
        if not texts:
            return {}
        normal = [text for _, text in texts]
        if self.tokenizer.normalizer:
            normal = self.tokenizer.normalizer.normalize_str(" ".join(normal)).split(" ")
        tokenize, ids, found = self.tokenizer.model.tokenize, {}, {}
        for (word, _), text in zip(texts, normal, strict=True):
            if text not in ids and text.isalpha():
                spelt = text if text.isascii() else text.encode().decode("latin-1").translate(self._BYTE_LETTERS)
                ids[text] = array("I", [token.id for token in tokenize(spelt)]).tobytes()
            if text in ids:
                found[word] = ids[text]
        return found

    def _learn(self, words: set[bytes]) -> None:
        split = {w: m.groups() for w in words if (m := self._LETTERS_SYMBOLS.fullmatch(w))}
        starts = {a for a, _ in split.values()}
        letters = {a: self.known[a] for a in starts if a.isascii() and a in self.known}
        letters |= self._letter_ids([*(starts - letters.keys()), *(w for w in words if w not in split and w not in starts)])
        split = {w: parts for w, parts in split.items() if parts[0] in letters}
        others = [*{b for _, b in split.values()}, *(w for w in words if w not in split and w not in letters)]
        symbols = dict(zip(others, self._encode([w.decode() for w in others]), strict=True))
        self.known.update((w, letters[w] if w in letters else symbols[w]) for w in words if w not in split)
        self.known.update((w, letters[a] + symbols[b]) for w, (a, b) in split.items())

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text; null is an empty one."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        if not self.by_word:
            return self._encode([text or "" for text in texts.to_pylist()])
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [w for w in distinct if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        self._learn({w for w in new if w not in older})
        found = [known[w] for w in distinct]
        # Put the ids of each word in its place, all words at once.
        lengths, index = np.fromiter(map(len, found), np.int64, len(found)) // 4, coded.indices.to_numpy()
        starts, n = np.cumsum(lengths) - lengths, lengths[index]
        ends = np.cumsum(n)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts[index] - ends + n, n) + np.arange(n.sum())]
        cuts = np.append(0, ends)[words.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so tasks that follow each other share what it has learnt."""
    return WordTokenizer(definition)


PIECES = "piece int, start bigint, length bigint, ids array<int>, sequence_id bigint, offset bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
    separator: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Place every document's token ids in sequences of at most ``sequence_length``.

    Only documents longer than a sequence are cut, into full pieces and a last,
    shorter one.  Returns a row per piece: doc_id, piece (from 0), start (ids of
    the document before it), length, ids, sequence_id, offset (its place in
    the sequence) and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers.  The pieces of a
    sequence follow each other without gaps.  A plan of places alone leaves the ids null (``with_ids=False``).

    A null or empty text is a document of the separator alone.  Null ids and
    repeated rows are packed like any others; other columns are ignored.  The
    tokenizer file is read once and sent to the tasks, so they need no copy.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([separator], "<u4").tobytes()
    id_type = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition.value)
        bins = OpenBins(sequence_length, open_bins, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, parts, places = [], [], [], [], [], []
            for row, found in enumerate(tokenizer.encode(batch.column(1))):
                ids = np.frombuffer(found + end, "<i4")
                for piece, start in enumerate(range(0, len(ids), sequence_length)):
                    part = ids[start : start + sequence_length]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    parts.append(part)
                    places.append(bins.place(len(part)))
            offsets = np.zeros(len(parts) + 1, np.int32)
            np.cumsum(lengths, out=offsets[1:])
            sequence, offset = zip(*places, strict=True)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts))) if with_ids else pa.nulls(len(parts), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    ids,
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array([zlib.crc32(part) for part in parts], pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "ids_crc32"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, f"doc_id {id_type}, {PIECES}")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(), with_ids=False)
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
