"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions work on whole texts; long
inputs are hashed piece by piece, so memory stays near a few dozen bytes per
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_HASH_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class _PowerTable:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), n)
        return self.up, self.down


_POWER_TABLE = _PowerTable()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_BYTES, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _POWER_TABLE.upto(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (``len(values) - size + 1`` results, at least none)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= _BASE
        out += values[j : j + n]
    return mix(out)


def sliding(values: np.ndarray, size: int, better=np.minimum) -> np.ndarray:
    """Minimum (or other extreme) of each run of ``size`` consecutive values."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = better(out[: len(out) - step], out[step:])
        width += step
    return out


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; text i is ``bytes[offsets[i]:offsets[i + 1]]``, nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = byte_view(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``doc`` is the row of
    the text, and ``first[i]:first[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: pa.Array, spaces: np.ndarray = _IS_SPACE) -> None:
        self.data, self.offsets = byte_view(texts)
        inside = ~spaces[self.data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        filled = self.offsets[:-1][self.offsets[1:] > self.offsets[:-1]]
        begins[filled] = inside[filled]
        lasts = self.offsets[1:][self.offsets[1:] > self.offsets[:-1]] - 1
        finishes[lasts] = inside[lasts]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def whole(self, size: int) -> np.ndarray:
        """For each run of ``size`` consecutive words: whether it lies within one text."""
        n = max(0, len(self.doc) - size + 1)
        return self.doc[:n] == self.doc[size - 1 : size - 1 + n]


def sums_by(index: np.ndarray, weights: np.ndarray | None, n: int) -> np.ndarray:
    """Sum of whole-number weights (default 1) per index as int64."""
    return np.bincount(index, weights, n).astype(np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at an earlier position."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = ranked[1:] == ranked[:-1]
    return out


def covered(hits: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that starts at a hit."""
    change = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(hits)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0
