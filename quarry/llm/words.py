"""Words and word hashes of whole Arrow text columns, without a Python call per word.

A word is a maximal run of bytes other than ASCII white space (space and
``\\t`` to ``\\r``). A chunk of texts is handled as one byte buffer: word bounds
come from a white-space mask, and all words are hashed together from prefix
sums of a polynomial over the buffer, modulo 2^64. Memory is bounded by the
chunk (``CHUNK_BYTES`` of text, or one longer text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer (xor-shift and multiply): equal inputs stay equal, others scatter."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
HASH_BYTES = 1 << 19


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each range ``data[start:end]``; starts and ends must not decrease.

    ``data`` holds bytes (with ``lower``, A-Z count as a-z) or 64-bit hashes.
    Equal ranges hash alike wherever they lie.
    """
    table = _LOWER_BYTES if lower else _BYTES
    out = np.empty(len(start), np.uint64)
    up = down = np.zeros(0, np.uint64)
    i = 0
    while i < len(out):
        at = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, at + HASH_BYTES, "right")))
        size = int(end[j - 1]) - at
        if len(up) <= size:
            up = _powers(_BASE, max(size, min(HASH_BYTES, len(data))) + 1)
            down = _powers(pow(_BASE, -1, 1 << 64), len(up))
        sums = np.zeros(size + 1, np.uint64)
        part = data[at:at + size]
        np.cumsum((table[part] if data.dtype == np.uint8 else part) * up[:size], out=sums[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64) * _GOLDEN)
        i = j
    return out


@dataclass
class Words:
    """The words of a chunk of texts: byte bounds in ``data``, and each text's slice of them."""

    data: np.ndarray    # uint8, the texts one after another
    bounds: np.ndarray  # byte offsets of the texts, one more than texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # one past its last byte
    first: np.ndarray   # index of each text's first word, one more than texts

    def hashes(self, lower: bool = True) -> np.ndarray:
        """One 64-bit hash a word; with ``lower`` A-Z count as a-z."""
        return hash_ranges(self.data, self.start, self.end, lower)

    def owner(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and the texts' offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    """Word bounds of every text of a string column (null: no words)."""
    data, bounds = text_bytes(texts)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    word = ~space
    # A text's first byte starts a word even when the text before ends in one.
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(word[1:-1] & (space[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (space[2:] | edge[1:])) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges holding about ``limit`` bytes of ``column``, never within a row."""
    bounds = text_bytes(batch.column(column))[1]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def inner_windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie within one text, and each run's first word."""
    runs = windows(hashes, width)
    owner = words.owner()
    at = np.flatnonzero(owner[:len(runs)] == owner[width - 1:]) if len(runs) else np.zeros(0, np.int64)
    return runs[at], at


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive slices given by their bounds (empty slices: 0)."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
