"""Vectorised word hashing over the text buffers of Arrow batches.

Texts are handled as UTF-8 bytes.  A word's 64-bit hash comes from prefix sums of a
polynomial over the bytes, so all words of many documents are hashed in a few numpy
passes, without a Python step per word.  Hashes are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20
PORTION_ROWS = 500

# Bytes that belong to a word: all but blanks and the control characters tab to carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
# Bytes that belong to a word of letters and digits: ASCII digits and letters, and all beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint64)
LOWER[0x41:0x5B] += 32
LOWER += np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse, kept for the next call."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return [p[:n] for p in _powers]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xCA5A826395121157)
    h ^= h >> np.uint64(32)
    return h


def portions(batches: Iterator[pa.RecordBatch], rows: int = PORTION_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of at most so many rows, so that what is made of one part is small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return ends.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


@dataclass
class Words:
    """Words of consecutive documents.

    rows: index of the first document; first: index of each document's first word, one more
    than documents; hashes, starts, ends: of each word, byte positions counted from `base`.
    """

    rows: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    base: int

    @property
    def documents(self) -> int:
        return len(self.first) - 1


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of documents of at most `limit` bytes together, a longer one alone."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, min(b, n)
        a = min(b, n)


def hashed_words(column, word_byte: np.ndarray = NOT_BLANK) -> Iterator[Words]:
    """Hash the words of every text, letters A to Z taken as small ones."""
    offsets, data = text_buffer(column)
    for a, b in slices(offsets):
        bounds = offsets[a : b + 1] - offsets[a]
        part = data[offsets[a] : offsets[b]]
        n = len(part)
        inside = word_byte[part]
        first_byte = np.zeros(n + 1, bool)
        first_byte[bounds] = True
        before = np.empty(n, bool)
        before[:1] = False
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | first_byte[:-1]))
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | first_byte[1:])) + 1
        power, inverse = powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LOWER[part] * power[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(a, np.searchsorted(starts, bounds), hashes, starts, ends, int(offsets[a]))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; fewer positions than words by k - 1."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= STEP
        out += hashes[j : j + n]
    return mix(out)


