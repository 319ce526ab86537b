"""Merge Burrows-Wheeler transforms of string sets by refining their interleave.

Each set is sorted once by itself.  Merging starts with the sets one after the other and, in
each round, deals the merged list out anew by the letters of the transforms.  After h rounds it
is ordered by the first h letters and neighbours that agree in them form one interval, so
repeated strings of a given length appear without sorting all suffixes together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PACKED = 7  # letters of 9 bits in one 64-bit key


@dataclass
class Transform:
    """A set of strings, sorted suffixes as places in the joined text, letters before them, and steps.

    step: for each suffix in sorted order, the order of the suffix one letter longer.
    """

    suffixes: np.ndarray
    letters: np.ndarray
    step: np.ndarray


def transform(data: np.ndarray, lengths: np.ndarray) -> Transform:
    """Transform of distinct strings of UTF-8 text, given in byte order and joined without separators.

    Strings end in a letter below all others.  Suffixes that agree up to their end are ordered
    by the string that follows, the first string following the last.
    """
    sizes = lengths + 1
    first = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    text = np.zeros(total, np.uint64)
    string = np.repeat(np.arange(len(lengths)), sizes)
    inside = np.ones(total, bool)
    inside[first + lengths] = False
    text[inside] = data.astype(np.uint64) + np.uint64(1)
    left = first[string] + sizes[string] - np.arange(total)  # letters up to the end, the end included

    def ahead(values: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros(total, np.uint64)
        out[: total - n] = values[n:]
        out[left <= n] = 0
        return out

    key = np.zeros(total, np.uint64)
    for i in range(PACKED):
        key = key << np.uint64(9) | ahead(text, i)
    span, longest = PACKED, int(sizes.max())
    rank = np.unique(key, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
    while span < longest:
        rank = np.unique(rank << np.uint64(32) | ahead(rank, span), return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        span *= 2
    follows = ((string + 1) % len(lengths)).astype(np.uint64)
    suffixes = np.argsort(rank << np.uint64(32) | follows)
    order = np.empty(total, np.int64)
    order[suffixes] = np.arange(total)
    before = (suffixes - 1) % total
    return Transform(suffixes, text[before].astype(np.uint8), order[before].astype(np.int32))


def repeated(sets: list[tuple[np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Intervals of equal substrings of `length` letters over all sets.

    `sets` are arguments of transform().  Returns, for every place of the sets' texts joined
    with their ends, the interval that the substring from there falls in; places in one
    interval agree in `length` letters if no end lies among them.
    """
    merged = [transform(*s) for s in sets]
    offsets = np.cumsum([0] + [len(t.suffixes) for t in merged])
    letters = np.concatenate([t.letters for t in merged])
    step = np.concatenate([t.step + np.int32(o) for t, o in zip(merged, offsets)])
    place = np.concatenate([t.suffixes + o for t, o in zip(merged, offsets)])
    current, interval = np.arange(offsets[-1], dtype=np.int32), np.zeros(offsets[-1], np.int32)
    for _ in range(length):
        own = letters[current]
        dealt = np.argsort(own, kind="stable")
        own, interval = own[dealt], interval[dealt]
        current = step[current[dealt]]
        starts = np.zeros(len(own), bool)
        starts[1:] = (own[1:] != own[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(starts, dtype=np.int32)
    found = np.empty(offsets[-1], np.int64)
    found[place[current]] = interval
    return found, offsets
