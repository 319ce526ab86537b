"""Remove passages that an earlier document has too, byte for byte.

Every window of `WINDOW` bytes has an anchor, the run of `ANCHOR` bytes in it with the smallest
hash, so equal windows have equal anchors wherever they stand.  Neighbouring windows with one
anchor form a segment.  Chunks of documents send hashes of their segments to the tasks that own
the anchors, which tell them which segments an earlier document has whole.  Where different
segments agree on one side of their anchor, as at the edges of a shared passage, the strings
themselves follow: each chunk's strings are a shard with a Burrows-Wheeler transform of its own, the owner merges the
transforms, and intervals of equal windows show which of them came earlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import sliding_min
from cartwheel.llm.language_model import as_table
from cartwheel.llm.text import mix, powers, slices, text_buffer
from cartwheel.llm.transforms import repeated
from cartwheel.llm.work import text_bytes

WINDOW, ANCHOR = 50, 24
SIDE = (WINDOW - ANCHOR) // 2  # a shared window goes that far beyond the anchor on one side at least
FINER = 3  # strings are compared in so many groups for each part
PLACE_BITS = 24
NO_ID = np.iinfo(np.int64).max
KNOWN, OPEN = 1, 2  # a segment is in an earlier document, or may be so in part
ASKED = "chunk long, part long, before binary, after binary, hashes binary, docs binary"
TOLD = "chunk long, part long, states binary"
STRINGS = "chunk long, part long, strings binary, sizes binary, docs binary"
RESULT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"


class Segments:
    """Segments of a chunk's texts, one row each, and one for each distinct string."""

    def __init__(self, table: pa.Table):
        self.offsets, self.data = text_buffer(table["text"])
        self.ids = table["doc_id"].to_numpy()
        found = [self.scan(a, b) for a, b in slices(self.offsets)]
        first, last, self.anchor, self.hash, self.before, self.after = (np.concatenate(c) for c in zip(*found))
        self.first, self.end = first, last + WINDOW
        self.doc = self.ids[np.searchsorted(self.offsets, first, "right") - 1]
        order = np.lexsort((self.doc, self.hash))
        new = np.ones(len(order), bool)
        new[1:] = self.hash[order[1:]] != self.hash[order[:-1]]
        self.distinct = order[new]
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1

    def scan(self, a: int, b: int) -> tuple[np.ndarray, ...]:
        """First and last window of each segment of documents a to b, and hashes.

        They are those of the anchor, of the string, and of the anchor with SIDE bytes before and
        after it; where the string has fewer, its own hash stands for them.
        """
        base = self.offsets[a]
        part = self.data[base : self.offsets[b]]
        n = len(part)
        if n < WINDOW:
            return *[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 4
        power, inverse = powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
        bits = np.uint64(max(PLACE_BITS, n.bit_length()))
        placed = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_min(placed, WINDOW - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        inner = np.ones(n + 1, bool)
        for end in self.offsets[a + 1 : b + 1] - base:
            inner[max(0, end - WINDOW + 1) : end] = False
        windows = np.flatnonzero(inner[: n - WINDOW + 1])
        if not len(windows):
            return windows, windows, *[grams[:0]] * 4
        own = anchors[windows]
        cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
        first, last = windows[np.concatenate([[0], cuts])], windows[np.concatenate([cuts - 1, [len(windows) - 1]])]
        size = (last - first).astype(np.uint64)
        whole = mix((sums[last + WINDOW] - sums[first]) * inverse[first] + size)
        at = own[np.concatenate([[0], cuts])]
        part_hash = lambda i, j: mix((sums[j] - sums[i]) * inverse[i])
        left, right = np.maximum(at - SIDE, first), np.minimum(at + ANCHOR + SIDE, last + WINDOW)
        before = np.where(left == at - SIDE, part_hash(left, at + ANCHOR), whole)
        after = np.where(right == at + ANCHOR + SIDE, part_hash(at, right), whole)
        return first + base, last + base, grams[at], whole, before, after

    def parts(self, parts: int, rows: np.ndarray):
        """(part, those of the rows of `distinct` whose anchors it owns), by document."""
        own = (self.anchor[self.distinct[rows]] % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((self.doc[self.distinct[rows]], own))  # stable, and rows ascend
        bounds = np.searchsorted(own[order], np.arange(parts + 1))
        for p in range(parts):
            if bounds[p] < bounds[p + 1]:
                yield p, rows[order[bounds[p] : bounds[p + 1]]]

    def states(self, parts: int, told: dict[int, bytes]) -> np.ndarray:
        out = np.zeros(len(self.distinct), np.uint8)
        for p, rows in self.parts(parts, np.arange(len(self.distinct))):
            out[rows] = np.frombuffer(told[p], np.uint8)
        return out

    def strings(self, parts: int, states: np.ndarray):
        """(part, rows of `distinct`, strings) of open segments, in byte order of the strings."""
        for p, rows in self.parts(parts * FINER, np.flatnonzero(states == OPEN)):
            found = [self.data[self.first[i] : self.end[i]].tobytes() for i in self.distinct[rows]]
            order = sorted(range(len(found)), key=found.__getitem__)
            yield p, rows[order], [found[i] for i in order]


def ask_segments(parts: int):
    def work(table: pa.Table) -> pa.Table:
        own, chunk = Segments(table), table["chunk"][0].as_py()
        rows = []
        for p, places in own.parts(parts, np.arange(len(own.distinct))):
            at = own.distinct[places]
            sides = [(h[at] >> np.uint64(32)).astype(np.uint32).tobytes() for h in (own.before, own.after)]
            rows.append((chunk, p, *sides, own.hash[at].tobytes(), own.doc[at].tobytes()))
        return as_table(rows, ASKED)

    return work


def tell_states(table: pa.Table) -> pa.Table:
    """For each segment asked for, whether an earlier document has it or others share a side of it."""
    read = lambda name, kind: [np.frombuffer(b, kind) for b in table[name].to_pylist()]
    hashes, docs = read("hashes", np.uint64), np.concatenate(read("docs", np.int64))
    _, one, string = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    earliest = np.full(len(one), NO_ID)
    np.minimum.at(earliest, string, docs)
    shared = np.zeros(len(one), bool)
    for side in ("before", "after"):
        groups, group = np.unique(np.concatenate(read(side, np.uint32))[one], return_inverse=True)
        low, high = np.full(len(groups), NO_ID), np.full(len(groups), np.iinfo(np.int64).min)
        np.minimum.at(low, group, earliest)
        np.maximum.at(high, group, earliest)
        shared |= (low < high)[group]
    states = np.where(docs > earliest[string], KNOWN, np.where(shared[string], OPEN, 0)).astype(np.uint8)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    return as_table([(c, p, s.tobytes()) for c, p, s in zip(table["chunk"].to_pylist(), table["part"].to_pylist(), np.split(states, cuts))], TOLD)


def told_by_part(told: pa.Table) -> dict[int, bytes]:
    return dict(zip(told["part"].to_pylist(), told["states"].to_pylist()))


def ask_strings(parts: int):
    def work(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return as_table([], STRINGS)
        own, chunk = Segments(table), table["chunk"][0].as_py()
        rows = []
        for p, places, strings in own.strings(parts, own.states(parts, told_by_part(told))):
            sizes = np.array([len(s) for s in strings], np.uint16)
            rows.append((chunk, p, b"".join(strings), sizes.tobytes(), own.doc[own.distinct[places]].tobytes()))
        return as_table(rows, STRINGS)

    return work


def tell_windows(parts: int):
    """For each string, a bit for each of its windows that an earlier document has.

    Answers carry the part's number plus the number of parts, to tell them from the states.
    """

    def work(table: pa.Table) -> pa.Table:
        shards = [(np.frombuffer(s, np.uint8), np.frombuffer(n, np.uint16).astype(np.int64)) for s, n in zip(table["strings"].to_pylist(), table["sizes"].to_pylist())]
        interval, _ = repeated(shards, WINDOW)
        sizes = np.concatenate([n for _, n in shards])
        docs = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
        first = np.cumsum(sizes + 1) - (sizes + 1)
        counts = sizes - WINDOW + 1
        string = np.repeat(np.arange(len(sizes)), counts)
        window = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
        group = interval[first[string] + window]
        earliest = np.full(int(interval.max()) + 1, NO_ID)
        np.minimum.at(earliest, group, docs[string])
        masks = np.zeros(len(sizes), np.uint32)
        hit = earliest[group] < docs[string]
        np.bitwise_or.at(masks, string[hit], np.uint32(1) << window[hit].astype(np.uint32))
        cuts = np.cumsum([len(n) for _, n in shards])[:-1]
        rows = zip(table["chunk"].to_pylist(), table["part"].to_pylist(), np.split(masks, cuts))
        return as_table([(c, p + parts, m.tobytes()) for c, p, m in rows], TOLD)

    return work


def cut_documents(parts: int):
    def work(table: pa.Table, told: pa.Table) -> pa.Table:
        own, answers = Segments(table), told_by_part(told)
        states = own.states(parts, answers)
        masks = np.zeros(len(own.distinct), np.uint32)
        for p, places, _ in own.strings(parts, states):
            masks[places] = np.frombuffer(answers[p + parts], np.uint32)
        change = np.zeros(len(own.data) + 1, np.int32)
        whole = (states[own.of] == KNOWN) | (own.doc > own.doc[own.distinct[own.of]])
        np.add.at(change, own.first[whole], 1)
        np.add.at(change, own.end[whole], -1)
        partly = np.flatnonzero(~whole & (masks[own.of] > 0))
        for w in range(WINDOW - ANCHOR + 1):
            at = own.first[partly[(masks[own.of[partly]] >> np.uint32(w)) & np.uint32(1) > 0]] + w
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
        gone = np.cumsum(change[:-1]) > 0
        starts, ends, kept = [], [], []
        for a, b in zip(own.offsets[:-1], own.offsets[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            starts.append(edges[::2])
            ends.append(edges[1::2])
            kept.append(own.data[a:b][~gone[a:b]].tobytes() if len(edges) else own.data[a:b].tobytes())
        ids = pa.array(own.ids, mask=own.ids == NO_ID)
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends)]
        return pa.table([ids, pa.array(np.diff(own.offsets)), *lists, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "starts", "ends", "kept"])

    return work


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = 6 << 20) -> DataFrame:
    """Texts without the bytes covered by a 50-byte string that starts in an earlier document too.

    Earlier means a smaller doc_id; rows without an id come last, rows with one id spare each
    other.  One row per document: n_bytes of the input, starts and ends of the removed runs, and
    the kept bytes, which may cut a letter of several bytes.  Null text is empty.
    """
    parts = max(1, -(-text_bytes(docs) // chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).alias("chunk")
    dealt = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), chunk)
    states = dealt.groupBy("chunk").applyInArrow(ask_segments(parts), ASKED).groupBy("part").applyInArrow(tell_states, TOLD)
    strings = dealt.groupBy("chunk").cogroup(states.groupBy("chunk")).applyInArrow(ask_strings(parts), STRINGS)
    strings = strings.repartition(parts * FINER, "part")  # little data, but much work: no joining of partitions
    windows = strings.groupBy("part").applyInArrow(tell_windows(parts), TOLD)
    return dealt.groupBy("chunk").cogroup(states.unionByName(windows).groupBy("chunk")).applyInArrow(cut_documents(parts), RESULT)
