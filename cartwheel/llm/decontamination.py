"""Find benchmark passages inside documents by winnowed fingerprints.

Both sides hash every run of `GRAM` words and keep the smallest hash of each sliding window
of such runs, so any shared span of `window` words has a fingerprint in common.  Where the
fingerprints of a document meet those of the benchmark, the windows around the place are
compared with the benchmark's, which extends the hit to its full span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import ALPHANUMERIC, grams, hashed_words
from cartwheel.llm.work import free_name

GRAM = 5
FOUND = {"n_words": "long", "spans": "array<struct<start:long,end:long>>", "items": "array<string>"}


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every `width` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out


def winnowed(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of a run of word hashes."""
    found = grams(words, GRAM)
    width = window - GRAM + 1
    if len(found) < width:
        return np.zeros(0, np.int64), found[:0]
    low = sliding_min(found, width)
    kept = np.zeros(len(found), bool)
    for i in range(width):
        kept[i : i + len(low)] |= found[i : i + len(low)] == low
    places = np.flatnonzero(kept)
    return places, found[places]


class BenchmarkBlock:
    """Fingerprints and windows of some benchmark items.

    Items shorter than a window are one window of their own length; their few lengths are
    looked up at every place of a document.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        prints, by_length = [np.zeros(0, np.uint64)], {}
        ids = [i for i, _ in items]
        for words in hashed_words(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC):
            for d in range(words.documents):
                own = words.hashes[words.first[d] : words.first[d + 1]]
                if len(own):
                    size = min(window, len(own))
                    by_length.setdefault(size, []).append((words.rows + d, np.unique(grams(own, size))))
                    prints.append(winnowed(own, window)[1])
        self.prints = np.unique(np.concatenate(prints))
        self.by_length = {}
        for size, found in by_length.items():
            hashes = np.concatenate([h for _, h in found])
            owners = np.repeat([i for i, _ in found], [len(h) for _, h in found])
            order = np.argsort(hashes, kind="stable")
            self.by_length[size] = hashes[order], owners[order]
        self.ids = ids

    def search(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of a document's words inside windows, and the items they come from."""
        spans, items = [], set()
        for size, (hashes, owners) in self.by_length.items():
            if size == self.window:
                places, own = winnowed(words, size)
                places = places[member(own, self.prints)]
                if not len(places):
                    continue
                reach = np.unique(places[:, None] - np.arange(size - GRAM + 1))
                reach = reach[(reach >= 0) & (reach <= len(words) - size)]
                around = grams(words, size)[reach]
            else:
                around = grams(words, size)
                reach = np.arange(len(around))
            hit = member(around, hashes)
            if hit.any():
                spans += [(int(p), int(p) + size) for p in reach[hit]]
                found = np.unique(around[hit])
                a, b = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
                items.update(self.ids[i] for x, y in zip(a, b) for i in owners[x:y])
        return spans, items


def member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    """The benchmark's items in blocks of bounded size."""
    block, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    for item_id, text in rows.toLocalIterator():
        if held and held + len(text) > block_bytes:
            yield BenchmarkBlock(block, window)
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield BenchmarkBlock(block, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents with the benchmark passages they hold.

    Adds n_words (words of letters and digits, case ignored), spans (word positions inside
    a window that an item holds too, merged, end exclusive) and items (ids of those items as
    text, sorted).  A window is `window` words of an item, or all of a shorter one.  Names
    already taken get an underscore.  Null and empty texts have no words; items without
    words match nothing, and items without an id count for spans only.  The benchmark is
    searched in blocks of at most `block_bytes` of text (a longer item alone), one pass over
    the documents for each, so neither the driver nor a task holds more of it.
    """
    names = []
    for name, kind in FOUND.items():
        names.append(free_name(docs, name))
        docs = docs.withColumn(names[-1], F.lit(None).cast(kind))
    blocks = benchmark_blocks(benchmark, window, block_bytes)
    first = next(blocks, None) or BenchmarkBlock([], window)
    docs = search_block(docs, first, names)
    for block in blocks:
        docs = search_block(docs, block, names)
    return docs


def search_block(docs: DataFrame, block: BenchmarkBlock, names: list[str]) -> DataFrame:
    """Add what one block finds to the columns of spans and items."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    text_at, (words_at, spans_at, items_at) = docs.columns.index("text"), [docs.columns.index(n) for n in names]

    def work(batches):
        block = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            before = batch.column(spans_at).to_pylist(), batch.column(items_at).to_pylist()
            for words in hashed_words(batch.column(text_at), ALPHANUMERIC):
                for d in range(words.documents):
                    own = words.hashes[words.first[d] : words.first[d + 1]]
                    found, ids = block.search(own)
                    found += [(s["start"], s["end"]) for s in before[0][words.rows + d] or []]
                    counts.append(len(own))
                    spans.append([{"start": a, "end": b} for a, b in merged(found)])
                    items.append(sorted({i for i in ids if i is not None}.union(before[1][words.rows + d] or [])))
            columns = batch.columns
            for at, values in ((words_at, counts), (spans_at, spans), (items_at, items)):
                columns[at] = pa.array(values, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(work, docs.schema)


def hit_words(spans):
    """Number of words inside spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_hit, n_words):
    """At least a twentieth of the words are benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
