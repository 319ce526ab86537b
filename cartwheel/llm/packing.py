"""Pack documents into training sequences next to their lexical neighbours.

Documents are dealt into shards so that texts with common words meet; the number of shards
grows with the input.  Each shard has its own BM25 inverted index.  A seed document opens a
window, the index returns the unused documents most like it, and they fill the window in
order.  A document that does not fit is cut, and its rest opens the next window, so every
window but a shard's last is full.  The last is cut into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.quality import let
from cartwheel.llm.tokens import word_tokenizer
from cartwheel.llm.work import text_bytes

OTHER_ORDER = 0x2545F4914F6CDD1D  # turns the order of hashes into another one
PARTITION_BYTES = 256 << 20  # most text in a task, however much there is in all
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
K1, B = 1.2, 0.75
COMMON = 16  # a term in more than one of so many documents has a row of scores for all of them
TOP = 32  # ranked first; the others only if a window needs them


class Bm25Shard:
    """An inverted index over the token ids of some documents."""

    def __init__(self, documents: list[np.ndarray]):
        lengths = np.array([len(d) for d in documents], np.float64)
        terms, counts = zip(*[np.unique(d, return_counts=True) for d in documents])
        self.terms, tf = np.concatenate(terms), np.concatenate(counts)
        sizes = np.array([len(t) for t in terms])
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(documents)), sizes)
        df = np.bincount(self.terms)
        idf = np.log1p((len(documents) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        self.weights = idf[self.terms] * tf * (K1 + 1) / (tf + norm[owner])
        by_term = np.argsort(self.terms, kind="stable")
        self.owners, self.scores = owner[by_term], self.weights[by_term]
        self.ends = np.cumsum(df)
        self.df, self.size = df, len(documents)
        common = np.flatnonzero(df > len(documents) / COMMON)
        self.row = np.full(len(df), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(documents)), np.float32)
        inside = self.row[self.terms] >= 0
        self.rows[self.row[self.terms[inside]], owner[inside]] = self.weights[inside]

    def likeness(self, seed: int) -> np.ndarray:
        """Every document's score with all terms of the seed as the query."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]]
        rows = self.row[terms]
        terms = terms[rows < 0]
        counts = self.df[terms]
        places = np.arange(counts.sum()) + np.repeat(self.ends[terms] - np.cumsum(counts), counts)
        return np.bincount(self.owners[places], self.scores[places], self.size) + self.rows[rows[rows >= 0]].sum(axis=0)

    def ranked(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents, those most like the seed first."""
        open_ones = np.flatnonzero(unused)
        found = -self.likeness(seed)[open_ones]
        if len(found) > TOP:
            best = np.argpartition(found, TOP)[:TOP]
            yield from open_ones[best[np.argsort(found[best], kind="stable")]].tolist()
            found[best] = 1
            open_ones, found = open_ones[found <= 0], found[found <= 0]
        yield from open_ones[np.argsort(found, kind="stable")].tolist()


def fill(documents: list[np.ndarray], length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, end); every token is in exactly one."""
    index = Bm25Shard(documents)
    unused = np.array([len(d) > 0 for d in documents])
    next_seed, rest = 0, None
    while True:
        if rest is None:
            while next_seed < len(documents) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(documents):
                return
            rest = (next_seed, 0)
            unused[next_seed] = False
        seed, start = rest
        end = min(len(documents[seed]), start + length)
        window, room = [(seed, start, end)], length - (end - start)
        rest = (seed, end) if end < len(documents[seed]) else None
        if room:
            for d in index.ranked(seed, unused):
                end = min(len(documents[d]), room)
                window.append((d, 0, end))
                unused[d] = False
                room -= end
                if not room:
                    rest = (d, end) if end < len(documents[d]) else None
                    break
        yield window


def binary_parts(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a window into sequences whose lengths are powers of two, largest first."""
    total = sum(end - start for _, start, end in window)
    part, room = [], 1 << (total.bit_length() - 1)
    for d, start, end in window:
        while start < end:
            cut = min(end, start + room)
            part.append((d, start, cut))
            room -= cut - start
            total -= cut - start
            start = cut
            if not room:
                yield part
                part, room = [], 1 << (total.bit_length() - 1) if total else 0


def packed_shard(ids: list, tokens: list[np.ndarray], first: int, length: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one shard, and the number of its sequences."""
    rows, sequence = [], first
    for window in fill(tokens, length):
        full = sum(end - start for _, start, end in window) == length
        for part in [window] if full else binary_parts(window):
            offset = 0
            for d, start, end in part:
                rows.append((ids[d], start, end - start, tokens[d][start:end].tobytes(), len(tokens[d]), sequence, offset))
                offset += end - start
            sequence += 1
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names), sequence - first


def lexical_keys(text: Column) -> Column:
    """Two words that similar texts are likely to share: those with the smallest hashes, by two orders.

    Where many texts agree in the first, the second keeps like texts together.
    """
    hashes = F.transform(F.split(F.coalesce(text, F.lit("")), " "), lambda w: F.xxhash64(w))
    other = lambda h: F.array_min(F.transform(h, lambda x: x.bitwiseXOR(F.lit(OTHER_ORDER))))
    return let(hashes, lambda h: F.struct(F.array_min(h).alias("first"), other(h).alias("second"))).alias("near")


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 2,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most `length` tokens.

    One row per piece: its document, the place of its first token there (start), its length
    and tokens (little-endian unsigned 32-bit ids), the document's token count, and its
    sequence and place in it (offset).  Every document ends with `end_id`, so null and empty
    texts are one token long.  Every row is packed on its own, also repeated ones and those
    without an id.  `shard_tokens` bounds what one index holds (one longer document is a
    shard by itself).
    """

    def work(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], np.uint32).tobytes()
        ids, tokens, held, sequence = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                found = np.frombuffer(b"".join([*tokenizer.encode(raw), end]), np.uint32)
                if held and held + len(found) > shard_tokens:
                    out, n = packed_shard(ids, tokens, sequence, length)
                    yield out
                    ids, tokens, held, sequence = [], [], 0, sequence + n
                ids.append(doc_id)
                tokens.append(found)
                held += len(found)
        if ids:
            yield packed_shard(ids, tokens, sequence, length)[0]

    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), lexical_keys(F.col("text")))
    parts = text_bytes(docs) // PARTITION_BYTES
    more = [parts] if parts > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    dealt = dealt.repartitionByRange(*more, "near", "doc_id").sortWithinPartitions("near", "doc_id")
    return dealt.select("doc_id", "text").mapInArrow(work, PIECES)
