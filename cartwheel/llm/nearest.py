"""Exact nearest vectors by inner product, found with MaxScore.

Each dimension is a query term whose postings are the components of a block of vectors.  The
greatest contribution that a block can make to a term bounds what the terms not yet read can
add.  Terms are read by falling bound: those without which no vector reaches the query's k-th
best score so far are essential and read for all vectors, the others only for vectors that can
still compete.  No vector is left out that could belong to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.vectors import matrix
from cartwheel.llm.work import stored

QUERY_BLOCK = 1024
VECTOR_BLOCK = 2048
FIRST_BLOCK = 256  # vectors read in full, to have scores that others must reach
TERM_STEP = 8
BLOCKS = "rows binary, ids binary, asked binary, components binary, type string"
FOUND = "query_row long, query_id long, vec_id long, row long, score long"


def pack(rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    """One block of vectors as a row, its components in the smallest integer type that holds them."""
    kind = np.result_type(np.min_scalar_type(min(x.min(initial=0), -1)), np.min_scalar_type(x.max(initial=0)))
    kind = kind if kind.kind == "i" else np.dtype(np.int64)
    values = [[a.tobytes()] for a in (rows, ids, asked, x.astype(kind))] + [[kind.str]]
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["rows", "ids", "asked", "components", "type"])


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, ids = np.frombuffer(block["rows"], np.int64), np.frombuffer(block["ids"], np.int64)
    x = np.frombuffer(block["components"], block["type"]).astype(np.int64)
    return rows, ids, np.frombuffer(block["asked"], bool), x.reshape(len(rows), -1)


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.num_rows:
            yield pack(b["row"].to_numpy(), b["id"].to_numpy(), b["asked"].to_numpy(zero_copy_only=False), matrix(b["x"]))


def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors asked for, in blocks of their own."""
    waiting, n = [], 0
    for b in batches:
        for block in b.to_pylist():
            rows, ids, asked, x = unpack(block)
            for at in np.array_split(np.flatnonzero(asked), -(-int(asked.sum()) // QUERY_BLOCK) or 1):
                waiting.append((rows[at], ids[at], asked[at], x[at]))
                n += len(at)
                if n >= QUERY_BLOCK:
                    yield pack(*join_blocks(waiting))
                    waiting, n = [], 0
    if n:
        yield pack(*join_blocks(waiting))


def join_blocks(blocks: list[tuple]) -> list[np.ndarray]:
    width = max(b[3].shape[1] for b in blocks)
    wide = [np.pad(b[3], ((0, 0), (0, width - b[3].shape[1]))) for b in blocks]
    return [np.concatenate([b[i] for b in blocks]) for i in range(3)] + [np.concatenate(wide)]


class Best:
    """The k best vectors found so far for each query of a block."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, q: np.ndarray, k: int):
        self.rows, self.ids, self.q, self.k = rows, ids, q, k
        self.found = np.zeros((4, 0), np.int64)  # query, score, id, row
        self.least = np.full(len(rows), -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([query, score.astype(np.int64), ids, rows])], axis=1)
        found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.least[last[0]] = last[1]

    def read(self, rows: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Take in a block of vectors."""
        width = min(x.shape[1], self.q.shape[1])
        x, q = x[:, :width], self.q[:, :width]
        largest = width * int(np.abs(x).max(initial=0)) * int(np.abs(q).max(initial=0))
        if largest >= 1 << 63:
            raise OverflowError("inner products beyond 64 bits")
        kind = np.float64 if largest < 1 << 53 else np.int64  # products of doubles are exact up to there
        postings, q = x.T.astype(kind), q.astype(kind)
        first = 0
        for last in [FIRST_BLOCK, *range(FIRST_BLOCK + VECTOR_BLOCK, len(rows) + VECTOR_BLOCK, VECTOR_BLOCK)]:
            self.read_terms(rows[first:last], ids[first:last], np.ascontiguousarray(postings[:, first:last]), q)
            first = last

    def read_terms(self, rows: np.ndarray, ids: np.ndarray, postings: np.ndarray, q: np.ndarray) -> None:
        if not len(rows):
            return
        most, least = (np.maximum(q * f(postings, axis=1), 0) for f in (np.max, np.min))
        bound = np.maximum(most, least)
        terms = np.argsort(-bound.sum(axis=0), kind="stable")
        bound, q, postings = bound[:, terms], q[:, terms], postings[terms]
        rest = np.zeros((len(q), len(terms) + 1))
        rest[:, :-1] = np.cumsum(bound[:, ::-1], axis=1)[:, ::-1]
        # The essential terms of all queries: without them no vector reaches any query's k-th best.
        competes = (rest >= self.least[:, None]).any(axis=0)
        n = len(terms) if np.isinf(self.least).any() else int(np.flatnonzero(competes)[-1]) + 1 if competes.any() else 0
        n = min(n, len(terms))
        score = q[:, :n] @ postings[:n]
        query, vector = np.nonzero(score + rest[:, n, None] >= self.least[:, None])
        score = score[query, vector]
        while n < len(terms) and len(query):
            step = slice(n, n + TERM_STEP)
            score = score + np.einsum("ij,ji->i", q[query, step], postings[step, vector])
            n = min(n + TERM_STEP, len(terms))
            still = score + rest[query, n] >= self.least[query]
            query, vector, score = query[still], vector[still], score[still]
        other = rows[vector] != self.rows[query]
        query, vector, score = query[other], vector[other], score[other]
        self.add(query, score, ids[vector], rows[vector])


def search(k: int):
    """Read pairs of a block of vectors and a block of queries; give each query's best of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for b in batches:
            for i in range(b.num_rows):
                pair = {name: b[name][i].as_py() for name in b.schema.names}
                rows, ids, _, q = unpack({name[6:]: v for name, v in pair.items() if name.startswith("query_")})
                own = best.setdefault(int(rows[0]), Best(rows, ids, q, k))
                rows, ids, _, x = unpack(pair)
                own.read(rows, ids, x)
        for own in best.values():
            query, score, ids, rows = own.found
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (own.rows[query], own.ids[query], ids, rows, score)], [c.split()[0] for c in FOUND.split(", ")])

    return run


def nearest(vectors: DataFrame, asked: Column, k: int = 5, id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """For each vector asked for, the k others with the greatest inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.  `column` holds
    whole numbers.  Rows without an id or a vector take no part.  Shorter vectors count as ending
    in zeros.  Of repeated rows each is a vector of its own, asked for and found separately.
    Scores beyond 64 bits are an error.

    Vectors are written in blocks of some thousand; each meets each block of queries once,
    and only the k best of each task go on.
    """
    ask = F.coalesce(asked, F.lit(False)).alias("asked")
    known = vectors.where(F.col(id).isNotNull() & F.col(column).isNotNull())
    rows = known.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), ask, F.col(column).alias("x"))
    blocks = stored(rows.mapInArrow(pack_rows, BLOCKS), "vectors")
    queries = stored(blocks.mapInArrow(pack_queries, BLOCKS), "queries")
    pairs = blocks.crossJoin(queries.select([F.col(c).alias(f"query_{c}") for c in queries.columns]))
    found = pairs.mapInArrow(search(k), FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
