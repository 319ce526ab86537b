"""Score texts with a weighted backoff automaton learnt from the corpus.

The automaton has a state for each context word and a root.  A word seen after the state's
word follows an arc; any other takes the failure arc to the root, whose arcs are the single
words.  A text is one left-to-right walk that carries the state and adds log-probabilities.

The automaton is never in one place.  Documents are dealt into chunks of bounded size, and
words and word pairs into parts by their hash.  Each chunk sends its distinct words and pairs,
with their counts in its training texts, to the parts that they belong to, and gets the totals
back in the same order.  A row exists only where a chunk has something of a part, so what is
exchanged grows in proportion to the texts, and a word that all texts have is sent once by each
chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import STEP, hashed_words, mix
from cartwheel.llm.work import text_bytes

START, END, ONE = np.uint64(1), np.uint64(2), np.uint64(1)
KEY_BYTES = 6  # low bytes of a key; the high ones choose its part, so few keys of a part agree in them
DISCOUNT = 0.75  # taken from each word's count for words never seen
PRIOR = 32.0  # tokens that the root's arcs count for in each state
ASKED = "chunk long, part long, keys binary, counts binary"
TOLD = "chunk long, part long, counts binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class Chunk:
    """Distinct words and word pairs of a chunk, as sorted keys: odd for words, even for pairs.

    word, state, pair: places of each token, of the word before it and of both in those lists.
    """

    lengths: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    state: np.ndarray
    pair: np.ndarray

    def counts(self, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the chunk's training texts have each word and pair; the start counts once a text."""
        train = np.repeat(~held_out, self.lengths)
        words = np.bincount(self.word[train], minlength=len(self.words))
        words[np.searchsorted(self.words, START | ONE)] += np.count_nonzero(~held_out)
        return words, np.bincount(self.pair[train], minlength=len(self.pairs))


def tokens_of(column) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each text, and the number of tokens of each."""
    spelled, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in hashed_words(column):
        spelled.append(np.insert(words.hashes, words.first[1:], END))
        lengths.append(np.diff(words.first) + 1)
    return np.concatenate(spelled), np.concatenate(lengths)


def read_chunk(column) -> Chunk:
    spelled, lengths = tokens_of(column)
    before = np.empty_like(spelled)
    before[1:] = spelled[:-1]
    before[np.cumsum(lengths) - lengths] = START
    words, place = np.unique(np.concatenate([spelled, [START]]) | ONE, return_inverse=True)
    state = np.empty_like(place[:-1])
    state[1:] = place[:-2]
    state[np.cumsum(lengths) - lengths] = place[-1]
    before *= STEP
    before += spelled
    pairs, pair = np.unique(mix(before) & ~ONE, return_inverse=True)
    return Chunk(lengths, words, pairs, place[:-1], state, pair)


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the keys in the order of their parts, where each part begins there, and which it is."""
    own = (keys >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(own, kind="stable")
    found, starts = np.unique(own[order], return_index=True)
    return order, starts, found


def short_keys(keys: np.ndarray) -> np.ndarray:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]


def read_keys(pieces: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, KEY_BYTES)
    return np.pad(short, ((0, 0), (0, 8 - KEY_BYTES))).view("<u8").ravel()


def ask(parts: int):
    """A chunk's words and pairs with their counts in its training texts, a row for each part."""

    def work(table: pa.Table) -> pa.Table:
        chunk, number = read_chunk(table["text"]), table["chunk"][0].as_py()
        keys = np.concatenate([chunk.words, chunk.pairs])
        counts = np.concatenate(chunk.counts(table["held_out"].to_numpy())).astype(np.uint32)
        order, starts, found = by_part(keys, parts)
        split = lambda values: np.split(values[order], starts[1:])
        return as_table([(number, int(p), k.tobytes(), n.tobytes()) for p, k, n in zip(found, split(short_keys(keys)), split(counts))], ASKED)

    return work


def add_up(table: pa.Table) -> pa.Table:
    """Totals over all chunks of one part's words and pairs, for each chunk in its own order."""
    counts = [np.frombuffer(b, np.uint32) for b in table["counts"].to_pylist()]
    _, place = np.unique(read_keys(table["keys"].to_pylist()), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts)).astype(np.uint64)[place]
    told = np.split(totals, np.cumsum([len(n) for n in counts])[:-1])
    return as_table([(c, p, n.tobytes()) for c, p, n in zip(table["chunk"].to_pylist(), table["part"].to_pylist(), told)], TOLD)


def walk(parts: int, tokens: int, types: int):
    """Score a chunk's documents with the totals of its words and pairs."""

    def work(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return as_table([], SCORES)
        chunk = read_chunk(table["text"])
        order, _, _ = by_part(np.concatenate([chunk.words, chunk.pairs]), parts)
        totals = np.empty(len(order))
        totals[order] = np.frombuffer(b"".join(told.sort_by("part")["counts"].to_pylist()), np.uint64)
        words, pairs = np.split(totals, [len(chunk.words)])
        unseen = DISCOUNT * types / (types + 1)  # the same for every word, one never seen included
        root = (np.maximum(words - DISCOUNT, 0) + unseen) / tokens if tokens else np.ones(len(words))
        word = chunk.word
        steps = np.log10((pairs[chunk.pair] + PRIOR * root[word]) / (words[chunk.state] + PRIOR))
        base = np.log10((words[word] + 1) / (tokens + types + 1))
        first = np.cumsum(chunk.lengths) - chunk.lengths
        add = lambda values: np.add.reduceat(values, first)
        values = chunk.lengths, add((words[word] > 0).astype(np.int64)), np.full(len(first), tokens), add(base), add(steps)
        return pa.table([table["doc_id"], table["held_out"], *[pa.array(v) for v in values]], names=[c.split()[0] for c in SCORES.split(", ")])

    return work


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        words, counts = np.unique(tokens_of(b["text"])[0] | ONE, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["key", "n"])


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.table([pa.array(list(c), kinds[t]) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names=names)


def score_texts(docs: DataFrame, held_out: Column, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    One row per document: its token count (words and an end), how many were seen in training,
    the number of training tokens, base_score (single words with one added to each count) and
    score (the automaton's).  Letters A to Z count as small ones.  Null and empty texts are an
    end alone; repeated rows are scored and counted each.  In every state the probabilities of
    all words seen in training and of one that was not add up to one.
    """
    parts = max(1, -(-text_bytes(docs) // chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).alias("chunk")
    dealt = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"), chunk)
    words = dealt.where(~F.col("held_out")).select("text").mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    asked = dealt.groupBy("chunk").applyInArrow(ask(parts), ASKED)
    told = asked.groupBy("part").applyInArrow(add_up, TOLD)
    return dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(walk(parts, tokens, types), SCORES)
