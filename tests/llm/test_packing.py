"""Packed pieces give back every document and waste nothing."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.packing import B, K1, Bm25Shard, pack


def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(documents):
    texts = ["one Two, three!" * n for n in range(40)] + [None, "", "x", "x", "é ́a " * 3000]
    docs = documents(list(enumerate(texts)))
    pieces = pack(docs, path(), length=64, shard_tokens=700).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    tokenizer = Tokenizer.from_file(path())
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        total = sum(p.length for p in own)
        assert total <= 64 and total & (total - 1) == 0


def test_neighbours_share_a_window(documents):
    rows = [(i, " ".join([f"{'apple pear plum' if i % 2 else 'bolt screw nail'}"] * 5)) for i in range(8)]
    kinds = defaultdict(set)
    for p in pack(documents(rows).coalesce(1), path(), length=32).collect():
        if p.start == 0 and p.length > 4:
            kinds[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(k) == 1 for k in kinds.values()) >= len(kinds) - 1


def test_all_terms_are_searched():
    """Scores of a shard against the formula, so that the best neighbours in it are the true ones."""
    rng = np.random.default_rng(4)
    documents = [np.minimum(rng.zipf(1.3, rng.integers(1, 300)), 5000).astype(np.uint32) for _ in range(120)]
    counts = [Counter(d.tolist()) for d in documents]
    df = Counter(t for c in counts for t in c)
    mean = sum(map(len, documents)) / len(documents)

    def score(seed, other):
        idf = lambda t: math.log1p((len(documents) - df[t] + 0.5) / (df[t] + 0.5))
        norm = K1 * (1 - B + B * len(documents[other]) / mean)
        return sum(idf(t) * counts[other][t] * (K1 + 1) / (counts[other][t] + norm) for t in counts[seed])

    shard = Bm25Shard(documents)
    for seed in range(0, 120, 7):
        assert shard.likeness(seed) == pytest.approx([score(seed, d) for d in range(120)], rel=1e-5)


def test_empty_table(documents):
    assert pack(documents([]), path()).count() == 0
