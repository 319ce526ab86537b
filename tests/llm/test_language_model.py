"""Scores against a plain backoff model, and held-out texts against single words."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.language_model import DISCOUNT, PRIOR, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class Plain:
    """The model from its definition, in dictionaries."""

    def __init__(self, texts):
        self.single, self.pairs, self.after = Counter(), Counter(), Counter()
        for text in texts:
            self.single.update(tokens(text))
            self.pairs.update(zip(["start", *tokens(text)], tokens(text)))
        for (a, _), n in self.pairs.items():
            self.after[a] += n
        self.n, self.v = sum(self.single.values()), len(self.single)

    def probability(self, a, b):
        root = (max(self.single[b] - DISCOUNT, 0) + DISCOUNT * self.v / (self.v + 1)) / self.n
        return (self.pairs[a, b] + PRIOR * root) / (self.after[a] + PRIOR)

    def row(self, i, text, held):
        own = tokens(text)
        base = sum(math.log10((self.single[t] + 1) / (self.n + self.v + 1)) for t in own)
        score = sum(math.log10(self.probability(a, b)) for a, b in zip(["start", *own], own))
        return i, held, len(own), sum(self.single[t] > 0 for t in own), self.n, pytest.approx(base), pytest.approx(score)


def plain(rows, held):
    model = Plain([text for i, text in rows if not held(i)])
    for state in ["start", b"a", b"never seen"]:
        assert sum(model.probability(state, word) for word in [*model.single, "one more"]) == pytest.approx(1)
    return [model.row(i, text, held(i)) for i, text in rows]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 3000])
def test_equals_plain_model(documents, chunk_bytes):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(["A", "b", "é", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(60)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "A b " * 9000), (7, rows[7][1])]
    got = score_texts(documents(rows), F.col("doc_id") % 7 == 2, chunk_bytes).collect()
    key = lambda r: (r[0], r[2])
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows, lambda i: i % 7 == 2), key=key)


def test_without_training_or_documents(documents):
    assert score_texts(documents([]), F.lit(False)).count() == 0
    assert score_texts(documents([(1, "a b")]), F.lit(True)).first().score == 0


def test_random_letters_score_below_texts(documents):
    """Held-out sentences of known words, seen or unseen pairs, against letters in any order."""
    rng = random.Random(3)
    subjects, verbs, things = "the dog,a cat,my friend,one child".split(","), "sees hears likes finds".split(), "the house,a tree,some bread,the river".split(",")
    sentence = lambda: " and ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(things)}" for _ in range(4))
    letters = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(20))
    rows = [(i, sentence()) for i in range(300)] + [(i, letters()) for i in range(300, 350)]
    found = score_texts(documents(rows), F.col("doc_id") >= 250).where("held_out").collect()
    mean = lambda r: r.score / r.n_tokens
    assert max(mean(r) for r in found if r.doc_id >= 300) < min(mean(r) for r in found if r.doc_id < 300)
    assert all(r.score > r.base_score for r in found if r.doc_id < 300)
