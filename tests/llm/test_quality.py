"""Text statistics against plain Python, and outliers among invented documents."""

import math
import random
import re

import numpy as np
import pytest

from cartwheel.llm.quality import FEATURES, POOLED, TYPICAL_WORDS, chi_square, judge_quality, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_python(documents):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a ", "b ", "é", "\n", "\t", "c# ", "𝒳|"]) for _ in range(rng.randrange(150))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a a a a a", "\x85x y z", "one two three four"]
    rows = {r.doc_id: tuple(r)[3:] for r in text_statistics(documents(list(enumerate(texts)))).collect()}
    assert rows == {i: plain(t) for i, t in enumerate(texts)}


def test_outliers(documents):
    rng = random.Random(6)
    some = lambda n: " ".join("x" * rng.randrange(2, 9) + str(rng.randrange(999)) for _ in range(n))
    rows = [(i, some(rng.randrange(30, 400)), "en", f"s{i % 3}", 1) for i in range(600)]
    rows += [(900, " ".join(w + "###$$$" for w in some(200).split()), "en", "s1", 1), (901, some(50), None, None, 1), (902, None, "en", "s1", 0)]
    got = {r.doc_id: r for r in judge_quality(documents(rows)).collect()}
    assert len(got) == len(rows)
    assert not got[900].kept and not got[900].base_failed
    assert got[901].kept and got[902].base_failed and not got[902].kept
    assert sum(got[i].kept for i in range(600)) >= 598


def test_moderate_outliers(documents):
    """Made-up tables with a bar after each word are junk too, though less far off than texts of symbols."""
    rng = random.Random(7)
    some = lambda n, end="": " ".join("x" * rng.randrange(2, 9) + str(rng.randrange(999)) + end for _ in range(n))
    rows = [(i, some(rng.randrange(30, 400)), "en", "s1", 1) for i in range(300)]
    rows += [(i, some(200, "|"), "en", "s1", 1) for i in range(900, 910)]
    got = {r.doc_id: r for r in judge_quality(documents(rows)).collect()}
    assert not any(got[i].kept or got[i].base_failed for i in range(900, 910))
    assert sum(got[i].kept for i in range(300)) >= 299


def vectors(rows):
    typical = sum(r.word_chars for r in rows) / sum(r.n_words for r in rows)
    length = lambda r: math.log((r.word_chars + TYPICAL_WORDS * typical) / (r.n_words + TYPICAL_WORDS))
    vector = lambda r: (math.log1p(r.n_words), length(r), math.log1p(100 * r.n_symbols / r.word_chars), math.log1p(r.n_dup_lines), r.n_repeat_words / r.n_words)
    return np.array([vector(r) for r in rows])


def plain_distances(x, groups, core=0.85, steps=4):
    """Minimum covariance determinant by concentration steps, in matrices."""
    quantile = lambda v, p: np.sort(v, axis=0)[math.ceil(p * len(v)) - 1]
    fine, distance = np.diag([f**2 for _, f in FEATURES.values()]), np.zeros(len(x))

    def measure(own, mean, cov):
        away = x[own] - mean
        distance[own] = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)

    for own in groups:
        low, middle, high = (quantile(x[own], p) for p in (0.25, 0.5, 0.75))
        measure(own, middle, np.diag(((high - low) / 1.349) ** 2) + fine)
    for _ in range(steps):
        near = [x[own[distance[own] <= quantile(distance[own], core)]] for own in groups]
        covs = [np.cov(v.T, bias=True) for v in near]
        pooled = sum(len(v) * c for v, c in zip(near, covs)) / sum(map(len, near))
        for own, v, c in zip(groups, near, covs):
            measure(own, v.mean(axis=0), (len(v) * c + POOLED * pooled) / (len(v) + POOLED) + fine)
    for own in groups:
        distance[own] /= max(quantile(distance[own], 0.5) / chi_square(0.5, len(FEATURES)), 1)
    return distance


def test_fitted_covariance_decides(documents):
    """On one made-up site long texts have long words, on the other length says nothing: the same texts differ there."""
    rng = random.Random(9)

    def text(n, size):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(round(size + rng.uniform(-1, 1)))) for _ in range(round(n)))

    rows = []
    for i in range(300):
        part = rng.random()
        rows.append((i, text(60 * 10**part, 4 + 5 * part), "en", "tied", 1))
        rows.append((1000 + i, text(60 * 10 ** rng.random(), 4 + 5 * part), "en", "free", 1))
    rows += [(2000 + i, text(560, 4.5), "en", "tied" if i % 2 else "free", 1) for i in range(10)]
    got = judge_quality(documents(rows)).collect()
    source = np.array([r.source for r in got])
    expected = plain_distances(vectors(got), [np.flatnonzero(source == s) for s in ("tied", "free")])
    assert [r.distance for r in got] == pytest.approx(expected.tolist(), rel=1e-6)
    assert {(r.source, r.kept) for r in got if r.doc_id >= 2000} == {("tied", False), ("free", True)}


def test_texts_without_words(documents):
    assert not any(r.kept for r in judge_quality(documents([(1, None), (2, ""), (2, " ")])).collect())


def test_empty_table(documents):
    assert judge_quality(documents([])).count() == 0
