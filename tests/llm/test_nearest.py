"""Nearest vectors against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import nearest as module
from cartwheel.llm.nearest import nearest
from cartwheel.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, k, step):
    """(query, rank, found, score) from all products of the usable rows."""
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows]
    out = []
    for a, (i, q) in enumerate(usable):
        if i % step == 0:
            scores = sorted((-int(q @ x), j) for b, (j, x) in enumerate(usable) if a != b)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 0.8])
def test_equals_all_products(spark, monkeypatch, spread):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 12)) * spread ** np.arange(12)
    vectors[100:300] = vectors[100]  # a large group of copies: ties go to the smaller id
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(vectors)]
    odd = [(901, None), (910, [1.0, None]), (920, [float("nan")]), (930, [float("inf"), 1.0])]
    table = spark.createDataFrame([r + (0,) for r in rows + odd], SCHEMA).repartition(5)
    found = nearest(whole_vectors(table), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 10)


def test_few_repeated_and_short_vectors(spark):
    rows = [(0, [1.0, 1.0]), (0, [1.0, 1.0]), (1, [1.0]), (2, []), (None, [9.0, 9.0])]
    found = nearest(whole_vectors(spark.createDataFrame([r + (0,) for r in rows], SCHEMA)), F.col("vec_id") == 0)
    per_query = [(0, 1, 0, 131072), (0, 2, 1, 65536), (0, 3, 2, 0)]
    assert sorted(map(tuple, found.collect())) == sorted(per_query * 2)
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(whole_vectors(empty), F.col("vec_id") == 0).count() == 0


def test_terms_are_skipped_only_where_no_vector_can_compete():
    random = np.random.default_rng(6)
    x = (random.normal(size=(5000, 16)) * 100 * 0.6 ** np.arange(16)).astype(np.int64)
    ids = np.arange(5000)
    best = module.Best(ids[:50], ids[:50], x[:50], 3)
    for part in np.array_split(ids, 3):
        best.read(part, part, x[part])
    scores = x[:50] @ x.T
    scores[ids[:50], ids[:50]] = scores.min() - 1
    expected = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :3]
    assert (best.found[2].reshape(50, 3) == expected).all()
