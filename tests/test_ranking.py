"""Distributed rank, running totals, rank quintiles and exact percentiles against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.ranking import exact_percentiles, rank_score, with_positions, with_running_totals


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_positions_match_sorted_order_with_heavy_ties(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rng = random.Random(7)
        # A third of the rows share one value, the rest spread over a few values.
        rows = [(i, 0 if i % 3 == 0 else rng.randint(1, 5)) for i in range(15000)]
        df = spark.createDataFrame(rows, "id long, v int")
        got = {r["id"]: r["position"] for r in with_positions(df, [F.col("v"), F.col("id")]).collect()}
        want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_running_totals_match_cumulative_sum(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, w int")
    out = with_running_totals(df, [F.col("k").desc()], {"cum": F.col("w")}).collect()
    got = {r["k"]: r["cum"] for r in out}
    total = 0
    for k, w in sorted(rows, reverse=True):
        total += w
        assert got[k] == total


@pytest.mark.parametrize("n,sizes", [(7, [2, 1, 1, 1, 2]), (5, [1, 1, 1, 1, 1]), (2, [1, 0, 0, 0, 1])])
def test_rank_score_bins(spark, n, sizes):
    df = spark.range(1, n + 1).select(rank_score(F.col("id"), F.lit(n)).alias("s"))
    counts = {r["s"]: r["count"] for r in df.groupBy("s").count().collect()}
    assert [counts.get(b, 0) for b in range(1, 6)] == sizes


def test_rank_score_matches_qcut_formula(spark):
    for n in (3, 10, 11, 999, 1000, 1001):
        df = spark.range(1, n + 1).select("id", rank_score(F.col("id"), F.lit(n)).alias("s"))
        got = [r["s"] for r in df.orderBy("id").collect()]
        edges = [1 + (n - 1) * k / 5 for k in range(6)]
        want = [next(b for b in range(1, 6) if r <= edges[b]) if r > 1 else 1 for r in range(1, n + 1)]
        assert got == want


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 40)) for _ in range(3001)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.05, 0.2, 0.5, 0.95, 1.0]
    got = {r["p"]: r["value"] for r in exact_percentiles(df, "x", probs).collect()}
    clean = np.array([v for v in values if v is not None])
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(clean, p)), abs=1e-9)


def test_exact_percentiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["value"] for r in exact_percentiles(df, "x", [0.5]).collect()] == [None]


def test_grouped_percentiles_match_numpy(spark):
    from cartwheel.operators.ranking import exact_percentiles_by

    rng = random.Random(11)
    # One group holds most rows (a hot key); another holds a single value.
    rows = [("hot", float(rng.randint(0, 9))) for _ in range(2000)] + [("small", 3.5)]
    rows += [("mid", float(rng.randint(0, 100))) for _ in range(99)] + [("mid", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_percentiles_by(df, "g", "x", [0.25, 0.5, 0.95]).collect()}
    for g in ("hot", "small", "mid"):
        values = np.array([x for k, x in rows if k == g and x is not None])
        for p in (0.25, 0.5, 0.95):
            assert got[(g, p)] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)
