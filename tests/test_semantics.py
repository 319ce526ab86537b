"""Hand-made cases for the rules the marts depend on (small frames built here, odd rows included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import scoring
from cartwheel.functions.columns import elapsed_days, next_midnight, parse_time, ratio_half_up
from cartwheel.plans import churn, rfm
from cartwheel.plans.rfm import recency_edges, segment_name


def test_recency_edges_fail_when_repeated(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]], "recency_days int")
    with pytest.raises(ValueError, match="repeated"):
        recency_edges(df)


def test_segment_ladder_over_all_score_cells(spark):
    cells = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(cells, "r int, f int, m int")
    named = df.select(segment_name(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    counts = {row["s"]: row["count"] for row in named.groupBy("s").count().collect()}
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 22,
        "New Customers": 10,
        "At Risk": 30,
        "Hibernating": 5,
        "Can't Lose Them": 6,
        "Potential Loyalists": 21,
        "Need Attention": 23,
    }


def test_elapsed_days_on_snapshot_day_is_zero(spark):
    df = spark.createDataFrame([("2018-10-17 17:30:18",)], "t string")
    day = dt.date(2018, 10, 17)
    out = df.select(elapsed_days(parse_time(F.col("t")), next_midnight(F.lit(day))).alias("d")).first()["d"]
    assert out == 0


def test_parse_time_rejects_impossible_text(spark):
    df = spark.createDataFrame(
        [("2018-02-30 10:00:00",), ("0000-00-00 00:00:00",), ("2018-02-28 10:00:00",), (None,), ("2018-02-28",)],
        "t string",
    )
    got = [r["p"] for r in df.select(parse_time(F.col("t")).alias("p")).collect()]
    assert got == [None, None, dt.datetime(2018, 2, 28, 10, 0), None, None]


def test_ratio_half_up_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(33, 8), (-33, 8), (1, 3), (2, 3), (5, 0)], "a long, b long")
    got = [r["q"] for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 2).alias("q")).collect()]
    assert [None if g is None else float(g) for g in got] == [4.13, -4.13, 0.33, 0.67, None]


def _base(spark, rows):
    return spark.createDataFrame(
        [
            (o, p, "SP", dt.datetime.fromisoformat(pt), dt.datetime.fromisoformat(dl), dt.datetime.fromisoformat(es))
            for o, p, pt, dl, es in rows
        ],
        "order_id string, customer_unique_id string, customer_state string, purchase_ts timestamp_ntz, "
        "delivered_ts timestamp_ntz, estimated_ts timestamp_ntz",
    )


def test_label_edges_and_cutoff_day(spark):
    day = dt.date(2018, 6, 1)
    rows = [
        # exactly 90 days later: positive
        ("a1", "a", "2018-05-01 10:00:00", "2018-05-20 08:00:00", "2018-05-25 00:00:00"),
        ("a2", "a", "2018-07-01 10:00:00", "2018-08-18 08:00:00", "2018-08-20 00:00:00"),
        # one second more: negative
        ("b1", "b", "2018-05-01 10:00:00", "2018-05-20 08:00:00", "2018-05-25 00:00:00"),
        ("b2", "b", "2018-07-01 10:00:00", "2018-08-18 08:00:01", "2018-08-20 00:00:00"),
        # delivered at 23:59:59 on the cutoff day: in history; no later order
        ("c1", "c", "2018-05-30 10:00:00", "2018-06-01 23:59:59", "2018-06-05 00:00:00"),
        # only a future order: no history, no row
        ("d1", "d", "2018-06-10 10:00:00", "2018-06-20 10:00:00", "2018-06-25 00:00:00"),
    ]
    labels = churn.churn_labels(churn.next_order_after(_base(spark, rows), day))
    got = {r["customer_unique_id"]: r["will_reorder_90d"] for r in labels.collect()}
    assert got == {"a": 1, "b": 0, "c": 0}
    fused = {tuple(r) for r in churn.next_order_after(_base(spark, rows), day).collect()}
    joined = {tuple(r) for r in churn.next_order_after_range_join(_base(spark, rows), day).collect()}
    assert fused == joined


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(0.2,), (0.1,), (0.0999,), (None,), (float("nan"),)], "p double")
    got = [r["b"] for r in df.select(scoring.risk_bucket(F.col("p"), 0.2).alias("b")).collect()]
    assert got == ["high", "medium", "low", "low", "low"]


def test_suggestions_skip_satisfaction_when_review_is_zero(spark):
    df = spark.createDataFrame(
        [("high", 0.0, 250.0, 0.2, 130.0, 1.0)],
        "risk_bucket string, avg_review_score double, monetary double, late_rate double, recency_days double, "
        "frequency double",
    )
    got = df.select(scoring.suggestions(F.col("risk_bucket")).alias("s")).first()["s"]
    texts = scoring.SUGGESTION_TEXTS
    assert got == [texts["R1"], texts["H1"], texts["H2"], texts["H4"]]


def test_insight_flags_with_nulls(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None)],
        "late_rate double, avg_review_score double, recency_days double, frequency double, monetary double",
    )
    row = df.select(
        scoring.late_flag().alias("late"),
        scoring.low_review_flag().alias("review"),
        scoring.high_recency_flag().alias("recency"),
        scoring.low_frequency_flag().alias("frequency"),
    ).first()
    assert (row["late"], row["review"], row["recency"], row["frequency"]) == (False, False, False, True)


def test_stand_in_score_is_null_with_a_nan_feature(spark):
    df = spark.createDataFrame(
        [(10.0, 1.0, 8.0, 0.0, 4.0), (10.0, float("nan"), 8.0, 0.0, 4.0)],
        "recency_days double, frequency double, avg_delivery_days double, late_rate double, avg_review_score double",
    )
    got = [r["p"] for r in df.select(scoring.stand_in_probability().alias("p")).collect()]
    z = -1.0 - 0.004 * 10 + 0.15 * 1 - 0.01 * 8 - 0.8 * 0 + 0.1 * 4
    assert float(got[0]) == round(1 / (1 + math.exp(-z)), 6)
    assert got[1] is None


def test_rfm_snapshot_on_made_up_orders(spark):
    # Made-up extract rows for the test: two accounts of one person, a capitalised status,
    # a missing purchase time and a repeated payment row.
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2018-10-01 09:00:00"),
            ("o2", "c2", "delivered", "2018-10-17 17:30:18"),
            ("o3", "c1", "Delivered", "2018-10-02 09:00:00"),
            ("o4", "c1", "delivered", None),
            ("o5", "c3", "canceled", "2018-10-18 01:00:00"),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
    )
    customers = spark.createDataFrame(
        [("c1", "p1"), ("c2", "p1"), ("c3", "p2")], "customer_id string, customer_unique_id string"
    )
    payments = spark.createDataFrame(
        [("o1", 10.005), ("o1", 10.005), ("o2", 5.5)], "order_id string, payment_value double"
    )
    row = rfm.rfm_snapshot(orders, customers, payments).first()
    assert row["snapshot_date"] == dt.date(2018, 10, 18)
    assert (row["customer_unique_id"], row["frequency"], row["recency_days"], row["tenure_days"]) == ("p1", 2, 1, 17)
    assert float(row["monetary"]) == pytest.approx(10.01 * 2 + 5.5)
