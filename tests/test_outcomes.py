"""Logged scores against what persons did afterwards."""

import datetime as dt
from cartwheel.plans.outcomes import delivery_days, logged_score_outcomes, outcomes_at

BASE = "customer_unique_id string, delivered_ts timestamp_ntz"
DAY = dt.date(2018, 3, 1)


def at(day, clock="12:00:00"):
    return dt.datetime.fromisoformat(f"{day} {clock}")


def test_each_date_has_its_own_outcome(spark):
    base = spark.createDataFrame(
        [
            ("a", at("2018-03-01", "23:59:59")), ("a", at("2018-05-30", "23:59:59")),  # exactly 90 days later
            ("b", at("2018-03-01", "00:00:00")), ("b", at("2018-05-30", "00:00:01")),  # a second too late
            ("c", at("2018-03-02", "00:00:00")),  # no history on 1 March
            ("d", at("2018-01-05")), ("d", at("2018-02-05")), ("d", at("2018-03-05")),
        ],
        BASE,
    )
    asked = spark.createDataFrame([(p, d) for p in "abcdx" for d in (DAY, dt.date(2018, 1, 31))] + [(None, DAY)], "customer_unique_id string, snapshot_date date")
    found = {(r[0], r[1]): r[2] for r in outcomes_at(delivery_days(base), asked).collect()}
    assert found == {("a", DAY): 1, ("b", DAY): 0, ("d", DAY): 1, ("d", dt.date(2018, 1, 31)): 1}


def test_every_log_row_counts_once(spark):
    base = spark.createDataFrame([("a", at("2018-02-01")), ("a", at("2018-03-05")), ("z", at("2018-05-31", "00:00:00"))], BASE)
    log = [("r", DAY, "High", "a", 0.5), ("r", DAY, "high", "a", 0.5), ("r", DAY, "high", None, 0.9), ("r", DAY, "low", "x", 0.1), ("s", None, "low", "a", 0.1)]
    rows = spark.createDataFrame(log, "run_id string, snapshot_date date, risk_bucket string, customer_unique_id string, p double")
    rows = rows.selectExpr("*", "cast(p as decimal(10,6)) reorder_proba_90d")
    found = sorted(map(tuple, logged_score_outcomes(rows, base).collect()))
    assert found == [("r", DAY, "high", True, 3, 2, 2, 0.5, 1.0), ("r", DAY, "low", True, 1, 0, 0, None, None)]
    before = base.where("customer_unique_id = 'a'")
    assert {r.complete for r in logged_score_outcomes(rows, before).collect()} == {False}
