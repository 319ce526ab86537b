"""What persons did after they were scored: the reorder label at each score's own date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.plans.churn import LABEL_DAYS, label_column


def delivery_days(base: DataFrame) -> DataFrame:
    """First and last delivery of each person on each day; at most one row per person and calendar day."""
    return base.groupBy("customer_unique_id", F.to_date("delivered_ts").alias("day")).agg(
        F.min("delivered_ts").alias("first_ts"), F.max("delivered_ts").alias("last_ts")
    )


def outcomes_at(days: DataFrame, asked: DataFrame) -> DataFrame:
    """The reorder label of each asked (customer_unique_id, snapshot_date), as of that date.

    A person's deliveries and dates are sorted together once: before a date stands the last
    delivery of its history, after it the next one.  Pairs without history give no row.
    """
    dates = asked.where("customer_unique_id is not null and snapshot_date is not null").distinct()
    events = days.withColumn("asked", F.lit(False)).unionByName(
        dates.select("customer_unique_id", F.col("snapshot_date").alias("day"), F.lit(True).alias("asked")), allowMissingColumns=True
    )
    person = Window.partitionBy("customer_unique_id")
    # Deliveries on the date itself are history, so they come before it.
    last = F.last("last_ts", ignorenulls=True).over(person.orderBy("day", "asked"))
    following = F.last("first_ts", ignorenulls=True).over(person.orderBy(F.desc("day"), F.desc("asked")))
    found = events.select("customer_unique_id", "day", "asked", last.alias("last_ts"), following.alias("next_ts"))
    return found.where("asked and last_ts is not null").select(
        "customer_unique_id", F.col("day").alias("snapshot_date"), label_column(F.col("last_ts"), F.col("next_ts")).alias("will_reorder_90d")
    )


def logged_score_outcomes(log: DataFrame, base: DataFrame) -> DataFrame:
    """Predicted against actual reorder rate of each logged snapshot run, per risk band.

    `known` counts log rows whose person had history at the run's date; both rates cover those
    rows and are null without any.  `complete` says whether every label window has passed since.
    """
    keys = ["run_id", "snapshot_date", "risk_bucket"]
    # One row per run, band and person: repeated rows, and rows without a person, shrink before the join.
    rows = log.where(F.col("snapshot_date").isNotNull()).withColumn("risk_bucket", F.lower("risk_bucket"))
    rows = rows.groupBy(*keys, "customer_unique_id").agg(F.count("*").alias("n"), F.sum("reorder_proba_90d").alias("prob"))
    days = delivery_days(base)
    outcomes = outcomes_at(days, rows.select("customer_unique_id", "snapshot_date"))
    known = F.col("will_reorder_90d").isNotNull()
    sums = rows.join(outcomes, ["customer_unique_id", "snapshot_date"], "left").groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.col("n") * F.col("will_reorder_90d")), F.lit(0)).alias("reorders"),
        F.sum(F.when(known, F.col("prob"))).alias("prob"),
    )
    latest = F.broadcast(days.agg(F.max("last_ts").alias("latest")))
    passed = F.col("latest") >= F.date_add("snapshot_date", LABEL_DAYS + 1).cast("timestamp_ntz")
    share = lambda part: F.try_divide(F.col(part).cast("double"), F.col("known"))
    return sums.crossJoin(latest).select(
        *keys, F.coalesce(passed, F.lit(False)).alias("complete"), "rows", "known", "reorders", share("prob").alias("avg_prob"), share("reorders").alias("actual_rate")
    )
