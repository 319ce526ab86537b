"""Point-in-time churn features and the 90-day reorder label.

At a cutoff day D, a person's *history* is their base orders (delivered, with
purchase, delivered and estimated times) delivered before 00:00 of D + 1.  The
features describe the history; the label looks at the first delivery after the
last history delivery.

The history measures, the label and the history state are one conditional
aggregation per person over the base orders (a single shuffle): the last history
delivery is before the cut and every later base delivery is after it, so "the
next delivery after the last one" is the earliest delivery at or after the cut.
Item value and review score use a looser order filter (delivered status and
time only) and are pre-aggregated per order before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cartwheel.functions.columns import (
    fraction_days,
    money,
    ratio_half_up,
    seconds_between,
)
from cartwheel.operators.ranking import materialize
from cartwheel.plans.orders import base_orders, history_cut, loose_history_orders
from cartwheel.sources.schemas import MONEY

TRAINING_CUTOFF = dt.date(2018, 6, 1)
SCORING_SNAPSHOT = dt.date(2018, 8, 1)
LABEL_DAYS = 90
UNKNOWN_STATE = "Unknown"

FEATURE_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customer_unique_id", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", IntegerType()),
        StructField("monetary", MONEY),
        StructField("avg_delivery_days", DecimalType(10, 2)),
        StructField("late_rate", DecimalType(10, 4)),
        StructField("avg_review_score", DecimalType(10, 2)),
        StructField("customer_state", StringType()),
    ]
)
TRAINING_SCHEMA = StructType(FEATURE_SCHEMA.fields + [StructField("will_reorder_90d", IntegerType())])


def _when_in(condition: Column, value: Column) -> Column:
    return F.when(condition, value)


def history_measures(base: DataFrame, day: dt.date) -> DataFrame:
    """One row per person with history at ``day``: every base-order measure in one aggregation.

    Columns: customer_unique_id, last_delivered_ts, next_delivered_ts, frequency,
    delivery_s, late_n, history_state.  ``order_id`` is unique in the order extract,
    so counting history rows counts distinct history orders.
    """
    cut = history_cut(day)
    in_history = F.col("delivered_ts") < cut
    per_person = base.groupBy("customer_unique_id").agg(
        F.max(_when_in(in_history, F.col("delivered_ts"))).alias("last_delivered_ts"),
        F.min(_when_in(~in_history, F.col("delivered_ts"))).alias("next_delivered_ts"),
        F.count(_when_in(in_history, F.lit(1))).cast("int").alias("frequency"),
        F.sum(_when_in(in_history, seconds_between(F.col("purchase_ts"), F.col("delivered_ts")))).alias(
            "delivery_s"
        ),
        F.sum(_when_in(in_history, (F.col("delivered_ts") > F.col("estimated_ts")).cast("long"))).alias("late_n"),
        F.max(_when_in(in_history, F.col("customer_state"))).alias("history_state"),
    )
    return per_person.where(F.col("last_delivered_ts").isNotNull())


def recency_frequency(measures: DataFrame, day: dt.date) -> DataFrame:
    """Calendar-day recency of the last history delivery and distinct history orders."""
    return measures.select(
        "customer_unique_id",
        F.datediff(F.lit(day), F.to_date("last_delivered_ts")).cast("int").alias("recency_days"),
        "frequency",
    )


def delivery_ops(measures: DataFrame) -> DataFrame:
    """Mean delivery days (2 places) and late share (4 places) over history orders."""
    return measures.select(
        "customer_unique_id",
        fraction_days(F.col("delivery_s"), F.col("frequency"), 2).cast("decimal(10,2)").alias("avg_delivery_days"),
        ratio_half_up(F.col("late_n"), F.col("frequency"), 4).cast("decimal(10,4)").alias("late_rate"),
    )


def label_column(last: Column, following: Column, days: int = LABEL_DAYS) -> Column:
    """1 when the next delivery is at most ``days`` after the last one (exactly ``days`` counts)."""
    within = following.isNotNull() & (following <= F.timestamp_add("DAY", F.lit(days), last))
    return F.when(within, 1).otherwise(0).cast("int")


def next_order_after(base: DataFrame, day: dt.date) -> DataFrame:
    """Per person with history: last history delivery and the next strictly later base delivery."""
    return history_measures(base, day).select("customer_unique_id", "last_delivered_ts", "next_delivered_ts")


def next_order_after_range_join(base: DataFrame, day: dt.date) -> DataFrame:
    """Same result as :func:`next_order_after` written as the equi-key + inequality join.

    Kept as an executable statement of the definition; the fused aggregation is the
    one the jobs use (one shuffle, no join fan-out per person).
    """
    cut = history_cut(day)
    last = (
        base.where(F.col("delivered_ts") < cut)
        .groupBy("customer_unique_id")
        .agg(F.max("delivered_ts").alias("last_delivered_ts"))
    )
    later = base.select("customer_unique_id", F.col("delivered_ts").alias("_ts"))
    joined = last.join(
        later,
        (last["customer_unique_id"] == later["customer_unique_id"]) & (later["_ts"] > last["last_delivered_ts"]),
        "left",
    )
    return joined.groupBy(last["customer_unique_id"], last["last_delivered_ts"]).agg(
        F.min("_ts").alias("next_delivered_ts")
    )


def churn_labels(next_orders: DataFrame, days: int = LABEL_DAYS) -> DataFrame:
    """will_reorder_90d per person from their last and next deliveries."""
    return next_orders.select(
        "customer_unique_id",
        label_column(F.col("last_delivered_ts"), F.col("next_delivered_ts"), days).alias("will_reorder_90d"),
    )


def item_value_per_order(items: DataFrame) -> DataFrame:
    """price + freight_value per order (2-decimal money, exact sums)."""
    return items.groupBy("order_id").agg(
        F.sum(money(F.col("price")) + money(F.col("freight_value"))).alias("item_value")
    )


def review_sums_per_order(reviews: DataFrame) -> DataFrame:
    """Sum and count of non-null review scores per order (every review row counts)."""
    return (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n"))
    )


def monetary_and_reviews(
    orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame, day: dt.date
) -> DataFrame:
    """Per person over loose history orders: item value and review sums, one join per order.

    Columns: customer_unique_id, monetary (null without lines), score_sum, score_n.
    """
    joined = (
        loose_history_orders(orders, customers, day)
        .join(item_value_per_order(items), "order_id", "left")
        .join(review_sums_per_order(reviews), "order_id", "left")
    )
    return joined.groupBy("customer_unique_id").agg(
        F.sum("item_value").cast(MONEY).alias("monetary"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )


def churn_monetary(orders: DataFrame, customers: DataFrame, items: DataFrame, day: dt.date) -> DataFrame:
    """Item value (price + freight) per person over orders delivered before the day after ``day``."""
    joined = loose_history_orders(orders, customers, day).join(item_value_per_order(items), "order_id")
    return joined.groupBy("customer_unique_id").agg(F.sum("item_value").cast(MONEY).alias("monetary"))


def churn_reviews(orders: DataFrame, customers: DataFrame, reviews: DataFrame, day: dt.date) -> DataFrame:
    """Mean review score per person over reviews of loose history orders, whatever the review date."""
    joined = loose_history_orders(orders, customers, day).join(review_sums_per_order(reviews), "order_id")
    sums = joined.groupBy("customer_unique_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")
    )
    return sums.select(
        "customer_unique_id",
        ratio_half_up(F.col("score_sum"), F.col("score_n"), 2).cast("decimal(10,2)").alias("avg_review_score"),
    )


def customer_home_state(customers: DataFrame) -> DataFrame:
    """Greatest non-null state over all of a person's accounts (bytes), null if none."""
    return customers.groupBy("customer_unique_id").agg(F.max("customer_state").alias("customer_state"))


def review_median(features: DataFrame) -> Column:
    """Exact median of the non-null mean review scores of ``features``, as a 1-row frame's column.

    Mean scores lie in [1, 5] with 2 decimals (at most 401 distinct values), so the
    exact percentile aggregate holds a bounded counter map.  The two middle values
    have 2 decimals, so their midpoint is exact at 3 decimals before rounding to 2.
    """
    return F.percentile(F.col("avg_review_score"), 0.5)


def fill_review_median(features: DataFrame) -> DataFrame:
    """Fill null avg_review_score with the median of the non-null ones, half away from zero to 2 places."""
    median = features.agg(
        F.round(review_median(features).cast("decimal(12,3)"), 2).cast("decimal(10,2)").alias("_median")
    )
    return (
        features.crossJoin(F.broadcast(median))
        .withColumn("avg_review_score", F.coalesce("avg_review_score", "_median"))
        .drop("_median")
    )


def churn_features(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    day: dt.date,
    labelled: bool,
) -> DataFrame:
    """Feature rows per person with history at ``day``.

    ``labelled=True`` gives the training set (state over all accounts, with the
    reorder label); ``labelled=False`` the scoring set (state over the accounts of
    history orders only, no label).
    """
    measures = history_measures(base_orders(orders, customers), day)
    extra = monetary_and_reviews(orders, customers, items, reviews, day)
    rows = measures.join(extra, "customer_unique_id", "left")
    if labelled:
        rows = rows.join(customer_home_state(customers), "customer_unique_id", "left")
        state = F.col("customer_state")
    else:
        state = F.col("history_state")
    out = rows.select(
        F.lit(day).alias("snapshot_date"),
        "customer_unique_id",
        F.datediff(F.lit(day), F.to_date("last_delivered_ts")).cast("int").alias("recency_days"),
        "frequency",
        F.coalesce(F.col("monetary"), F.lit(0).cast(MONEY)).cast(MONEY).alias("monetary"),
        fraction_days(F.col("delivery_s"), F.col("frequency"), 2).cast("decimal(10,2)").alias("avg_delivery_days"),
        ratio_half_up(F.col("late_n"), F.col("frequency"), 4).cast("decimal(10,4)").alias("late_rate"),
        ratio_half_up(F.col("score_sum"), F.col("score_n"), 2).cast("decimal(10,2)").alias("avg_review_score"),
        F.coalesce(state, F.lit(UNKNOWN_STATE)).alias("customer_state"),
        label_column(F.col("last_delivered_ts"), F.col("next_delivered_ts")).alias("will_reorder_90d"),
    )
    out = fill_review_median(materialize(out))  # read twice: for the median and for the rows
    names = TRAINING_SCHEMA.fieldNames() if labelled else FEATURE_SCHEMA.fieldNames()
    return out.select(*names)


def churn_ml_dataset(orders, customers, items, reviews, day: dt.date = TRAINING_CUTOFF) -> DataFrame:
    """Labelled training rows at cutoff ``day``."""
    return churn_features(orders, customers, items, reviews, day, labelled=True)


def churn_features_snapshot(orders, customers, items, reviews, day: dt.date = SCORING_SNAPSHOT) -> DataFrame:
    """Unlabelled scoring rows at snapshot ``day``."""
    return churn_features(orders, customers, items, reviews, day, labelled=False)


def label_balance(dataset: DataFrame) -> DataFrame:
    """Rows per label value (null its own row) with its share of all rows."""
    counts = dataset.groupBy(F.col("will_reorder_90d").alias("label")).agg(F.count(F.lit(1)).alias("persons"))
    total = dataset.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("label").cast("int"), "persons", (F.col("persons") / F.col("_n")).cast("double").alias("rate")
    )
