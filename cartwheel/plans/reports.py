"""Report queries over the marts: KPIs, top-k lists, trends, matrices and long formats.

Top-k lists order by the measure and then by a key, so a cut never depends on
the order rows happen to arrive in; ``orderBy(...).limit(k)`` runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import ratio_half_up

ALL = "All"
UNKNOWN_STATE = "Unknown"
RETENTION_PERIODS = tuple(range(1, 7))


def filter_segments(geo: DataFrame, state: str = ALL, segment: str = ALL) -> DataFrame:
    """Exact equality filters on state and segment; 'All' means no filter."""
    out = geo
    if state != ALL:
        out = out.where(F.col("customer_state") == F.lit(state))
    if segment != ALL:
        out = out.where(F.col("segment_name") == F.lit(segment))
    return out


def segment_kpis(geo: DataFrame, state: str = ALL, segment: str = ALL) -> DataFrame:
    """Customer count and mean monetary, frequency and recency (half away from zero, 2 places)."""
    rows = filter_segments(geo, state, segment)
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("monetary").alias("m"),
        F.sum("frequency").alias("f"),
        F.sum("recency_days").alias("r"),
    )
    return sums.select(
        F.col("n").alias("customers"),
        ratio_half_up(F.col("m") * 100, F.col("n") * 100, 2).cast("decimal(18,2)").alias("avg_monetary"),
        ratio_half_up(F.col("f"), F.col("n"), 2).cast("decimal(18,2)").alias("avg_frequency"),
        ratio_half_up(F.col("r"), F.col("n"), 2).cast("decimal(18,2)").alias("avg_recency_days"),
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Persons per segment name."""
    return segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))


def top_states(geo: DataFrame, limit: int = 15) -> DataFrame:
    """States with most segmented persons (null as 'Unknown'), ties by state."""
    counts = geo.groupBy(F.coalesce("customer_state", F.lit(UNKNOWN_STATE)).alias("customer_state")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return counts.orderBy(F.col("customers").desc(), F.col("customer_state").asc()).limit(limit)


def top_customers(geo: DataFrame, limit: int = 50) -> DataFrame:
    """Persons with the highest monetary value, ties by person id."""
    return (
        geo.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_unique_id").asc())
        .limit(limit)
        .select(
            "customer_unique_id",
            "segment_name",
            "customer_state",
            "customer_city",
            "monetary",
            "frequency",
            "recency_days",
        )
    )


def top_categories(category_sales: DataFrame, limit: int = 15) -> DataFrame:
    """Categories with the highest revenue over all months (orders and items summed per month)."""
    totals = category_sales.groupBy("product_category_name").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("items").alias("items"),
    )
    return totals.orderBy(F.col("revenue").desc(), F.col("product_category_name").asc()).limit(limit)


def revenue_trend(category_sales: DataFrame, category: str | None = None) -> DataFrame:
    """Monthly revenue over all categories, or over one exact category name."""
    rows = category_sales
    if category is not None:
        rows = rows.where(F.col("product_category_name") == F.lit(category))
    return rows.groupBy("order_month").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def retention_matrix(cohorts: DataFrame, periods=RETENTION_PERIODS) -> DataFrame:
    """Cohort x period retention percentages (rate * 100), 0 where the cohort has no row.

    The pivot values are given, so Spark does not scan for them first.
    """
    rows = cohorts.where(F.col("period_number").between(min(periods), max(periods)))
    pivot = (
        rows.groupBy("cohort_month")
        .pivot("period_number", list(periods))
        .agg(F.first((F.col("retention_rate") * 100).cast("double")))
    )
    return pivot.select(
        "cohort_month", *[F.coalesce(F.col(str(p)), F.lit(0.0)).alias(f"p{p}") for p in periods]
    )


def retention_log_matrix(matrix: DataFrame, periods=RETENTION_PERIODS) -> DataFrame:
    """Natural log of 1 + each retention percentage, for colour scaling."""
    return matrix.select("cohort_month", *[F.log1p(f"p{p}").alias(f"p{p}") for p in periods])


DELIVERY_METRICS = (("avg_delivery_days", "Actual delivery days"), ("avg_estimated_days", "Estimated delivery days"))
REVIEW_METRICS = (("pct_1_star", "1-star %"), ("pct_5_star", "5-star %"))


def delivery_days_long(delivery: DataFrame) -> DataFrame:
    """Two rows per month: actual and estimated mean delivery days."""
    wide = delivery.select(
        "order_month", *[F.col(c).cast("double").alias(label) for c, label in DELIVERY_METRICS]
    )
    return wide.unpivot("order_month", [label for _, label in DELIVERY_METRICS], "metric", "value")


def review_share_long(reviews: DataFrame) -> DataFrame:
    """Two rows per month: 1-star and 5-star percentages (2 places, half away from zero)."""
    wide = reviews.select(
        "review_month",
        *[F.round(F.col(c) * 100, 2).cast("double").alias(label) for c, label in REVIEW_METRICS],
    )
    return wide.unpivot("review_month", [label for _, label in REVIEW_METRICS], "metric", "value")


def late_vs_review(delivery: DataFrame, reviews: DataFrame) -> DataFrame:
    """Months present in both marts: late rate, mean review score, reviews and late percent."""
    joined = delivery.join(reviews, delivery["order_month"] == reviews["review_month"])
    return joined.select(
        delivery["order_month"],
        delivery["late_rate"],
        reviews["avg_review_score"],
        reviews["reviews"],
        F.round(delivery["late_rate"] * 100, 2).cast("double").alias("late_rate_pct"),
    )


def filter_lists(geo: DataFrame, category_sales: DataFrame, feature_snapshots: DataFrame) -> DataFrame:
    """Distinct choice values per list: state, segment, category, snapshot ('YYYY-MM-DD')."""
    lists = [
        geo.where(F.col("customer_state").isNotNull()).select(F.lit("state").alias("list"), F.col("customer_state")),
        geo.select(F.lit("segment"), F.col("segment_name")),
        category_sales.select(F.lit("category"), F.col("product_category_name")),
        feature_snapshots.select(F.lit("snapshot"), F.date_format("snapshot_date", "yyyy-MM-dd")),
    ]
    out = lists[0].toDF("list", "value")
    for extra in lists[1:]:
        out = out.unionByName(extra.toDF("list", "value"))
    return out.distinct()

