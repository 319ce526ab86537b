"""RFM: per-person recency, frequency and monetary value, their scores and segments.

* :func:`rfm_snapshot` aggregates delivered orders per person at the data's latest
  purchase date.
* :func:`rank_quintiles` and :func:`recency_edges` turn the three measures into
  1..5 scores: F and M by tie-broken rank, R by value percentiles.
* :func:`rfm_segments` names each person's segment with a first-match rule ladder.
* :func:`segment_geo` attaches a state and city for geographic reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from cartwheel.functions.columns import elapsed_days, next_midnight, parse_time
from cartwheel.operators.ranking import materialize, rank_score, with_positions
from cartwheel.plans.orders import delivered_orders, order_payment_totals
from cartwheel.sources.schemas import MONEY

RFM_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customer_unique_id", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", IntegerType()),
        StructField("monetary", MONEY),
        StructField("last_purchase_timestamp", TimestampNTZType()),
        StructField("first_purchase_timestamp", TimestampNTZType()),
        StructField("tenure_days", IntegerType()),
    ]
)

SCORED_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customer_unique_id", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", IntegerType()),
        StructField("monetary", MONEY),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("rfm_score", StringType()),
    ]
)

SEGMENT_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customer_unique_id", StringType()),
        StructField("segment_name", StringType()),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("rfm_score", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", IntegerType()),
        StructField("monetary", MONEY),
    ]
)

SEGMENT_GEO_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customer_unique_id", StringType()),
        StructField("segment_name", StringType()),
        StructField("customer_state", StringType()),
        StructField("customer_city", StringType()),
        StructField("monetary", MONEY),
        StructField("frequency", IntegerType()),
        StructField("recency_days", IntegerType()),
    ]
)

# Percentiles of recency_days that cut the R score (20%, 40%, 60%, 80%).
RECENCY_CUTS = (0.2, 0.4, 0.6, 0.8)

# How far back segment changes are measured, and the segment of persons without a purchase then.
MIGRATION_DAYS = 90
NO_PURCHASE = "No purchase yet"


def latest_purchase_date(orders: DataFrame) -> DataFrame:
    """One row: ``snapshot_date`` = date of the latest purchase time over all orders, any status."""
    return orders.agg(F.to_date(F.max(parse_time(F.col("order_purchase_timestamp")))).alias("snapshot_date"))


def rfm_snapshot(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, snapshot_date: dt.date | None = None
) -> DataFrame:
    """Per person RFM measures of delivered orders at the snapshot date.

    ``snapshot_date`` defaults to the date of the latest purchase in ``orders``.
    """
    if snapshot_date is None:
        snapshot_date = latest_purchase_date(orders).first()["snapshot_date"]
    return rfm_snapshots(orders, customers, payments, [snapshot_date])


def rfm_snapshots(orders: DataFrame, customers: DataFrame, payments: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per date and person the RFM measures of delivered orders bought up to that date, from one scan.

    recency_days / tenure_days count whole 24-hour periods from the last / first
    purchase to 00:00 after the snapshot day; monetary sums each order's payment
    total (0 for orders without payments).  ``order_id`` is unique in the order
    extract and ``customer_id`` in the account extract, so the rows per person are
    distinct orders and a plain count is the distinct-order count.
    """
    dates = F.array(*[F.lit(day).cast("date") for day in days])
    since = F.filter(dates, lambda day: F.col("purchase_ts") < next_midnight(day))
    paid = delivered_orders(orders, customers).join(order_payment_totals(payments), "order_id", "left").select(
        "customer_unique_id",
        "purchase_ts",
        F.coalesce("order_payment_value", F.lit(0).cast(MONEY)).alias("value"),
        F.explode(since).alias("snapshot_date"),
    )
    per_person = paid.groupBy("snapshot_date", "customer_unique_id").agg(
        F.max("purchase_ts").alias("last_purchase_timestamp"),
        F.min("purchase_ts").alias("first_purchase_timestamp"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.sum("value").cast(MONEY).alias("monetary"),
    )
    cut = next_midnight(F.col("snapshot_date"))
    return per_person.select(
        "snapshot_date",
        "customer_unique_id",
        elapsed_days(F.col("last_purchase_timestamp"), cut).alias("recency_days"),
        "frequency",
        "monetary",
        "last_purchase_timestamp",
        "first_purchase_timestamp",
        elapsed_days(F.col("first_purchase_timestamp"), cut).alias("tenure_days"),
    )


def rank_quintiles(rfm: DataFrame) -> DataFrame:
    """Tie-broken ranks and rank quintiles of frequency and monetary.

    Ranks are 1..n ascending by the measure, ties by customer_unique_id (bytes);
    score = ``max(1, ceil(5*(rank-1)/(n-1)))``.  Fails when n < 2.
    Columns: customer_unique_id, frequency_rank, monetary_rank, f_score, m_score,
    plus the input columns.
    """
    n = rfm.count()
    if n < 2:
        raise ValueError(f"rank quintiles need at least 2 persons, got {n}")
    pid = F.col("customer_unique_id")
    ranked = with_positions(rfm, [F.col("frequency").asc(), pid.asc()], "frequency_rank")
    ranked = with_positions(ranked, [F.col("monetary").asc(), pid.asc()], "monetary_rank")
    return ranked.withColumn("f_score", rank_score(F.col("frequency_rank"), F.lit(n))).withColumn(
        "m_score", rank_score(F.col("monetary_rank"), F.lit(n))
    )


def recency_edges(rfm: DataFrame) -> list[float]:
    """The four linear-interpolated recency percentiles (20/40/60/80 %) that cut R.

    ``recency_days`` takes one value per calendar day, so the exact percentile
    aggregate holds at most one counter per day however many persons there are.
    Fails, naming them, when two edges are equal (the bins would not be distinct).
    """
    row = rfm.agg(F.percentile(F.col("recency_days"), list(RECENCY_CUTS)).alias("e")).first()
    edges = row["e"] if row is not None else None
    if edges is None or any(e is None for e in edges):
        raise ValueError("recency edges: no rows")
    edges = [float(e) for e in edges]
    repeated = sorted({e for e in edges if edges.count(e) > 1})
    if repeated:
        raise ValueError(f"recency bin edges must be unique, repeated: {repeated} in {edges}")
    return edges


def recency_score(recency: Column, edges: list[float]) -> Column:
    """R score from the edges: 5 up to e1 (inclusive), 4 up to e2, ..., 1 above e4."""
    e1, e2, e3, e4 = (F.lit(e) for e in edges)
    return (
        F.when(recency <= e1, 5)
        .when(recency <= e2, 4)
        .when(recency <= e3, 3)
        .when(recency <= e4, 2)
        .otherwise(1)
        .cast("int")
    )


def recency_bins(rfm: DataFrame) -> DataFrame:
    """Five rows, r_score 5..1, with the (lower exclusive, upper inclusive] edges and persons."""
    edges = recency_edges(rfm)
    spark = rfm.sparkSession
    bounds = spark.createDataFrame(
        [
            (5, None, edges[0]),
            (4, edges[0], edges[1]),
            (3, edges[1], edges[2]),
            (2, edges[2], edges[3]),
            (1, edges[3], None),
        ],
        "r_score int, lower double, upper double",
    )
    counts = rfm.groupBy(recency_score(F.col("recency_days"), edges).alias("r_score")).agg(
        F.count(F.lit(1)).alias("persons")
    )
    return (
        bounds.join(counts, "r_score", "left")
        .select("r_score", "lower", "upper", F.coalesce("persons", F.lit(0)).alias("persons"))
    )


def rfm_scored(rfm: DataFrame) -> DataFrame:
    """R, F, M scores and the three-digit rfm_score text per person."""
    edges = recency_edges(rfm)
    ranked = rank_quintiles(rfm.select("snapshot_date", "customer_unique_id", "recency_days", "frequency", "monetary"))
    r = recency_score(F.col("recency_days"), edges)
    return ranked.withColumn("r_score", r).withColumn(
        "rfm_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ),
    ).select(*SCORED_SCHEMA.fieldNames())


def segment_name(r: Column, f: Column, m: Column) -> Column:
    """First matching rule of the segment ladder (rule order matters)."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal Customers")
        .when((r == 5) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r == 1) & (f == 1), "Hibernating")
        .when((r <= 2) & (m >= 4), "Can't Lose Them")
        .when((r >= 3) & (m >= 3), "Potential Loyalists")
        .otherwise("Need Attention")
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Segment name per scored person."""
    return scored.withColumn(
        "segment_name", segment_name(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    ).select(*SEGMENT_SCHEMA.fieldNames())


def segment_migration(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, latest: dt.date, days: int = MIGRATION_DAYS
) -> DataFrame:
    """Persons by their segment ``days`` before the latest date and at that date.

    Each date has its own quintiles over the purchases made until then.  Persons who first
    bought in between come from 'No purchase yet'.
    """
    earlier = latest - dt.timedelta(days=days)
    snapshots = materialize(rfm_snapshots(orders, customers, payments, [earlier, latest]))
    at = lambda day: rfm_segments(rfm_scored(snapshots.where(F.col("snapshot_date") == F.lit(day))))
    before = at(earlier).select("customer_unique_id", F.col("segment_name").alias("from_segment"))
    moved = at(latest).join(before, "customer_unique_id", "left")
    return moved.groupBy(F.coalesce("from_segment", F.lit(NO_PURCHASE)).alias("from_segment"), F.col("segment_name").alias("to_segment")).agg(
        F.count("*").alias("customers")
    )


def person_places(customers: DataFrame) -> DataFrame:
    """Per person: greatest state and greatest city over all accounts, each taken separately.

    Compared by bytes as stored; nulls ignored.  One row per person.
    """
    return customers.groupBy("customer_unique_id").agg(
        F.max("customer_state").alias("customer_state"), F.max("customer_city").alias("customer_city")
    )


def segment_geo(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Segment rows with the person's state and city (null when the person has none)."""
    return segments.join(person_places(customers), "customer_unique_id", "left").select(
        *SEGMENT_GEO_SCHEMA.fieldNames()
    )


def latest_snapshot(table: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Rows of a snapshot table at its greatest snapshot date; fails on an empty table.

    On a table partitioned by ``column`` the filter prunes to one partition.
    """
    latest = table.agg(F.max(column).alias("_latest")).first()["_latest"]
    if latest is None:
        raise ValueError("snapshot table is empty")
    return table.where(F.col(column) == F.lit(latest))
