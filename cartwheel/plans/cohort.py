"""Monthly cohort retention of persons, by month of first delivered order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StructField, StructType

from cartwheel.functions.columns import month_start, ratio_half_up
from cartwheel.plans.orders import delivered_orders

COHORT_SCHEMA = StructType(
    [
        StructField("cohort_month", DateType()),
        StructField("order_month", DateType()),
        StructField("period_number", IntegerType()),
        StructField("customers", LongType()),
        StructField("cohort_size", LongType()),
        StructField("retention_rate", DecimalType(8, 4)),
    ]
)


def person_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, order_month) pairs of delivered orders.

    Collapsing to months first makes every later step work on at most one row per
    person and month, whatever the number of orders.
    """
    return (
        delivered_orders(orders, customers)
        .select("customer_unique_id", month_start(F.col("purchase_ts")).alias("order_month"))
        .distinct()
    )


def with_cohort(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's months with delivered orders, with the first of them (cohort_month).

    A person's months are gathered once, so the persons are shuffled once.
    """
    months = F.collect_set(month_start(F.col("purchase_ts")))
    persons = delivered_orders(orders, customers).where("customer_unique_id is not null").groupBy("customer_unique_id")
    return persons.agg(months.alias("months")).select(
        "customer_unique_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month")
    )


def cohort_sizes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per cohort month (month of their earliest delivered purchase)."""
    first = person_months(orders, customers).groupBy("customer_unique_id").agg(
        F.min("order_month").alias("cohort_month")
    )
    return first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def period_number(cohort_month, order_month):
    """Whole months from the cohort month to the order month (exact integers)."""
    return (
        (F.year(order_month) - F.year(cohort_month)) * 12 + (F.month(order_month) - F.month(cohort_month))
    ).cast("int")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (cohort_month, order_month) with an order: active persons, cohort size, rate.

    The persons of a cohort in period 0 are the cohort, so sizes come from the
    same grouped counts (no second pass over orders); the size table has one row
    per month and is broadcast.
    """
    counts = (
        with_cohort(orders, customers)
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    sizes = counts.where(F.col("cohort_month") == F.col("order_month")).select(
        "cohort_month", F.col("customers").alias("cohort_size")
    )
    return counts.join(F.broadcast(sizes), "cohort_month", "left").select(
        "cohort_month",
        "order_month",
        period_number(F.col("cohort_month"), F.col("order_month")).alias("period_number"),
        "customers",
        "cohort_size",
        ratio_half_up(F.col("customers"), F.col("cohort_size"), 4).cast("decimal(8,4)").alias("retention_rate"),
    )
