"""Order-level building blocks shared by the customer marts.

An order belongs to an *account* (``customer_id``); an account belongs to a
*person* (``customer_unique_id``).  Customer marts are per person, so every
order goes through the account join first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money, next_midnight, parse_time

DELIVERED = "delivered"


def is_delivered(orders: DataFrame):
    """Status exactly 'delivered' as stored (a capitalised 'Delivered' is not)."""
    return orders["order_status"] == F.lit(DELIVERED)


def _with_persons(orders: DataFrame, customers: DataFrame, columns: list[str], persons: list[str]) -> DataFrame:
    """``columns`` of the orders, with ``persons`` of their accounts unless the orders have these already."""
    if "customer_unique_id" in orders.columns:
        return orders.select(*columns, *persons)
    accounts = customers.select("customer_id", *persons)
    return orders.select("customer_id", *columns).join(accounts, "customer_id").drop("customer_id")


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with their times as stored and the person and state of their account.

    The functions below take these in place of all orders, and then leave out the account join.
    """
    times = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    delivered = orders.where(is_delivered(orders))
    return _with_persons(delivered, customers, ["order_id", "order_status", *times], ["customer_unique_id", "customer_state"])


def delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with a purchase time, with the person they belong to.

    Columns: order_id, customer_unique_id, purchase_ts.
    """
    purchase = parse_time(F.col("order_purchase_timestamp"))
    picked = orders.where(is_delivered(orders)).withColumn("purchase_ts", purchase).where(F.col("purchase_ts").isNotNull())
    placed = _with_persons(picked, customers, ["order_id", "purchase_ts"], ["customer_unique_id"])
    return placed.select("order_id", "customer_unique_id", "purchase_ts")


def base_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with purchase, delivered and estimated times, with person and account state.

    These are the orders the churn features and labels are computed from.
    Columns: order_id, customer_unique_id, customer_state, purchase_ts, delivered_ts, estimated_ts.
    """
    typed = orders.where(is_delivered(orders)).withColumns(
        {
            "purchase_ts": parse_time(F.col("order_purchase_timestamp")),
            "delivered_ts": parse_time(F.col("order_delivered_customer_date")),
            "estimated_ts": parse_time(F.col("order_estimated_delivery_date")),
        }
    ).where(
        F.col("purchase_ts").isNotNull()
        & F.col("delivered_ts").isNotNull()
        & F.col("estimated_ts").isNotNull()
    )
    times = ["purchase_ts", "delivered_ts", "estimated_ts"]
    return _with_persons(typed, customers, ["order_id", *times], ["customer_unique_id", "customer_state"]).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "purchase_ts",
        "delivered_ts",
        "estimated_ts",
    )


def loose_history_orders(orders: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """Delivered-status orders with a delivered time before the cut (purchase, estimate may be null),
    with their person."""
    delivered = parse_time(F.col("order_delivered_customer_date"))
    picked = orders.where(is_delivered(orders)).where(delivered < history_cut(day))
    return _with_persons(picked, customers, ["order_id"], ["customer_unique_id"])


def history_cut(day: dt.date):
    """Exclusive upper bound of a history at ``day``: 00:00 of the next day."""
    return next_midnight(F.lit(day))


def history_orders(base: DataFrame, day: dt.date) -> DataFrame:
    """Base orders delivered up to and including ``day`` (23:59:59 on ``day`` is in)."""
    return base.where(F.col("delivered_ts") < history_cut(day))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Total paid per order: every payment row counts (repeats too), each taken to 2 decimals.

    Columns: order_id, order_payment_value decimal(18,2).  Orders without payment rows are absent.
    """
    return payments.groupBy("order_id").agg(
        money(F.sum(money(F.col("payment_value")))).alias("order_payment_value")
    )
