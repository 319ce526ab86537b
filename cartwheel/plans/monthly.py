"""Monthly marts: delivery performance, category sales and reviews by purchase month.

Every month bucket is the first day of the purchase month.  Ratios and means are
computed from exact integer or decimal sums and rounded half away from zero once,
so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from cartwheel.functions.columns import (
    fraction_days,
    money,
    month_start,
    parse_time,
    ratio_half_up,
    seconds_between,
)
from cartwheel.plans.orders import is_delivered
from cartwheel.sources.schemas import MONEY

DELIVERY_SCHEMA = StructType(
    [
        StructField("order_month", DateType()),
        StructField("orders", LongType()),
        StructField("avg_delivery_days", DecimalType(8, 2)),
        StructField("avg_estimated_days", DecimalType(8, 2)),
        StructField("late_orders", LongType()),
        StructField("late_rate", DecimalType(8, 4)),
    ]
)

CATEGORY_SCHEMA = StructType(
    [
        StructField("order_month", DateType()),
        StructField("product_category_name", StringType()),
        StructField("orders", LongType()),
        StructField("items", LongType()),
        StructField("revenue", MONEY),
    ]
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_month", DateType()),
        StructField("reviews", LongType()),
        StructField("avg_review_score", DecimalType(8, 2)),
        StructField("pct_1_star", DecimalType(8, 4)),
        StructField("pct_5_star", DecimalType(8, 4)),
    ]
)

UNKNOWN_CATEGORY = "unknown"


def delivery_times(orders: DataFrame) -> DataFrame:
    """Delivered orders with purchase, delivered and estimated times (no account join).

    Columns: order_id, purchase_ts, delivered_ts, estimated_ts.
    """
    return orders.where(is_delivered(orders)).select(
        "order_id",
        parse_time(F.col("order_purchase_timestamp")).alias("purchase_ts"),
        parse_time(F.col("order_delivered_customer_date")).alias("delivered_ts"),
        parse_time(F.col("order_estimated_delivery_date")).alias("estimated_ts"),
    ).where(
        F.col("purchase_ts").isNotNull() & F.col("delivered_ts").isNotNull() & F.col("estimated_ts").isNotNull()
    )


def delivery_measures(timed: DataFrame, *others: str) -> DataFrame:
    """Per-order integer measures the monthly means are built from, and other columns as they are."""
    return timed.select(
        *others,
        month_start(F.col("purchase_ts")).alias("order_month"),
        seconds_between(F.col("purchase_ts"), F.col("delivered_ts")).alias("delivery_s"),
        seconds_between(F.col("purchase_ts"), F.col("estimated_ts")).alias("estimated_s"),
        (F.col("delivered_ts") > F.col("estimated_ts")).cast("long").alias("late"),
    )


def delivery_summary(orders_n, delivery_s, estimated_s, late_n) -> list:
    """Output columns of the delivery mart from the per-month sums."""
    return [
        orders_n.alias("orders"),
        fraction_days(delivery_s, orders_n, 2).cast("decimal(8,2)").alias("avg_delivery_days"),
        fraction_days(estimated_s, orders_n, 2).cast("decimal(8,2)").alias("avg_estimated_days"),
        late_n.alias("late_orders"),
        ratio_half_up(late_n, orders_n, 4).cast("decimal(8,4)").alias("late_rate"),
    ]


def delivery_performance_monthly(orders: DataFrame) -> DataFrame:
    """Orders, mean actual and estimated delivery days, late orders and late rate per month."""
    sums = (
        delivery_measures(delivery_times(orders))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("delivery_s").alias("delivery_s"),
            F.sum("estimated_s").alias("estimated_s"),
            F.sum("late").alias("late_n"),
        )
    )
    return sums.select(
        "order_month",
        *delivery_summary(F.col("n"), F.col("delivery_s"), F.col("estimated_s"), F.col("late_n")),
    )


def delivered_purchase_months(orders: DataFrame) -> DataFrame:
    """order_id and purchase month of delivered orders with a purchase time."""
    return orders.where(is_delivered(orders)).select(
        "order_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("order_month")
    ).where(F.col("order_month").isNotNull())


def category_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of delivered orders: order_month, order_id, value and the product's category, if any.

    The product table has one row per product; at large sizes the join is a
    shuffle join, and AQE turns it into a broadcast when the table is small.
    """
    lines = items.select(
        "order_id", "product_id", (money(F.col("price")) + money(F.col("freight_value"))).alias("value")
    )
    categories = products.select("product_id", "product_category_name")
    return delivered_purchase_months(orders).join(lines, "order_id").join(categories, "product_id", "left")


def sales_by(lines: DataFrame, category: str) -> DataFrame:
    """Distinct orders, lines and revenue per purchase month and category.

    Lines are grouped per order first: the distinct-order count then becomes a
    plain count, with no separate distinct aggregation over all lines.
    """
    per_order = lines.groupBy("order_month", category, "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value").alias("value")
    )
    return per_order.groupBy("order_month", category).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("items"),
        F.sum("value").cast(MONEY).alias("revenue"),
    )


def category_sales_monthly(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, lines and revenue (price + freight) per purchase month and category.

    Lines of a missing product or a product without category go to 'unknown'.
    """
    name = F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY))
    return sales_by(category_lines(orders, items, products).withColumn("product_category_name", name), "product_category_name")


def category_sales_translated(orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame) -> DataFrame:
    """The same under English category names, without blanks around them.

    Categories without a translation keep their name; those that share one form one row.
    """
    lines = category_lines(orders, items, products).join(translations, "product_category_name", "left")
    name = F.coalesce(F.btrim("product_category_name_english"), "product_category_name", F.lit(UNKNOWN_CATEGORY))
    return sales_by(lines.withColumn("category_name", name), "category_name")


def seller_delivery_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivery performance per purchase month and seller, next to the late share of all other orders.

    An order counts once for each seller in it.  The month's other orders are all its orders
    less the seller's own, so no seller is compared with orders one by one.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    sold = delivery_times(orders).join(sellers, "order_id")
    once = F.row_number().over(Window.partitionBy("order_id").orderBy("seller_id")) == 1
    measured = delivery_measures(sold.withColumn("once", once.cast("long")), "seller_id", "once")
    own = measured.groupBy("order_month", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delivery_s").alias("delivery_s"), F.sum("estimated_s").alias("estimated_s"), F.sum("late").alias("late_n"),
        F.sum("once").alias("once_n"), F.sum(F.col("once") * F.col("late")).alias("once_late"),
    )
    # One row per calendar month.
    month = F.broadcast(own.groupBy("order_month").agg(F.sum("once_n").alias("all_n"), F.sum("once_late").alias("all_late")))
    others = ratio_half_up(F.col("all_late") - F.col("late_n"), F.col("all_n") - F.col("n"), 4).cast("decimal(8,4)")
    return own.join(month, "order_month").select(
        "order_month", "seller_id", *delivery_summary(F.col("n"), F.col("delivery_s"), F.col("estimated_s"), F.col("late_n")), others.alias("others_late_rate")
    )


def review_monthly(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, mean score and 1-star / 5-star shares by purchase month of the reviewed order.

    Every review row with a score counts, repeated rows and a review shared by two
    orders included.
    """
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = delivered_purchase_months(orders).join(scored, "order_id")
    sums = joined.groupBy(F.col("order_month").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("review_score").alias("score_sum"),
        F.sum((F.col("review_score") == 1).cast("long")).alias("ones"),
        F.sum((F.col("review_score") == 5).cast("long")).alias("fives"),
    )
    return sums.select(
        "review_month",
        F.col("n").alias("reviews"),
        ratio_half_up(F.col("score_sum"), F.col("n"), 2).cast("decimal(8,2)").alias("avg_review_score"),
        ratio_half_up(F.col("ones"), F.col("n"), 4).cast("decimal(8,4)").alias("pct_1_star"),
        ratio_half_up(F.col("fives"), F.col("n"), 4).cast("decimal(8,4)").alias("pct_5_star"),
    )
