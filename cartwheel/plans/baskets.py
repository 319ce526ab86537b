"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import ratio_half_up
from cartwheel.operators.ranking import with_positions_by
from cartwheel.plans.monthly import delivered_purchase_months


def complementary_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each product all others of the same delivered orders, most frequent first.

    Several lines of a product in an order count once.  Each pair is counted in one direction
    and then told both ways.  Pairs are summed before they are shuffled, and places are given
    across all products together, so a product that is in most orders is spread over many tasks.
    """
    baskets = delivered_purchase_months(orders).select("order_id").join(items.select("order_id", "product_id").distinct(), "order_id")
    other = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = baskets.join(other, "order_id").where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders"))
    both = F.array(F.struct("product_id", "other_product_id"), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    told = pairs.select(F.inline(both), "orders")
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("sold"))
    placed = with_positions_by(told.join(sold, "product_id"), "product_id", [F.desc("orders"), F.col("other_product_id")])
    share = ratio_half_up(F.col("orders"), F.col("sold"), 4).cast("decimal(8,4)")
    return placed.select("product_id", "other_product_id", "orders", share.alias("share"), F.col("position").cast("int").alias("position"))
