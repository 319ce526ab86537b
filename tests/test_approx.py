"""Approximate summaries on small data, where they are exact."""

from pyspark.sql import functions as F

from cartwheel.functions.columns import month_start
from cartwheel.plans.approx import approx_monthly_active_persons
from cartwheel.plans.orders import delivered_orders
from cartwheel.sources.tables import RetailSource


def test_small_months_are_exact(spark, sf0001):
    source = RetailSource(spark, sf0001)
    got = approx_monthly_active_persons(source.orders(), source.customers()).collect()
    rows = delivered_orders(source.orders(), source.customers()).withColumn("order_month", month_start(F.col("purchase_ts")))
    want = rows.groupBy("order_month").agg(F.count_distinct("customer_unique_id")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str) != []
