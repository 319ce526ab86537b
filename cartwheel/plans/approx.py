"""Approximate summaries for dashboards where exact answers cost a full shuffle of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import month_start
from cartwheel.plans.orders import delivered_orders

# Binary logarithm of the values a sketch keeps: exact below that many, about 1 % off beyond.
SKETCH_LOG_SIZE = 14
QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.95)
# percentile_approx accuracy: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons with a delivered order per purchase month.

    One theta sketch per month, merged before the shuffle, so a month costs a bounded
    number of bytes however many orders it has.  Small months are exact by nature.
    """
    monthly = delivered_orders(orders, customers).select(
        month_start(F.col("purchase_ts")).alias("order_month"), "customer_unique_id"
    )
    sketch = F.theta_sketch_agg("customer_unique_id", SKETCH_LOG_SIZE)
    return monthly.groupBy("order_month").agg(F.theta_sketch_estimate(sketch).alias("persons"))


def approx_quantiles(df: DataFrame, column: str, probs=QUANTILE_PROBS) -> DataFrame:
    """Approximate quantiles (rank error at most 1 / QUANTILE_ACCURACY), one row per p."""
    values = df.agg(
        F.percentile_approx(F.col(column).cast("double"), list(probs), QUANTILE_ACCURACY).alias("q")
    )
    return values.select(
        F.posexplode(F.col("q")).alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value")
