"""Stored marts published as reports in reading order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.operators.versions import WHOLE, current_versions, read_versions, write_version
from cartwheel.plans.marts import MARTS, MartStore, current_mart
from cartwheel.sources.tables import RetailSource

# Reading order of each report, and the mart's columns that the summary shows as volume and measure.
REPORTS = {
    "cohort_retention": (["cohort_month", "period_number"], "customers", "retention_rate"),
    "delivery_performance_monthly": (["order_month"], "orders", "late_rate"),
    "review_monthly": (["review_month"], "reviews", "avg_review_score"),
}


def publish_report(source: RetailSource, store: MartStore, mart: str) -> DataFrame:
    """Write the mart's rows with all columns and their position, in order; kept as it is while the mart is current."""
    rows = current_mart(source, store, mart)
    built = store.versions(mart)[WHOLE]
    path, schema = store.path(f"reports/{mart}"), StructType([StructField("position", LongType()), *MARTS[mart].fields])
    version = current_versions(store.spark, path).get(WHOLE)
    if version is None or version.inputs != built.folder:
        # One row per month, or pair of months: few enough for one sorted file.
        ordered = rows.withColumn("position", F.row_number().over(Window.orderBy(*REPORTS[mart][0])))
        version = write_version(ordered.coalesce(1).sortWithinPartitions("position"), path, schema, inputs=built.folder)
    return read_versions(store.spark, path, schema, [version])


def publish_ordered_reports(source: RetailSource, store: MartStore) -> DataFrame:
    """Publish all reports; one summary row for each of their rows."""
    parts = []
    for mart, (order, volume, measure) in REPORTS.items():
        period = F.col("period_number") if "period_number" in order else F.lit(None)
        parts.append(
            publish_report(source, store, mart).select(
                F.lit(mart).alias("report"), "position", F.col(order[0]).alias("month"), period.cast("int").alias("period_number"),
                F.col(volume).alias("volume"), F.col(measure).cast("decimal(10,4)").alias("measure"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
