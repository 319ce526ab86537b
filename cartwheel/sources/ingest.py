"""Loading the raw extracts and typing their text timestamps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import is_bad_time, parse_time
from cartwheel.operators.versions import WHOLE, current_versions, read_current, write_version
from cartwheel.sources.schemas import ORDER_TIME_COLUMNS, RAW_TABLES, SOURCE_SCHEMAS
from cartwheel.sources.tables import RetailSource, read_table


class RawTables(RetailSource):
    """The raw tables of the last ingest, each read from its current version."""

    def table(self, name: str) -> DataFrame:
        return read_current(self.spark, f"{self.source_dir}/{name}", SOURCE_SCHEMAS[name])

    def identities(self, names: tuple[str, ...]) -> dict[str, str]:
        """Those of the extracts that the raw tables were loaded from."""
        versions = {n: current_versions(self.spark, f"{self.source_dir}/{n}").get(WHOLE) for n in names}
        return {n: v.inputs for n, v in versions.items() if v}


def ingest_raw_bundle(
    spark: SparkSession, source_dir: str, raw_dir: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Copy each extract, with its declared schema, to a raw table under ``raw_dir``.

    Every source row is copied unchanged (repeats kept, text times stay text).  A raw table is
    replaced at once when its copy is complete, so a stopped run leaves the earlier one, and any
    number of reruns gives the source's row counts.  Missing sources are skipped.  Returns one
    row per source: table, status ('loaded' / 'skipped'), rows (null when skipped).
    """
    identities = RetailSource(spark, source_dir).identities(tables)
    report: list[tuple[str, str, int | None]] = []
    for name in tables:
        if name not in identities:
            report.append((name, "skipped", None))
            continue
        copy = write_version(read_table(spark, source_dir, name), f"{raw_dir}/{name}", SOURCE_SCHEMAS[name], inputs=identities[name])
        report.append((name, "loaded", copy.rows))
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def current_raw_tables(source: RetailSource, raw_dir: str) -> RawTables:
    """The raw tables, loaded first if an extract has changed since the last ingest."""
    raw = RawTables(source.spark, raw_dir)
    if raw.identities(RAW_TABLES) != source.identities(RAW_TABLES):
        ingest_raw_bundle(source.spark, source.source_dir, raw_dir)
    return raw


def _first_bad_column() -> F.Column:
    """Name of the first time column (source order) whose text is not a valid time, else null."""
    return F.coalesce(*[F.when(is_bad_time(F.col(c)), F.lit(c)) for c in ORDER_TIME_COLUMNS])


def typed_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the order extract into typed rows and quarantined rows.

    Valid rows have the five text times converted to ``timestamp_ntz`` (same
    wall-clock value; null stays null).  A row with any non-null text that is not a
    real calendar time is quarantined whole, with the first offending column name
    and its text.  valid + quarantined = input rows.
    """
    flagged = orders.withColumn("_bad_column", _first_bad_column())
    valid = flagged.where(F.col("_bad_column").isNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_time(F.col(c)).alias(c) for c in ORDER_TIME_COLUMNS],
    )
    bad_text = reduce(
        lambda acc, c: acc.when(F.col("_bad_column") == c, F.col(c)),
        ORDER_TIME_COLUMNS[1:],
        F.when(F.col("_bad_column") == ORDER_TIME_COLUMNS[0], F.col(ORDER_TIME_COLUMNS[0])),
    )
    quarantine = flagged.where(F.col("_bad_column").isNotNull()).select(
        *orders.columns, F.col("_bad_column").alias("bad_column"), bad_text.alias("bad_text")
    )
    return valid, quarantine
