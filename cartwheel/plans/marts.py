"""Mart tables: where they live, what they are built from, and the full refresh.

Each step reads the extracts (or an upstream mart), computes its rows and replaces only what
it owns: snapshot marts one snapshot date, monthly marts the whole table.  Every step is
idempotent, so rerunning the refresh, or starting it again after a stop at any step, leaves
the same tables as one clean run.  Each version of a mart knows the state of the extracts
that it was built from, so :func:`current_mart` builds only what is missing or outdated.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.operators.ranking import materialize
from cartwheel.operators.sinks import require_rows
from cartwheel.operators.versions import WHOLE, Version, current_versions, read_current, read_versions, write_version
from cartwheel.plans import churn, cohort, monthly, reports, rfm
from cartwheel.plans.orders import person_orders
from cartwheel.sources.ingest import RawTables, ingest_raw_bundle
from cartwheel.sources.tables import RetailSource

log = logging.getLogger(__name__)

# Mart table names and their schemas.
MARTS: dict[str, StructType] = {
    "customer_rfm_snapshot": rfm.RFM_SCHEMA,
    "customer_rfm_scored": rfm.SCORED_SCHEMA,
    "customer_segments_snapshot": rfm.SEGMENT_SCHEMA,
    "customer_segment_geo_snapshot": rfm.SEGMENT_GEO_SCHEMA,
    "cohort_retention": cohort.COHORT_SCHEMA,
    "delivery_performance_monthly": monthly.DELIVERY_SCHEMA,
    "category_sales_monthly": monthly.CATEGORY_SCHEMA,
    "review_monthly": monthly.REVIEW_SCHEMA,
    "customer_churn_ml_dataset": churn.TRAINING_SCHEMA,
    "customer_churn_features_snapshot": churn.FEATURE_SCHEMA,
}


RFM_EXTRACTS = ("shop_orders", "shop_customers", "order_payments")
CHURN_EXTRACTS = ("shop_orders", "shop_customers", "order_items", "order_reviews")
# The extracts that each mart's rows come from, also through other marts.
EXTRACTS: dict[str, tuple[str, ...]] = {
    "customer_rfm_snapshot": RFM_EXTRACTS,
    "customer_rfm_scored": RFM_EXTRACTS,
    "customer_segments_snapshot": RFM_EXTRACTS,
    "customer_segment_geo_snapshot": RFM_EXTRACTS,
    "cohort_retention": ("shop_orders", "shop_customers"),
    "delivery_performance_monthly": ("shop_orders",),
    "category_sales_monthly": ("shop_orders", "order_items", "products"),
    "review_monthly": ("shop_orders", "order_reviews"),
    "customer_churn_ml_dataset": CHURN_EXTRACTS,
    "customer_churn_features_snapshot": CHURN_EXTRACTS,
}


@dataclass(frozen=True)
class MartStore:
    """A folder of mart tables, each a set of finished versions."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def versions(self, table: str) -> dict[str, Version]:
        """The current version of each snapshot date, or of the whole table."""
        return current_versions(self.spark, self.path(table))

    def rows(self, table: str, versions: list[Version]) -> DataFrame:
        return read_versions(self.spark, self.path(table), MARTS[table], versions)

    def read(self, table: str) -> DataFrame:
        """The table's current rows, of all snapshot dates; fails when it was never built."""
        return read_current(self.spark, self.path(table), MARTS[table])

    def replace(self, df: DataFrame, table: str, inputs: str = "") -> DataFrame:
        """Replace the whole table and return its rows."""
        return self.rows(table, [write_version(df, self.path(table), MARTS[table], WHOLE, inputs)])

    def replace_snapshot(self, df: DataFrame, table: str, day: dt.date, inputs: str = "") -> DataFrame:
        """Replace the rows of one snapshot date, also by none; other dates keep theirs.  Returns its rows."""
        return self.rows(table, [write_version(df, self.path(table), MARTS[table], str(day), inputs)])

    def snapshot(self, table: str, day: dt.date) -> DataFrame:
        """The rows of one snapshot date."""
        return self.rows(table, [v for part, v in self.versions(table).items() if part == str(day)])

    def latest_day(self, table: str) -> dt.date:
        """Greatest snapshot date that has rows; fails when none has."""
        days = [part for part, v in self.versions(table).items() if v.rows]
        if not days:
            raise ValueError(f"{table}: table is empty")
        return dt.date.fromisoformat(max(days))

    def latest(self, table: str) -> DataFrame:
        """Rows of the latest snapshot date; fails when the table is empty."""
        return self.snapshot(table, self.latest_day(table))


def inputs_of(source: RetailSource, table: str) -> str:
    """The state of all extracts that the mart is built from."""
    return ", ".join(f"{name} {state}" for name, state in sorted(source.identities(EXTRACTS[table]).items()))


def build_rfm_snapshot(source: RetailSource, store: MartStore) -> DataFrame:
    """Compute the RFM snapshot at the latest purchase date and replace that date's rows."""
    inputs = inputs_of(source, "customer_rfm_snapshot")
    snapshot_day = rfm.latest_purchase_date(source.orders()).first()["snapshot_date"]
    if snapshot_day is None:
        raise ValueError("rfm snapshot: no purchase time in the orders")
    rows = rfm.rfm_snapshot(source.person_orders(), source.customers(), source.payments(), snapshot_day)
    return store.replace_snapshot(rows, "customer_rfm_snapshot", snapshot_day, inputs)


def build_rfm_segments(source: RetailSource, store: MartStore) -> DataFrame:
    """Score and segment the latest RFM snapshot; replace that date in both tables."""
    day = store.latest_day("customer_rfm_snapshot")
    inputs = store.versions("customer_rfm_snapshot")[str(day)].inputs
    latest = require_rows(store.snapshot("customer_rfm_snapshot", day), "rfm segments input")
    scored = store.replace_snapshot(rfm.rfm_scored(latest), "customer_rfm_scored", day, inputs)
    segments = store.replace_snapshot(rfm.rfm_segments(scored), "customer_segments_snapshot", day, inputs)
    log.info("rfm segments at %s: %s", day, dict(map(tuple, reports.segment_counts(segments).collect())))
    return segments


def build_segment_geo(source: RetailSource, store: MartStore) -> DataFrame:
    """Attach state and city to the latest segments and replace that date."""
    day = store.latest_day("customer_segments_snapshot")
    inputs = store.versions("customer_segments_snapshot")[str(day)].inputs
    rows = rfm.segment_geo(store.snapshot("customer_segments_snapshot", day), source.customers())
    return store.replace_snapshot(rows, "customer_segment_geo_snapshot", day, inputs)


def build_cohort_retention(source: RetailSource, store: MartStore) -> DataFrame:
    inputs = inputs_of(source, "cohort_retention")
    rows = store.replace(cohort.cohort_retention(source.person_orders(), source.customers()), "cohort_retention", inputs)
    log.info("cohort retention: %d cohorts", rows.where("period_number = 0").count())
    return rows


def build_delivery_performance(source: RetailSource, store: MartStore) -> DataFrame:
    inputs = inputs_of(source, "delivery_performance_monthly")
    return store.replace(monthly.delivery_performance_monthly(source.orders()), "delivery_performance_monthly", inputs)


def build_category_sales(source: RetailSource, store: MartStore) -> DataFrame:
    inputs = inputs_of(source, "category_sales_monthly")
    rows = monthly.category_sales_monthly(source.orders(), source.items(), source.products())
    return store.replace(rows, "category_sales_monthly", inputs)


def build_review_monthly(source: RetailSource, store: MartStore) -> DataFrame:
    inputs = inputs_of(source, "review_monthly")
    return store.replace(monthly.review_monthly(source.orders(), source.reviews()), "review_monthly", inputs)


def build_churn_ml_dataset(
    source: RetailSource, store: MartStore, day: dt.date = churn.TRAINING_CUTOFF
) -> DataFrame:
    """Training rows at cutoff ``day``; replaces that snapshot date, then fails when there are none."""
    inputs = inputs_of(source, "customer_churn_ml_dataset")
    rows = churn.churn_ml_dataset(source.person_orders(), source.customers(), source.items(), source.reviews(), day)
    rows = store.replace_snapshot(rows, "customer_churn_ml_dataset", day, inputs)
    rows = require_rows(rows, f"churn training rows at {day}")
    log.info("churn training rows at %s by label: %s", day, dict(rows.groupBy("will_reorder_90d").count().collect()))
    return rows


def build_churn_features_snapshot(
    source: RetailSource, store: MartStore, day: dt.date = churn.SCORING_SNAPSHOT
) -> DataFrame:
    """Scoring rows at ``day``; replaces that snapshot date, then fails when nobody has history."""
    inputs = inputs_of(source, "customer_churn_features_snapshot")
    rows = churn.churn_features_snapshot(source.person_orders(), source.customers(), source.items(), source.reviews(), day)
    rows = store.replace_snapshot(rows, "customer_churn_features_snapshot", day, inputs)
    return require_rows(rows, f"churn features at {day}: no person has history")


# The date that a churn mart is read at.
SNAPSHOT_DAYS = {"customer_churn_ml_dataset": churn.TRAINING_CUTOFF, "customer_churn_features_snapshot": churn.SCORING_SNAPSHOT}

# How each mart is built, and the mart that it reads, if any.
BUILDERS = {
    "customer_rfm_snapshot": (build_rfm_snapshot, None),
    "customer_segments_snapshot": (build_rfm_segments, "customer_rfm_snapshot"),
    "customer_segment_geo_snapshot": (build_segment_geo, "customer_segments_snapshot"),
    "cohort_retention": (build_cohort_retention, None),
    "delivery_performance_monthly": (build_delivery_performance, None),
    "category_sales_monthly": (build_category_sales, None),
    "review_monthly": (build_review_monthly, None),
    "customer_churn_ml_dataset": (build_churn_ml_dataset, None),
    "customer_churn_features_snapshot": (build_churn_features_snapshot, None),
}


def rebuilt_mart(source: RetailSource, store: MartStore, table: str) -> DataFrame:
    """Build the mart anew, from current upstream marts."""
    build, upstream = BUILDERS[table]
    if upstream:
        current_mart(source, store, upstream)
    return build(source, store)


def current_mart(source: RetailSource, store: MartStore, table: str) -> DataFrame:
    """The stored rows that belong to the extracts as they are now; built only if there are none."""
    inputs, day = inputs_of(source, table), SNAPSHOT_DAYS.get(table)
    for part, version in store.versions(table).items():
        if version.inputs == inputs and (day is None or part == str(day)) and (version.rows or part == WHOLE):
            return store.rows(table, [version])
    return rebuilt_mart(source, store, table)


# Steps of the full refresh in dependency order, after the ingest, and the mart that each one builds.
REFRESH_STEPS = {
    "rfm_snapshot": "customer_rfm_snapshot",
    "rfm_segments": "customer_segments_snapshot",
    "segment_geo": "customer_segment_geo_snapshot",
    "cohort_retention": "cohort_retention",
    "delivery_performance_monthly": "delivery_performance_monthly",
    "category_sales_monthly": "category_sales_monthly",
    "review_monthly": "review_monthly",
    "churn_ml_dataset": "customer_churn_ml_dataset",
    "churn_features_snapshot": "customer_churn_features_snapshot",
}


@dataclass(frozen=True)
class RefreshTables(RawTables):
    """The raw tables during one refresh: the marts about persons share one join of orders and accounts."""

    placed: DataFrame

    def person_orders(self) -> DataFrame:
        return self.placed


def refresh_all_marts(source: RetailSource, store: MartStore, raw_dir: str) -> DataFrame:
    """Run ingest and every mart build in dependency order; one row per step with rows written.

    Each step replaces exactly its own output, so a second run or a restart after a
    stop at any step converges to the same tables.
    """
    spark = source.spark
    ingest = ingest_raw_bundle(spark, source.source_dir, raw_dir)
    counts = [("ingest_raw_bundle", int(ingest.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]))]
    raw = RawTables(spark, raw_dir)
    raw = RefreshTables(spark, raw_dir, materialize(person_orders(raw.orders(), raw.customers())))
    for step, table in REFRESH_STEPS.items():
        counts.append((step, BUILDERS[table][0](raw, store).count()))
    return spark.createDataFrame(counts, "step string, rows bigint")
