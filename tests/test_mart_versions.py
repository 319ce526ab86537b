"""Marts know what they were built from, and an empty build hides older rows."""

import contextlib
import datetime as dt
import io
import os
import shutil
import tempfile

import pytest

from cartwheel.operators.versions import RECORDS, current_versions, read_current, write_version
from cartwheel.plans import cohort, marts, publishing
from cartwheel.plans.marts import MartStore, current_mart
from cartwheel.sources.ingest import RawTables, ingest_raw_bundle
from cartwheel.sources.tables import RetailSource, read_table

DAY = dt.date(2018, 6, 1)


@pytest.fixture
def extracts(spark, sf0001):
    """A folder of extracts of its own, so that tests can change it."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in os.listdir(sf0001):
        if name.startswith(("shop_", "order_", "products")):
            shutil.copy(os.path.join(sf0001, name), folder)
    return RetailSource(spark, folder), MartStore(spark, tempfile.mkdtemp(prefix="marts-"))


def change(source, name, condition):
    """Replace an extract by some of its rows, written as a folder."""
    old = f"{source.source_dir}/{name}.parquet"
    rows = read_table(source.spark, source.source_dir, name).where(condition)
    new = tempfile.mkdtemp(prefix="changed-") + "/t"
    rows.write.parquet(new)
    os.rename(old, f"{new}-old")
    shutil.copytree(new, old)


def folders(store, tables=marts.BUILDERS):
    return {t: [v.folder for v in store.versions(t).values()] for t in tables}


def test_marts_of_a_refresh_are_current(extracts):
    source, store = extracts
    marts.refresh_all_marts(source, store, store.path("raw"))
    before = folders(store)
    for table in marts.BUILDERS:
        current_mart(source, store, table)
    assert folders(store) == before


def test_empty_rebuild_hides_old_rows(extracts):
    source, store = extracts
    for build in (marts.build_churn_ml_dataset, marts.build_churn_features_snapshot):
        build(source, store)
    change(source, "shop_orders", "order_status <> 'delivered'")
    for build, table in ((marts.build_churn_ml_dataset, "customer_churn_ml_dataset"), (marts.build_churn_features_snapshot, "customer_churn_features_snapshot")):
        with pytest.raises(ValueError, match="churn"):
            build(source, store)
        assert store.read(table).count() == 0
        with pytest.raises(ValueError, match="churn"):
            current_mart(source, store, table)


def test_reports_are_in_order_and_published_once(extracts):
    source, store = extracts
    first = publishing.publish_ordered_reports(source, store).collect()
    reports = [f"reports/{m}" for m in publishing.REPORTS]
    written = folders(store, [*reports, *publishing.REPORTS])
    assert sorted(publishing.publish_ordered_reports(source, store).collect()) == sorted(first)
    assert folders(store, [*reports, *publishing.REPORTS]) == written
    for name, (order, _, _) in publishing.REPORTS.items():
        own = sorted((r for r in first if r.report == name), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, store.read(name).count() + 1))
        assert own == sorted(own, key=lambda r: (r.month, r.period_number or 0))
        stored = publishing.publish_report(source, store, name).toPandas()
        assert list(stored.columns[1:]) == marts.MARTS[name].fieldNames()
        assert stored.sort_values(order).position.tolist() == stored.position.tolist() == sorted(stored.position)


def test_half_written_record_is_passed_over(spark):
    path = tempfile.mkdtemp(prefix="records-") + "/t"
    schema = spark.createDataFrame([], "k int").schema
    write_version(spark.createDataFrame([(1,)], schema), path, schema)
    with open(f"{path}/{RECORDS}/000000000002.json", "w") as record:
        record.write('{"": {"fol')
    assert read_current(spark, path, schema).collect()[0].k == 1
    write_version(spark.createDataFrame([(2,)], schema), path, schema, "other")
    assert sorted(r.k for r in read_current(spark, path, schema).collect()) == [1, 2]
    assert len(current_versions(spark, path)) == 2


def test_stopped_ingest_leaves_the_earlier_copy(spark, sf0001):
    raw = tempfile.mkdtemp(prefix="raw-")
    ingest_raw_bundle(spark, sf0001, raw, ("sellers",))
    broken = tempfile.mkdtemp(prefix="broken-")
    with open(f"{broken}/sellers.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        ingest_raw_bundle(spark, broken, raw, ("sellers",))
    assert RawTables(spark, raw).sellers().count() == read_table(spark, sf0001, "sellers").count()


def test_marts_are_stored_compactly_and_cohorts_shuffle_persons_once(extracts):
    source, store = extracts
    rows = marts.build_cohort_retention(source, store)
    assert all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cohort.with_cohort(source.orders(), source.customers()).explain()
    assert plan.getvalue().count("hashpartitioning(customer_unique_id") == 1
