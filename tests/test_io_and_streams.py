"""Sources, sinks and streams: quarantine counts, reruns, refused appends, CSV round trip, restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.versions import read_current, write_version
from cartwheel.plans import rfm
from cartwheel.plans.marts import MartStore, build_rfm_snapshot
from cartwheel.sources.ingest import ingest_raw_bundle, typed_orders
from cartwheel.sources.schemas import RAW_TABLES
from cartwheel.sources.tables import RetailSource, read_table
from tests.conftest import data_root


def test_typed_orders_keeps_every_row(spark, odd_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    valid, quarantine = typed_orders(orders)
    assert valid.count() + quarantine.count() == orders.count()
    bad = quarantine.select("bad_column", "bad_text").collect()
    assert all(r["bad_text"] is not None for r in bad)


def test_ingest_rerun_replaces_raw_tables(spark, sf0001):
    raw = tempfile.mkdtemp(prefix="raw-")
    first = {r["table"]: r["rows"] for r in ingest_raw_bundle(spark, sf0001, raw).collect()}
    second = {r["table"]: r["rows"] for r in ingest_raw_bundle(spark, sf0001, raw).collect()}
    assert first == second
    for name in RAW_TABLES:
        assert first[name] == read_table(spark, sf0001, name).count()


def test_ingest_reports_missing_sources(spark, sf0001):
    partial = tempfile.mkdtemp(prefix="partial-")
    shutil.copy(os.path.join(sf0001, "shop_orders.parquet"), partial)
    report = {r["table"]: (r["status"], r["rows"]) for r in
              ingest_raw_bundle(spark, partial, tempfile.mkdtemp(prefix="raw-")).collect()}
    assert report["shop_orders"][0] == "loaded"
    assert report["products"] == ("skipped", None)


def test_snapshot_rerun_and_other_dates(spark, sf0001):
    store = MartStore(spark, tempfile.mkdtemp(prefix="marts-"))
    source = RetailSource(spark, sf0001)
    # An older snapshot date must survive writes of the latest one.
    older = rfm.rfm_snapshot(source.orders(), source.customers(), source.payments(), dt.date(2017, 12, 31))
    store.replace_snapshot(older, "customer_rfm_snapshot", dt.date(2017, 12, 31))
    first = sorted(tuple(r) for r in build_rfm_snapshot(source, store).collect())
    second = sorted(tuple(r) for r in build_rfm_snapshot(source, store).collect())
    assert first == second
    table = store.read("customer_rfm_snapshot")
    assert table.where(F.col("snapshot_date") == dt.date(2017, 12, 31)).count() == older.count()
    latest = rfm.latest_snapshot(table)
    assert sorted(tuple(r) for r in latest.collect()) == first


def test_latest_snapshot_fails_on_empty_table(spark):
    store = MartStore(spark, tempfile.mkdtemp(prefix="marts-"))
    with pytest.raises(ValueError):
        store.latest("customer_rfm_snapshot")


def test_versions_replace_only_their_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    schema = spark.createDataFrame([], "k int, snapshot_date date").schema
    a = spark.createDataFrame([(1, dt.date(2018, 1, 1)), (2, dt.date(2018, 1, 1))], schema)
    b = spark.createDataFrame([(3, dt.date(2018, 2, 1))], schema)
    for rows, day in ((a, "2018-01-01"), (b, "2018-02-01"), (a, "2018-01-01")):
        write_version(rows, path, schema, day)
    assert sorted(r["k"] for r in read_current(spark, path, schema).collect()) == [1, 2, 3]


def test_held_result_survives_rebuild_and_failed_build(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    schema = spark.createDataFrame([], "k int").schema
    write_version(spark.createDataFrame([(1,)], schema), path, schema)
    held = read_current(spark, path, schema)
    write_version(spark.createDataFrame([(2,)], schema), path, schema)
    assert [r["k"] for r in held.collect()] == [1]
    with pytest.raises(Exception, match="made to fail"):
        write_version(spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("int").alias("k")), path, schema)
    assert [r["k"] for r in read_current(spark, path, schema).collect()] == [2]


def test_data_root_is_configured():
    assert os.path.isdir(os.path.join(data_root(), "sf0.01"))


def test_refresh_twice_leaves_identical_tables(spark, sf0001):
    from cartwheel.plans.marts import MARTS, refresh_all_marts

    store = MartStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    source = RetailSource(spark, sf0001)
    raw = store.path("raw")
    first = {r["step"]: r["rows"] for r in refresh_all_marts(source, store, raw).collect()}
    tables = {t: sorted(map(str, store.read(t).collect())) for t in MARTS}
    second = {r["step"]: r["rows"] for r in refresh_all_marts(source, store, raw).collect()}
    assert first == second
    for t in MARTS:
        assert sorted(map(str, store.read(t).collect())) == tables[t], t
