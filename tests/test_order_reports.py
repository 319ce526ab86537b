"""Reports on sellers, baskets, segments, categories and relations: reference SQL and rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cartwheel.operators.ranking import with_positions_by
from cartwheel.plans import baskets, geo, monthly, relations, rfm
from cartwheel.sources.schemas import SOURCE_SCHEMAS


def table(spark, name, rows):
    """Rows of an extract; columns that are not given are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def order(number, delivered="2018-01-11 00:00:00", purchase="2018-01-01 00:00:00", status="delivered"):
    return {"order_id": number, "customer_id": f"c{number}", "order_status": status, "order_purchase_timestamp": purchase,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": "2018-01-20 00:00:00"}


def line(number, product="p", seller="s", item=1):
    return {"order_id": number, "product_id": product, "seller_id": seller, "order_item_id": item, "price": 1.0, "freight_value": 0.5}


def test_order_of_two_sellers_counts_for_both(spark):
    orders = table(spark, "shop_orders", [order("1", "2018-01-21 00:00:00"), order("2"), order("3", "2018-01-20 00:00:01")])
    lines = [line("1", seller="a"), line("1", seller="b", item=2), line("1", seller="b", item=2), line("2", seller="a"), line("3", seller="b")]
    found = {r.seller_id: r for r in monthly.seller_delivery_monthly(orders, table(spark, "order_items", lines)).collect()}
    assert [tuple(found["a"])[2:4], found["a"].late_orders, found["a"].others_late_rate] == [(2, Decimal("15.00")), 1, Decimal("1.0000")]
    assert [found["b"].orders, found["b"].late_orders, found["b"].late_rate, found["b"].others_late_rate] == [2, 2, 1, 0]
    alone = monthly.seller_delivery_monthly(orders, table(spark, "order_items", [line("1")])).first()
    assert alone.others_late_rate is None


def test_products_of_one_order_go_together_once(spark):
    orders = table(spark, "shop_orders", [order("1"), order("2"), order("3"), order("4", status="canceled")])
    lines = [line("1", "x"), line("1", "y"), line("1", "y", item=3), line("2", "x"), line("2", "y"), line("2", "z"), line("3", "x"), line("4", "x"), line("4", "w")]
    found = baskets.complementary_products(orders, table(spark, "order_items", lines)).collect()
    assert sorted(map(tuple, found)) == [
        ("x", "y", 2, Decimal("0.6667"), 1), ("x", "z", 1, Decimal("0.3333"), 2),
        ("y", "x", 2, Decimal("1.0000"), 1), ("y", "z", 1, Decimal("0.5000"), 2),
        ("z", "x", 1, Decimal("1.0000"), 1), ("z", "y", 1, Decimal("1.0000"), 2),
    ]


def test_positions_within_groups(spark):
    rows = spark.range(1000).select((F.col("id") % 100 == 0).cast("string").alias("g"), (-F.col("id")).alias("v")).repartition(7)
    found = with_positions_by(rows, "g", [F.col("v")]).collect()
    for group in ("true", "false"):
        own = sorted((r.v, r.position) for r in found if r.g == group)
        assert [p for _, p in own] == list(range(1, len(own) + 1))


def test_relations_without_a_fault_stay_in(spark):
    class Tables:
        rows = {"shop_orders": [order("1"), order("2"), {"order_id": "3"}], "shop_customers": [{"customer_id": "c1"}, {"customer_id": "c9"}, {"customer_id": "c9"}, {}]}

        def table(self, name):
            return table(spark, name, self.rows.get(name, []))

    found = {r.relation: tuple(r)[2:] for r in relations.relation_audit(Tables()).collect()}
    assert len(found) == 9
    assert found["shop_orders.customer_id"] == (3, 1, 1, 1)
    assert found["order_items.order_id"] == (0, 0, 0, 3)
    assert found["order_items.product_id"] == (0, 0, 0, 0)


def test_snapshots_see_only_their_past(spark):
    orders = table(spark, "shop_orders", [order("1"), order("2", purchase="2018-02-01 23:59:59"), order("3", purchase="2018-02-02 00:00:00")])
    accounts = table(spark, "shop_customers", [{"customer_id": f"c{i}", "customer_unique_id": "p"} for i in (1, 2, 3)])
    days = [dt.date(2017, 12, 31), dt.date(2018, 2, 1), dt.date(2018, 2, 2)]
    found = rfm.rfm_snapshots(orders, accounts, table(spark, "order_payments", []), days).collect()
    assert sorted((r.snapshot_date, r.frequency, r.recency_days) for r in found) == [(days[1], 2, 0), (days[2], 3, 1)]


def test_lost_zeros_do_not_move_a_person(spark):
    people = table(spark, "shop_customers", [{"customer_unique_id": "a", "customer_zip_code_prefix": "5126"}, {"customer_unique_id": "b", "customer_zip_code_prefix": "99999"}])
    segments = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "customer_unique_id string, segment_name string")
    centroids = spark.createDataFrame([("05126", 1.0, 2.0)], "zip_code_prefix string, lat double, lng double")
    found = {r[0]: tuple(r)[2:] for r in geo.customer_geo_points(segments, people, centroids).collect()}
    assert found == {"a": ("05126", 1.0, 2.0), "b": ("99999", None, None), "c": (None, None, None)}
