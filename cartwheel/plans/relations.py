"""Audit of the raw tables' relations, which no database enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import RetailSource

# Child table and column, then parent table and column.
RELATIONS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def relation_audit(source: RetailSource) -> DataFrame:
    """Rows with null or orphan keys and unused parents, one row for each relation.

    All keys are counted together, each under its parent table, so that a key that most rows
    share shrinks before the only shuffle and no tables are joined.
    """
    keys = [source.table(child).select(F.lit(parent).alias("parent"), F.col(c).alias("key"), F.lit(i).alias("relation")) for i, (child, c, parent, _) in enumerate(RELATIONS)]
    parents = [source.table(parent).select(F.lit(parent), F.col(c), F.lit(None).cast("int")) for parent, c in sorted({r[2:] for r in RELATIONS})]
    rows = [F.count_if(F.col("relation") == i).alias(f"n{i}") for i in range(len(RELATIONS))]
    counts = reduce(DataFrame.union, keys + parents).groupBy("parent", "key").agg((F.count("*") > F.count("relation")).alias("known"), *rows)
    has_key, known = F.col("key").isNotNull(), F.col("known")
    audits = []
    for i, (child, column, parent, _) in enumerate(RELATIONS):
        n = F.col(f"n{i}")
        total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
        unused = F.count_if((F.col("parent") == parent) & has_key & known & (n == 0))
        audits.append(
            F.struct(
                F.lit(f"{child}.{column}").alias("relation"), F.lit(parent).alias("parent"), total(F.lit(True)).alias("child_rows"),
                total(~has_key).alias("null_keys"), total(has_key & ~known).alias("orphan_rows"), unused.alias("unused_parents"),
            )
        )
    return counts.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))
