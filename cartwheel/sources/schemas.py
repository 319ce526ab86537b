"""Declared schemas of the marketplace extracts and of the tables the jobs write.

Every read goes through one of these ``StructType``s; nothing is inferred, so a
renamed or retyped source column fails loudly at the scan instead of silently
changing a mart.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
I = IntegerType()
D = DoubleType()
TS = TimestampNTZType()

# The text timestamp columns of the order extract, in source order.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The seven model features an uploaded scoring file must carry.
FEATURE_COLUMNS = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_delivery_days",
    "late_rate",
    "avg_review_score",
    "customer_state",
)
NUMERIC_FEATURES = FEATURE_COLUMNS[:6]

SOURCE_SCHEMAS: dict[str, StructType] = {
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        *[(c, S) for c in ORDER_TIME_COLUMNS],
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "score_requests": _schema(
        ("upload_id", S),
        ("uploaded_at", TS),
        ("customer_unique_id", S),
        *[(c, D) for c in NUMERIC_FEATURES],
        ("customer_state", S),
    ),
    "score_log": _schema(
        ("run_id", S),
        ("source", S),
        ("snapshot_date", DateType()),
        ("model_name", S),
        ("threshold", DecimalType(8, 4)),
        ("customer_unique_id", S),
        *[(c, D) for c in NUMERIC_FEATURES],
        ("customer_state", S),
        ("reorder_proba_90d", DecimalType(10, 6)),
        ("risk_bucket", S),
        ("scored_at", TS),
    ),
}

# The nine raw extracts loaded by the ingest job, in load order.
RAW_TABLES = (
    "shop_customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)

MONEY = DecimalType(18, 2)
PROBABILITY = DecimalType(10, 6)
THRESHOLD = DecimalType(8, 4)

# Output schema of the prediction log (one row per scored customer per run).
PREDICTION_LOG_SCHEMA = SOURCE_SCHEMAS["score_log"]
