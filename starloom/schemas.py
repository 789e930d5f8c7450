"""Schemas of the raw extracts and of the star-schema warehouse.

Raw extracts carry every business value as text plus ``row_no``, the record's
line number in its upstream extract (lower is earlier; equal numbers are
identical re-sent copies). Warehouse tables have fixed types.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text_schema(*names: str, extra: tuple[StructField, ...] = ()) -> StructType:
    return StructType(
        [StructField(n, StringType()) for n in names]
        + list(extra)
        + [StructField("row_no", LongType())]
    )


# Raw extracts, bound by column name; "lenght" is the upstream spelling.
RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _text_schema(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "sellers": _text_schema(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ),
    "products": _text_schema(
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "categories": _text_schema(
        "product_category_name", "product_category_name_english",
    ),
    "orders": _text_schema(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "lines": _text_schema(
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "payments": _text_schema(
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ),
    "reviews": _text_schema(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp",
    ),
    "geolocation": StructType([
        StructField("geolocation_zip_code_prefix", StringType()),
        StructField("geolocation_lat", DoubleType()),
        StructField("geolocation_lng", DoubleType()),
        StructField("geolocation_city", StringType()),
        StructField("geolocation_state", StringType()),
        StructField("row_no", LongType()),
    ]),
}

# Default file names of the raw extracts inside a source folder.
RAW_TABLE_NAMES: dict[str, str] = {
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "categories": "category_names",
    "orders": "shop_orders",
    "lines": "order_lines",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "geolocation": "zip_geo",
}

# Names of the CSV files that a load needs, as the marketplace delivers them.
DELIVERED_FILES: dict[str, str] = {
    "customers": "olist_customers_dataset",
    "sellers": "olist_sellers_dataset",
    "products": "olist_products_dataset",
    "categories": "product_category_name_translation",
    "orders": "olist_orders_dataset",
    "lines": "olist_order_items_dataset",
    "payments": "olist_order_payments_dataset",
    "reviews": "olist_order_reviews_dataset",
}


_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "date": DateType(),
    "decimal(18,2)": DecimalType(18, 2),
    "decimal(28,2)": DecimalType(28, 2),
}


def _ddl(text: str) -> StructType:
    """A schema from 'name type, ...' text, without needing a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", text):
        name, typ = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[typ.strip()]))
    return StructType(fields)


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _ddl(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"
    ),
    "dim_sellers": _ddl(
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
    ),
    "dim_products": _ddl(
        "product_id string, product_category_name string, product_name_lenght bigint, "
        "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
        "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint"
    ),
    "dim_orders_context": _ddl(
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    ),
    "fact_order_items": _ddl(
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "customer_id string, shipping_limit_date timestamp_ntz, price decimal(18,2), "
        "freight_value decimal(18,2), payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value decimal(18,2), review_score bigint"
    ),
}

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_id",),
    "dim_sellers": ("seller_id",),
    "dim_products": ("product_id",),
    "dim_orders_context": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
}

# Dimensions first, the fact last.
WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

# Older copies of the fact used other names for two columns.
LEGACY_FACT_COLUMNS: dict[str, str] = {
    "shipping_date_limit": "shipping_limit_date",
    "payment_installment": "payment_installments",
}
