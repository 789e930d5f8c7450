"""Jobs that apply one building block over whole raw tables.

Each shows a single operator of the load or the reports on real extracts:
parsing, key hygiene, the lookup and order-level joins, aggregates and
NULL-aware sorts. They are useful for checking an operator in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import (
    month_start,
    parse_int,
    parse_money,
    parse_timestamp,
    present,
    round_half_even,
)
from starloom.jobs.common import extracts, fact
from starloom.operators import rollups
from starloom.operators.dedup import drop_missing_keys, keep_first
from starloom.operators.ordering import sort_ascending, sort_descending, top_k
from starloom.plans import star
from starloom.plans.star import (
    DIM_PRODUCTS_SQL,
    PAYMENTS_ROLLUP_SQL,
    REVIEWS_ROLLUP_SQL,
    STAR_CTE_SQL,
    int_sql,
    key_ok_sql,
    money_sql,
    num_sql,
    present_sql,
    ts_sql,
)
from starloom.session import fresh_folder
from starloom.sources.warehouse import Warehouse, new_load_id


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in that order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*columns)


def project_customer_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return project_columns(extracts(spark, source_dir)["customers"],
                           ["customer_id", "customer_state"])


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with both key parts present (markers count as missing)."""
    return drop_missing_keys(extracts(spark, source_dir)["lines"], ["order_id", "order_item_id"])


def normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with every missing-value marker turned into NULL."""
    products = extracts(spark, source_dir)["products"]
    return products.select([present(c).alias(c) if c != "row_no" else F.col(c)
                            for c in products.columns])


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """One order line per (order id, item text), the lowest-numbered one."""
    lines = drop_missing_keys(extracts(spark, source_dir)["lines"], ["order_id", "order_item_id"])
    return keep_first(lines, ["order_id", "order_item_id"])


def coerce_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and seller zip prefixes parsed as integer text."""
    raw = extracts(spark, source_dir)
    c = raw["customers"].select(F.lit("customer").alias("party"), F.col("customer_id").alias("id"),
                                "row_no", F.col("customer_zip_code_prefix").alias("zip_text"))
    s = raw["sellers"].select(F.lit("seller").alias("party"), F.col("seller_id").alias("id"),
                              "row_no", F.col("seller_zip_code_prefix").alias("zip_text"))
    both = c.unionByName(s)
    return both.withColumn("zip_code_prefix", parse_int("zip_text"))


def coerce_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order approval times parsed as timestamp text."""
    orders = extracts(spark, source_dir)["orders"]
    return orders.select("order_id", "row_no", "order_approved_at",
                         parse_timestamp("order_approved_at").alias("approved_at"))


def coerce_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line prices parsed as money text."""
    lines = extracts(spark, source_dir)["lines"]
    return lines.select("order_id", "order_item_id", "row_no", "price",
                        parse_money("price").alias("price_value"))


def round_half_even_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: mean review score and that mean rounded half to even."""
    parsed = rollups.parse_reviews(extracts(spark, source_dir)["reviews"])
    means = parsed.groupBy("order_id").agg(F.avg("score").alias("mean_score"))
    return means.withColumn("review_score", round_half_even("mean_score"))


def month_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact line with the month of its shipping deadline."""
    return fact(spark, source_dir, "order_id", "order_item_id", "shipping_limit_date").select(
        "order_id", "order_item_id", month_start("shipping_limit_date").alias("month"))


def translate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product with its English category (NULL when untranslated)."""
    return star.dim_products(*_products_and_lookup(spark, source_dir)).select(
        "product_id", "product_category_name")


def _products_and_lookup(spark, source_dir):
    raw = extracts(spark, source_dir)
    return raw["products"], raw["categories"]


def attach_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line with its order's customer; orphan lines keep NULL."""
    return fact(spark, source_dir, "order_id", "order_item_id", "customer_id")


def attach_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line with its order's payment rollup."""
    return fact(spark, source_dir, "order_id", "order_item_id", *star.CONTEXT_COLUMNS["payments"])


def attach_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line with its order's rounded review score."""
    return fact(spark, source_dir, "order_id", "order_item_id", "review_score")


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines joined to their product rows; unmatched lines drop out."""
    raw = extracts(spark, source_dir)
    return star.fact_from(raw, ("order_id", "order_item_id", "product_id")) \
        .join(star.dim_products(raw["products"], raw["categories"])
              .select("product_id", "product_category_name"), "product_id") \
        .select("order_id", "order_item_id", "product_id", "product_category_name")


def first_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the payment type of its lowest-numbered row that has one."""
    parsed = rollups.parse_payments(extracts(spark, source_dir)["payments"])
    return parsed.groupBy("order_id").agg(rollups.first_present("payment_type").alias("payment_type"))


def global_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum and mean of line prices over the whole fact."""
    return fact(spark, source_dir, "price").agg(
        F.sum("price").cast("decimal(28,2)").alias("price_total"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("price_mean"))


def count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct products on fact lines."""
    return fact(spark, source_dir, "product_id").agg(F.count_distinct("product_id").alias("products"))


def grouped_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum, mean and row count of line prices per rounded review score."""
    return fact(spark, source_dir, "review_score", "price").groupBy("review_score").agg(
        F.sum("price").cast("decimal(28,2)").alias("price_total"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("price_mean"),
        F.count(F.lit(1)).alias("lines"))


def _type_revenue(spark, source_dir):
    return fact(spark, source_dir, "payment_type", "payment_value").groupBy("payment_type").agg(
        F.sum("payment_value").cast("decimal(28,2)").alias("revenue"))


def sort_ascending_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by payment type, types ascending with NULL last."""
    return sort_ascending(_type_revenue(spark, source_dir), "payment_type")


def sort_descending_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by payment type, highest first with NULL first."""
    return sort_descending(_type_revenue(spark, source_dir), "revenue", "payment_type")


def top_k_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three payment types with the highest revenue."""
    return top_k(_type_revenue(spark, source_dir), "revenue", "payment_type", 3)


def stored_sellers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the seller dimension as a warehouse table, publish it and read
    it back through the warehouse reader."""
    wh = Warehouse(spark, root or fresh_folder(spark, "table-write"))
    load_id = new_load_id()
    wh.write_rows("dim_sellers", star.dim_sellers(extracts(spark, source_dir)["sellers"]), load_id)
    wh.publish(load_id)
    return wh.table("dim_sellers")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_MARKER_FREE = ", ".join(
    f"{present_sql(c)} AS {c}" for c in (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm"))

PROJECT_COLUMNS_SQL = "SELECT customer_id, customer_state FROM shop_customers"
DROP_NULL_KEYS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
    f"freight_value, row_no FROM order_lines WHERE {key_ok_sql('order_id')} "
    f"AND {key_ok_sql('order_item_id')}")
NORMALIZE_NULLS_SQL = f"SELECT {_MARKER_FREE}, row_no FROM shop_products"
DEDUP_KEEP_FIRST_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
    f"freight_value, row_no FROM order_lines WHERE {key_ok_sql('order_id')} "
    f"AND {key_ok_sql('order_item_id')} QUALIFY row_number() OVER "
    "(PARTITION BY order_id, order_item_id ORDER BY row_no) = 1")
COERCE_INT_SQL = (
    "SELECT 'customer' AS party, customer_id AS id, row_no, customer_zip_code_prefix AS zip_text, "
    f"{int_sql('customer_zip_code_prefix')} AS zip_code_prefix FROM shop_customers UNION ALL "
    "SELECT 'seller', seller_id, row_no, seller_zip_code_prefix, "
    f"{int_sql('seller_zip_code_prefix')} FROM shop_sellers")
COERCE_TIMESTAMP_SQL = (
    "SELECT order_id, row_no, order_approved_at, "
    f"{ts_sql('order_approved_at')} AS approved_at FROM shop_orders")
COERCE_MONEY_SQL = (
    f"SELECT order_id, order_item_id, row_no, price, {money_sql('price')} AS price_value "
    "FROM order_lines")
ROUND_HALF_EVEN_SQL = (
    f"SELECT order_id, avg({num_sql('review_score')}) AS mean_score, "
    f"CAST(round_even(avg({num_sql('review_score')}), 0) AS BIGINT) AS review_score "
    f"FROM order_reviews WHERE {key_ok_sql('order_id')} GROUP BY order_id")
MONTH_BUCKET_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT order_id, order_item_id, "
    "CAST(date_trunc('month', shipping_limit_date) AS TIMESTAMP) AS month FROM fact_order_items")
TRANSLATE_LOOKUP_SQL = f"SELECT product_id, product_category_name FROM ({DIM_PRODUCTS_SQL})"
ATTACH_CUSTOMER_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT order_id, order_item_id, customer_id FROM fact_order_items")
ATTACH_PAYMENTS_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT f.order_id, f.order_item_id, p.payment_sequential, "
    "p.payment_type, p.payment_installments, p.payment_value FROM fact_order_items f "
    f"LEFT JOIN ({PAYMENTS_ROLLUP_SQL}) p USING (order_id)")
ATTACH_REVIEWS_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT f.order_id, f.order_item_id, r.review_score "
    f"FROM fact_order_items f LEFT JOIN ({REVIEWS_ROLLUP_SQL}) r USING (order_id)")
STAR_JOIN_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT f.order_id, f.order_item_id, f.product_id, "
    "p.product_category_name FROM fact_order_items f JOIN dim_products p USING (product_id)")
FIRST_NON_NULL_SQL = (
    f"SELECT order_id, arg_min({present_sql('payment_type')}, row_no) FILTER "
    f"(WHERE {present_sql('payment_type')} IS NOT NULL) AS payment_type FROM order_payments "
    f"WHERE {key_ok_sql('order_id')} GROUP BY order_id")
GLOBAL_AGGREGATE_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT CAST(sum(price) AS DECIMAL(28,2)) AS price_total, "
    "avg(price)::DOUBLE AS price_mean FROM fact_order_items")
COUNT_DISTINCT_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS products "
    "FROM fact_order_items")
GROUPED_AGGREGATE_SQL = (
    f"WITH {STAR_CTE_SQL} SELECT review_score, CAST(sum(price) AS DECIMAL(28,2)) AS price_total, "
    "avg(price)::DOUBLE AS price_mean, CAST(count(*) AS BIGINT) AS lines FROM fact_order_items "
    "GROUP BY 1")
_TYPE_REVENUE = (
    f"WITH {STAR_CTE_SQL} SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(28,2)) "
    "AS revenue FROM fact_order_items GROUP BY 1")
SORT_ASCENDING_SQL = _TYPE_REVENUE + " ORDER BY 1 ASC NULLS LAST"
SORT_DESCENDING_SQL = _TYPE_REVENUE + " ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST"
TOP_K_SQL = SORT_DESCENDING_SQL + " LIMIT 3"
TABLE_WRITE_SQL = star.DIM_SELLERS_SQL
