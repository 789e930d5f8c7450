"""Star-schema builds: four dimensions and the order-item fact.

Each build is a pure DataFrame -> DataFrame plan over raw extracts: drop
keyless rows, keep the lowest-``row_no`` record per key, parse the text
columns and project the warehouse schema. The fact joins one order-grain
context (customer, payment rollup, review score, built by a single
aggregation keyed by ``order_id``) onto the de-duplicated lines.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import (
    parse_int,
    parse_money,
    parse_timestamp,
    parses_as_int,
    present,
)
from starloom.functions.ids import pack_ids, unpack_ids
from starloom.operators.dedup import drop_missing_keys, keep_first
from starloom.operators.joins import translate_categories
from starloom.functions.cleaning import MONEY_TYPE, round_half_even
from starloom.operators.rollups import (
    first_present,
    parse_payments,
    parse_reviews,
    payments_rollup,
    reviews_rollup,
)
from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.sources.extracts import RawExtracts
from starloom.sources.files import write_once

PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)
ORDER_DATES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def conform(df: DataFrame, table: str, names: Collection[str] = ()) -> DataFrame:
    """Project ``df`` onto a warehouse table's columns (or those in ``names``), order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in WAREHOUSE_SCHEMAS[table].fields if not names or f.name in names])


def dim_customers(customers: DataFrame) -> DataFrame:
    """One clean row per customer id, from its lowest-numbered record."""
    known = pack_ids(drop_missing_keys(customers, ["customer_id"]), but=["customer_id"])
    return conform(unpack_ids(keep_first(known, ["customer_id"])).select(
        "customer_id",
        present("customer_unique_id").alias("customer_unique_id"),
        parse_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        present("customer_city").alias("customer_city"),
        present("customer_state").alias("customer_state"),
    ), "dim_customers")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """One clean row per seller id, from its lowest-numbered record."""
    first = keep_first(drop_missing_keys(sellers, ["seller_id"]), ["seller_id"])
    return conform(first.select(
        "seller_id",
        parse_int("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        present("seller_city").alias("seller_city"),
        present("seller_state").alias("seller_state"),
    ), "dim_sellers")


def category_lookup(categories: DataFrame) -> DataFrame:
    """Slug -> English name, one row per slug (lowest ``row_no`` wins)."""
    return keep_first(
        categories.select("product_category_name", "product_category_name_english", "row_no"),
        ["product_category_name"],
    ).drop("row_no")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product id with the English category and parsed measures."""
    first = keep_first(drop_missing_keys(products, ["product_id"]), ["product_id"])
    typed = first.select(
        "product_id",
        present("product_category_name").alias("product_category_name"),
        *[parse_int(m).alias(m) for m in PRODUCT_MEASURES],
    )
    return conform(translate_categories(typed, category_lookup(categories)), "dim_products")


def dim_orders_context(orders: DataFrame) -> DataFrame:
    """One row per order id: status and the five lifecycle dates, parsed.

    Dates are parsed before de-duplication, since they are shorter than their text.
    """
    parsed = drop_missing_keys(orders, ["order_id"]).select(
        "order_id",
        "row_no",
        present("order_status").alias("order_status"),
        *[parse_timestamp(d).alias(d) for d in ORDER_DATES],
    )
    return conform(keep_first(parsed, ["order_id"]), "dim_orders_context")


def order_customers(orders: DataFrame) -> DataFrame:
    """Per order id, the customer id of its lowest-numbered order record."""
    first = keep_first(
        drop_missing_keys(orders.select("order_id", "customer_id", "row_no"), ["order_id"]),
        ["order_id"],
    )
    return first.select("order_id", present("customer_id").alias("customer_id"))


def order_lines(lines: DataFrame) -> DataFrame:
    """Typed lines: one per (order id, parsed item number), lowest ``row_no``.

    Lines are parsed before de-duplication, so '1' and '1.0' name the same
    line, and less is shuffled. Lines whose order id is missing or whose item number does
    not parse are left out.
    """
    keyed = drop_missing_keys(lines, ["order_id"]).filter(parses_as_int("order_item_id"))
    parsed = keyed.select(
        "order_id",
        parse_int("order_item_id").alias("order_item_id"),
        "row_no",
        present("product_id").alias("product_id"),
        present("seller_id").alias("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
    )
    # The order id stays text, by which stored keys are filed.
    return unpack_ids(keep_first(pack_ids(parsed, but=["order_id"]), ["order_id", "order_item_id"])).drop("row_no")


#: The fact's order-grain columns by the raw table they come from.
CONTEXT_COLUMNS = {
    "orders": ("customer_id",),
    "payments": ("payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "reviews": ("review_score",),
}


def order_context(raw: Mapping[str, DataFrame], columns: Collection[str]) -> DataFrame | None:
    """Per order id, those of its customer, payment rollup and rounded review
    score that ``columns`` names; None if it names none. Ids come packed.

    Only raw tables that hold one of the columns are read. One grouped
    aggregation over their union shuffles each once. Equal to joining
    ``order_customers``, ``payments_rollup`` and ``reviews_rollup`` on order
    id: an order without payment rows gets NULL payment values, one whose
    payment values are all NULL gets 0.00.
    """
    def parsed_orders() -> DataFrame:
        known = drop_missing_keys(raw["orders"].select("order_id", "customer_id", "row_no"), ["order_id"])
        return known.select("order_id", F.col("row_no").alias("order_row"), present("customer_id").alias("customer_id"))

    parsed = {
        "orders": parsed_orders,
        "payments": lambda: parse_payments(raw["payments"]).select(
            "*", F.lit(True).alias("paid")).withColumnRenamed("row_no", "payment_row"),
        "reviews": lambda: parse_reviews(raw["reviews"]).drop("row_no"),
    }
    found = {
        "customer_id": lambda: F.min_by("customer_id", "order_row"),
        "payment_sequential": lambda: F.max("payment_sequential"),
        "payment_type": lambda: first_present("payment_type", "payment_row"),
        "payment_installments": lambda: F.max("payment_installments"),
        "payment_value": lambda: F.when(F.count("paid") > 0, F.coalesce(
            F.sum("payment_value"), F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE),
        "review_score": lambda: round_half_even(F.avg("score")),
    }
    inputs = [parsed[table]() for table, held in CONTEXT_COLUMNS.items() if set(held) & set(columns)]
    if not inputs:
        return None
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), map(pack_ids, inputs))
    return rows.groupBy("order_id").agg(*(value().alias(c) for c, value in found.items() if c in columns))


def fact_from(raw: Mapping[str, DataFrame], columns: Collection[str] = (), keep_context: bool = True) -> DataFrame:
    """The order-item fact of a set of raw extracts, or just some columns of it.

    Raw tables that none of ``columns`` comes from are not read, all others once.
    """
    return fact_of_lines(order_lines(raw["lines"]), raw, columns, keep_context)


def fact_of_lines(lines: DataFrame, raw: Mapping[str, DataFrame], columns: Collection[str] = (),
                  keep_context: bool = True) -> DataFrame:
    """The fact's rows for some parsed lines, as :func:`order_lines` gives them.

    Each line carries its order's customer, the order's payment rollup and its
    rounded review score; order-grain values repeat on every line of the
    order. No foreign key is checked, so orphan lines are kept with NULLs.

    The order context is stored before the join. Both sides of the join
    then come straight from a shuffle, which lets adaptive execution split the
    lines of an order that holds a large share of them. Small batches, whose
    context isn't worth a file, may switch that off with ``keep_context``.
    """
    names = [n for n in WAREHOUSE_SCHEMAS["fact_order_items"].names if not columns or n in columns]
    context = order_context(raw, names)
    if context is not None:
        context = write_once(context, "order-context") if keep_context else context
        lines = unpack_ids(pack_ids(lines).join(context, "order_id", "left"))
    return conform(lines, "fact_order_items", names)


def build_dimensions(raw: RawExtracts) -> dict[str, DataFrame]:
    """The four dimensions from one set of raw extracts."""
    return {
        "dim_customers": dim_customers(raw["customers"]),
        "dim_sellers": dim_sellers(raw["sellers"]),
        "dim_products": dim_products(raw["products"], raw["categories"]),
        "dim_orders_context": dim_orders_context(raw["orders"]),
    }


def build_star(raw: RawExtracts) -> dict[str, DataFrame]:
    """All five warehouse tables from one set of raw extracts, dimensions first."""
    return build_dimensions(raw) | {"fact_order_items": fact_from(raw)}


# Reference SQL (DuckDB dialect) stating what each build returns over the raw
# tables registered as views under their file names. Tests compare the Spark
# builds with it.

_MARKERS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
))


def present_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_MARKERS_SQL}) THEN NULL ELSE {x} END)"


def int_sql(x: str) -> str:
    return f"CAST(TRY_CAST(trim({present_sql(x)}) AS DECIMAL(38,18)) AS BIGINT)"


def ts_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")


def money_sql(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '\\s+', '', 'g') AS DECIMAL(18,2))"


def num_sql(x: str) -> str:
    v = f"TRY_CAST(trim({present_sql(x)}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END)"


def key_ok_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN ({_MARKERS_SQL}))"


DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, {present_sql('customer_unique_id')} AS customer_unique_id,
       {int_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       {present_sql('customer_city')} AS customer_city,
       {present_sql('customer_state')} AS customer_state
FROM shop_customers WHERE {key_ok_sql('customer_id')}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
"""

DIM_SELLERS_SQL = f"""
SELECT seller_id, {int_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       {present_sql('seller_city')} AS seller_city,
       {present_sql('seller_state')} AS seller_state
FROM shop_sellers WHERE {key_ok_sql('seller_id')}
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_no) = 1
"""

DIM_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT * FROM shop_products WHERE {key_ok_sql('product_id')}
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
), t AS (
  SELECT product_category_name, product_category_name_english FROM category_names
  QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY row_no) = 1
)
SELECT p.product_id, t.product_category_name_english AS product_category_name,
       {', '.join(f"{int_sql('p.' + m)} AS {m}" for m in PRODUCT_MEASURES)}
FROM p LEFT JOIN t ON {present_sql('p.product_category_name')} = t.product_category_name
"""

DIM_ORDERS_CONTEXT_SQL = f"""
SELECT order_id, {present_sql('order_status')} AS order_status,
       {', '.join(f"{ts_sql(d)} AS {d}" for d in ORDER_DATES)}
FROM shop_orders WHERE {key_ok_sql('order_id')}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
"""

PAYMENTS_ROLLUP_SQL = f"""
SELECT order_id,
       max({int_sql('payment_sequential')}) AS payment_sequential,
       arg_min({present_sql('payment_type')}, row_no)
         FILTER (WHERE {present_sql('payment_type')} IS NOT NULL) AS payment_type,
       max({int_sql('payment_installments')}) AS payment_installments,
       CAST(coalesce(sum({money_sql('payment_value')}), 0) AS DECIMAL(18,2)) AS payment_value
FROM order_payments WHERE {key_ok_sql('order_id')}
GROUP BY order_id
"""

REVIEWS_ROLLUP_SQL = f"""
SELECT order_id, CAST(round_even(avg({num_sql('review_score')}), 0) AS BIGINT) AS review_score
FROM order_reviews WHERE {key_ok_sql('order_id')}
GROUP BY order_id
"""

# The fact as a named subquery, for reuse by every reference query over it.
def fact_cte_sql(name: str = "fact_order_items", lines: str = "order_lines",
                 orders: str = "shop_orders", payments: str = "order_payments",
                 reviews: str = "order_reviews") -> str:
    pay = PAYMENTS_ROLLUP_SQL.replace("FROM order_payments", f"FROM {payments}")
    rev = REVIEWS_ROLLUP_SQL.replace("FROM order_reviews", f"FROM {reviews}")
    return f"""
{name} AS (
  WITH l AS (
    SELECT order_id, {int_sql('order_item_id')} AS order_item_id,
           {present_sql('product_id')} AS product_id, {present_sql('seller_id')} AS seller_id,
           {ts_sql('shipping_limit_date')} AS shipping_limit_date,
           {money_sql('price')} AS price, {money_sql('freight_value')} AS freight_value
    FROM {lines}
    WHERE {key_ok_sql('order_id')} AND {int_sql('order_item_id')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, {int_sql('order_item_id')}
                               ORDER BY row_no) = 1
  ), oc AS (
    SELECT order_id, {present_sql('customer_id')} AS customer_id FROM {orders}
    WHERE {key_ok_sql('order_id')}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
  ), pay AS ({pay}), rev AS ({rev})
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, oc.customer_id,
         l.shipping_limit_date, l.price, l.freight_value, pay.payment_sequential,
         pay.payment_type, pay.payment_installments, pay.payment_value, rev.review_score
  FROM l LEFT JOIN oc ON l.order_id = oc.order_id
         LEFT JOIN pay ON l.order_id = pay.order_id
         LEFT JOIN rev ON l.order_id = rev.order_id
)"""


FACT_CTE_SQL = fact_cte_sql()

FACT_ORDER_ITEMS_SQL = f"WITH {FACT_CTE_SQL} SELECT * FROM fact_order_items"

# The four dimensions as named subqueries.
DIMS_CTE_SQL = (
    f"dim_customers AS ({DIM_CUSTOMERS_SQL}), dim_sellers AS ({DIM_SELLERS_SQL}), "
    f"dim_products AS ({DIM_PRODUCTS_SQL}), dim_orders_context AS ({DIM_ORDERS_CONTEXT_SQL})"
)
ORDER_CUSTOMERS_SQL = f"""
SELECT order_id, {present_sql('customer_id')} AS customer_id FROM shop_orders
WHERE {key_ok_sql('order_id')}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
"""
STAR_CTE_SQL = (
    f"{FACT_CTE_SQL}, {DIMS_CTE_SQL}, order_customers AS ({ORDER_CUSTOMERS_SQL}), "
    f"payments_rollup AS ({PAYMENTS_ROLLUP_SQL}), reviews_rollup AS ({REVIEWS_ROLLUP_SQL})"
)
