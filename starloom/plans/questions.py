"""Business questions and dashboard measures over the order-item fact.

Revenue measures sum ``payment_value`` over fact *lines*: an order's whole
payment repeats on each of its lines, so a three-line order counts three
times. That is the established definition of these reports and is kept on
purpose; ``revenue_once_per_order`` (in :mod:`starloom.plans.analytics`) is
the per-order measure.

Grouped reports order ascending keys with NULL last; ranked reports order
by revenue descending with NULL first, ties by key ascending with NULL last.
Joins to a dimension first aggregate the fact to the dimension's key, so the
join moves one row per key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import month_label, month_start
from starloom.operators.ordering import sort_ascending, sort_descending, top_k
from starloom.plans.star import STAR_CTE_SQL
from starloom.schemas import LEGACY_FACT_COLUMNS

REVENUE_TYPE = "decimal(28,2)"


def canonical_fact(fact: DataFrame) -> DataFrame:
    """Accept a stored fact whose columns carry legacy names.

    ``shipping_date_limit`` and ``payment_installment`` are renamed to their
    canonical names; when both spellings exist the canonical one wins.
    """
    cols = set(fact.columns)
    renames = {old: new for old, new in LEGACY_FACT_COLUMNS.items()
               if old in cols and new not in cols}
    return fact.withColumnsRenamed(renames) if renames else fact


def _revenue(col: str = "payment_value"):
    return F.sum(col).cast(REVENUE_TYPE)


def _mean(col: str):
    # Exact decimal sum divided by the count of non-NULL values; NULL when none.
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def total_revenue(fact: DataFrame) -> DataFrame:
    """Sum of payment values over all fact lines."""
    return canonical_fact(fact).agg(_revenue().alias("total_revenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders that have at least one fact line."""
    return canonical_fact(fact).agg(F.count_distinct("order_id").alias("total_orders"))


def total_customers(fact: DataFrame) -> DataFrame:
    """Distinct customer ids on fact lines (ids, not persons)."""
    return canonical_fact(fact).agg(F.count_distinct("customer_id").alias("total_customers"))


def average_review_score(fact: DataFrame) -> DataFrame:
    """Mean rounded order score over lines, each line weighing once."""
    return canonical_fact(fact).agg(_mean("review_score").alias("average_review_score"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by month of the shipping deadline; NULL month last."""
    f = canonical_fact(fact)
    out = f.groupBy(month_start("shipping_limit_date").alias("month")).agg(
        _revenue().alias("revenue"))
    return sort_ascending(out, "month")


def orders_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders per shipping-deadline month; an order whose lines fall
    in two months counts in both."""
    f = canonical_fact(fact)
    out = f.groupBy(month_start("shipping_limit_date").alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"))
    return sort_ascending(out, "month")


def _revenue_by_product(fact: DataFrame) -> DataFrame:
    return canonical_fact(fact).groupBy("product_id").agg(F.sum("payment_value").alias("r"))


def revenue_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per English category (NULL a group), highest first. Lines
    without a product row drop out."""
    per_product = _revenue_by_product(fact).join(
        dim_products.select("product_id", "product_category_name"), "product_id")
    out = per_product.groupBy("product_category_name").agg(
        F.sum("r").cast(REVENUE_TYPE).alias("revenue"))
    return sort_descending(out, "revenue", "product_category_name")


def top_categories(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest revenue."""
    return revenue_by_category(fact, dim_products).limit(k)


def revenue_by_seller(fact: DataFrame) -> DataFrame:
    """Revenue per seller (NULL a group); each line credits the whole order
    payment to its seller. Highest first."""
    out = canonical_fact(fact).groupBy("seller_id").agg(_revenue().alias("revenue"))
    return sort_descending(out, "revenue", "seller_id")


def top_sellers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue."""
    out = canonical_fact(fact).groupBy("seller_id").agg(_revenue().alias("revenue"))
    return top_k(out, "revenue", "seller_id", k)


def orders_by_payment_type(fact: DataFrame) -> DataFrame:
    """Fact lines per first payment type (counts lines, not orders)."""
    return canonical_fact(fact).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("number_of_orders"))


def revenue_by_payment_type(fact: DataFrame) -> DataFrame:
    """Revenue under each order's first payment type, highest first."""
    out = canonical_fact(fact).groupBy("payment_type").agg(_revenue().alias("revenue"))
    return sort_descending(out, "revenue", "payment_type")


def order_value_by_review_score(fact: DataFrame) -> DataFrame:
    """Mean order payment per rounded score, weighted by lines."""
    out = canonical_fact(fact).groupBy("review_score").agg(
        _mean("payment_value").alias("average_order_value"))
    return sort_ascending(out, "review_score")


def orders_by_review_score(fact: DataFrame) -> DataFrame:
    """Distinct orders per rounded score."""
    out = canonical_fact(fact).groupBy("review_score").agg(
        F.count_distinct("order_id").alias("total_orders"))
    return sort_ascending(out, "review_score")


def freight_by_installments(fact: DataFrame) -> DataFrame:
    """Mean line freight per maximum installment count of the order."""
    out = canonical_fact(fact).groupBy("payment_installments").agg(
        _mean("freight_value").alias("average_freight"))
    return sort_ascending(out, "payment_installments")


def revenue_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue per customer state as stored, highest first. Lines without a
    customer row drop out."""
    per_customer = canonical_fact(fact).groupBy("customer_id").agg(
        F.sum("payment_value").alias("r"))
    joined = per_customer.join(dim_customers.select("customer_id", "customer_state"),
                               "customer_id")
    out = joined.groupBy("customer_state").agg(F.sum("r").cast(REVENUE_TYPE).alias("revenue"))
    return sort_descending(out, "revenue", "customer_state")


# ---------------------------------------------------------------------------
# Long-form chart tables


def as_chart_rows(result: DataFrame, key: str | None, measure: str) -> DataFrame:
    """Reshape one chart result to ``label`` (text) and ``value`` (double).

    A single-value chart is labelled with its measure's column name; a month
    key becomes 'yyyy-MM', numbers plain digits, text unchanged, NULL kept.
    """
    if key is None:
        label = F.lit(measure)
    elif dict(result.dtypes)[key].startswith("timestamp"):
        label = month_label(key)
    else:
        label = F.col(key).cast("string")
    return result.select(label.alias("label"), F.col(measure).cast("double").alias("value"))


# chart name -> (builder over (fact, dims), group key, measure)
CHARTS = {
    "total_revenue": (lambda f, d: total_revenue(f), None, "total_revenue"),
    "total_orders": (lambda f, d: total_orders(f), None, "total_orders"),
    "total_customers": (lambda f, d: total_customers(f), None, "total_customers"),
    "average_review_score": (lambda f, d: average_review_score(f), None, "average_review_score"),
    "monthly_revenue": (lambda f, d: monthly_revenue(f), "month", "revenue"),
    "orders_by_month": (lambda f, d: orders_by_month(f), "month", "total_orders"),
    "top_categories": (lambda f, d: top_categories(f, d["dim_products"]),
                       "product_category_name", "revenue"),
    "revenue_by_category": (lambda f, d: revenue_by_category(f, d["dim_products"]),
                            "product_category_name", "revenue"),
    "top_sellers": (lambda f, d: top_sellers(f), "seller_id", "revenue"),
    "revenue_by_seller": (lambda f, d: revenue_by_seller(f), "seller_id", "revenue"),
    "orders_by_payment_type": (lambda f, d: orders_by_payment_type(f),
                               "payment_type", "number_of_orders"),
    "revenue_by_payment_type": (lambda f, d: revenue_by_payment_type(f), "payment_type", "revenue"),
    "order_value_by_review_score": (lambda f, d: order_value_by_review_score(f),
                                    "review_score", "average_order_value"),
    "orders_by_review_score": (lambda f, d: orders_by_review_score(f),
                               "review_score", "total_orders"),
    "freight_by_installments": (lambda f, d: freight_by_installments(f),
                                "payment_installments", "average_freight"),
    "revenue_by_state": (lambda f, d: revenue_by_state(f, d["dim_customers"]),
                         "customer_state", "revenue"),
}

EXECUTIVE_CHARTS = ("monthly_revenue", "orders_by_month", "revenue_by_category",
                    "revenue_by_seller", "revenue_by_state", "average_review_score")
OPERATIONAL_CHARTS = ("orders_by_payment_type", "orders_by_review_score", "top_sellers",
                      "top_categories", "order_value_by_review_score", "freight_by_installments")
TREND_CHARTS = ("total_revenue", "total_orders", "average_review_score", "monthly_revenue",
                "revenue_by_payment_type", "top_categories", "top_sellers",
                "order_value_by_review_score")


def chart_rows(name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    build, key, measure = CHARTS[name]
    return as_chart_rows(build(fact, dims), key, measure)


# The eleven questions, in order, with their fixed texts.
QUESTIONS = (
    ("total_revenue", "What is the total revenue?"),
    ("total_orders", "How many orders have been placed?"),
    ("total_customers", "How many unique customers do we have?"),
    ("average_review_score", "What is the average review score?"),
    ("monthly_revenue", "Show monthly revenue."),
    ("top_categories", "Show the top 10 product categories by revenue."),
    ("top_sellers", "Show the top 10 sellers by revenue."),
    ("orders_by_payment_type", "Show the order distribution by payment type."),
    ("order_value_by_review_score", "Show the average order value by review score."),
    ("freight_by_installments", "Show the average freight cost by number of payment installments."),
    ("revenue_by_state", "Show revenue by customer state."),
)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.

def _with(select: str) -> str:
    return f"WITH {STAR_CTE_SQL} {select}"


def _month_sql(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS TIMESTAMP)"


TOTAL_REVENUE_SQL = _with(
    "SELECT CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_revenue FROM fact_order_items")
TOTAL_ORDERS_SQL = _with(
    "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact_order_items")
TOTAL_CUSTOMERS_SQL = _with(
    "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers FROM fact_order_items")
AVERAGE_REVIEW_SCORE_SQL = _with(
    "SELECT avg(review_score)::DOUBLE AS average_review_score FROM fact_order_items")
MONTHLY_REVENUE_SQL = _with(
    f"SELECT {_month_sql('shipping_limit_date')} AS month, "
    "CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue FROM fact_order_items "
    "GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
ORDERS_BY_MONTH_SQL = _with(
    f"SELECT {_month_sql('shipping_limit_date')} AS month, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact_order_items "
    "GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
REVENUE_BY_CATEGORY_SQL = _with(
    "SELECT p.product_category_name, CAST(sum(f.payment_value) AS DECIMAL(28,2)) AS revenue "
    "FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id "
    "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST")
TOP_CATEGORIES_SQL = REVENUE_BY_CATEGORY_SQL + " LIMIT 10"
REVENUE_BY_SELLER_SQL = _with(
    "SELECT seller_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue "
    "FROM fact_order_items GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST")
TOP_SELLERS_SQL = REVENUE_BY_SELLER_SQL + " LIMIT 10"
ORDERS_BY_PAYMENT_TYPE_SQL = _with(
    "SELECT payment_type, CAST(count(*) AS BIGINT) AS number_of_orders "
    "FROM fact_order_items GROUP BY 1")
REVENUE_BY_PAYMENT_TYPE_SQL = _with(
    "SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue "
    "FROM fact_order_items GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST")
ORDER_VALUE_BY_REVIEW_SCORE_SQL = _with(
    "SELECT review_score, (sum(payment_value)::DOUBLE / nullif(count(payment_value), 0)) "
    "AS average_order_value FROM fact_order_items GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
ORDERS_BY_REVIEW_SCORE_SQL = _with(
    "SELECT review_score, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders "
    "FROM fact_order_items GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
FREIGHT_BY_INSTALLMENTS_SQL = _with(
    "SELECT payment_installments, (sum(freight_value)::DOUBLE / nullif(count(freight_value), 0)) "
    "AS average_freight FROM fact_order_items GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
REVENUE_BY_STATE_SQL = _with(
    "SELECT c.customer_state, CAST(sum(f.payment_value) AS DECIMAL(28,2)) AS revenue "
    "FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id "
    "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST")


def _chart_sql(name: str, sql: str, key: str | None, measure: str, kind: str = "text") -> str:
    if key is None:
        label = f"'{measure}'"
    elif kind == "month":
        label = f"strftime({key}, '%Y-%m')"
    else:
        label = f"CAST({key} AS VARCHAR)"
    return (f"SELECT '{name}' AS chart, {label} AS label, CAST({measure} AS DOUBLE) AS value "
            f"FROM ({sql})")


# chart name -> (reference SQL, key, measure, key kind)
CHART_SQL = {
    "total_revenue": (TOTAL_REVENUE_SQL, None, "total_revenue", "text"),
    "total_orders": (TOTAL_ORDERS_SQL, None, "total_orders", "text"),
    "total_customers": (TOTAL_CUSTOMERS_SQL, None, "total_customers", "text"),
    "average_review_score": (AVERAGE_REVIEW_SCORE_SQL, None, "average_review_score", "text"),
    "monthly_revenue": (MONTHLY_REVENUE_SQL, "month", "revenue", "month"),
    "orders_by_month": (ORDERS_BY_MONTH_SQL, "month", "total_orders", "month"),
    "top_categories": (TOP_CATEGORIES_SQL, "product_category_name", "revenue", "text"),
    "revenue_by_category": (REVENUE_BY_CATEGORY_SQL, "product_category_name", "revenue", "text"),
    "top_sellers": (TOP_SELLERS_SQL, "seller_id", "revenue", "text"),
    "revenue_by_seller": (REVENUE_BY_SELLER_SQL, "seller_id", "revenue", "text"),
    "orders_by_payment_type": (ORDERS_BY_PAYMENT_TYPE_SQL, "payment_type", "number_of_orders",
                               "text"),
    "revenue_by_payment_type": (REVENUE_BY_PAYMENT_TYPE_SQL, "payment_type", "revenue", "text"),
    "order_value_by_review_score": (ORDER_VALUE_BY_REVIEW_SCORE_SQL, "review_score",
                                    "average_order_value", "text"),
    "orders_by_review_score": (ORDERS_BY_REVIEW_SCORE_SQL, "review_score", "total_orders", "text"),
    "freight_by_installments": (FREIGHT_BY_INSTALLMENTS_SQL, "payment_installments",
                                "average_freight", "text"),
    "revenue_by_state": (REVENUE_BY_STATE_SQL, "customer_state", "revenue", "text"),
}


def _dashboard_sql(charts: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        _chart_sql(c, CHART_SQL[c][0], CHART_SQL[c][1], CHART_SQL[c][2], CHART_SQL[c][3])
        for c in charts)


DASHBOARD_EXECUTIVE_SQL = _dashboard_sql(EXECUTIVE_CHARTS)
DASHBOARD_OPERATIONAL_SQL = _dashboard_sql(OPERATIONAL_CHARTS)
DASHBOARD_TREND_SQL = _dashboard_sql(TREND_CHARTS)
QUESTION_SUITE_SQL = " UNION ALL ".join(
    f"SELECT CAST({no} AS BIGINT) AS question_no, '{text}' AS question, label, value "
    f"FROM ({_chart_sql(name, *CHART_SQL[name])})"
    for no, (name, text) in enumerate(QUESTIONS, start=1))

# Heavy-hitter sellers with exact line counts (estimates may only be closer).
HEAVY_HITTER_SELLERS_SQL = _with(
    ", c AS (SELECT seller_id, count(*) AS n FROM fact_order_items WHERE seller_id IS NOT NULL "
    "GROUP BY 1) SELECT seller_id, CAST(n AS DOUBLE) AS lines_estimate FROM c "
    "WHERE n >= 0.01 * (SELECT sum(n) FROM c)")
