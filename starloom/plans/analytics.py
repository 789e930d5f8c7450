"""Order, customer, delivery, seller and category analyses.

Unlike the line-weighted dashboard measures, the per-order analyses here
count each order's payment once: the fact is first reduced to one row per
order (its payment repeats on every line, so any line carries it).

Every analysis is a chain of grouped aggregations and equi-joins. Where a
dimension is joined, the fact is aggregated to that dimension's key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import month_start, seconds_between
from starloom.operators.ordering import sort_ascending
from starloom.operators.skew import join_splitting_hot_keys
from starloom.plans.star import STAR_CTE_SQL

REVENUE_TYPE = "decimal(28,2)"


def order_payments(fact: DataFrame) -> DataFrame:
    """One row per order id of the fact with its (repeated) payment value."""
    return fact.groupBy("order_id").agg(F.max("payment_value").alias("payment_value"))


def revenue_once_per_order(fact: DataFrame) -> DataFrame:
    """Total revenue counting each order's payment once, and the order count."""
    return order_payments(fact).agg(
        F.sum("payment_value").cast(REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def _purchase_month_orders(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    # Fact orders that have an order-dimension row, with their purchase month.
    return order_payments(fact).join(
        dim_orders.select("order_id", month_start("order_purchase_timestamp").alias("month")),
        "order_id",
    )


def monthly_revenue_by_purchase(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Orders and once-per-order revenue by purchase month; NULL month last."""
    out = _purchase_month_orders(fact, dim_orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast(REVENUE_TYPE).alias("revenue"),
    )
    return sort_ascending(out, "month")


def average_order_value_by_month(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Orders and mean payment per order by purchase month; NULL month last."""
    out = _purchase_month_orders(fact, dim_orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("payment_value").cast("double"), F.count("payment_value"))
        .alias("average_order_value"),
    )
    return sort_ascending(out, "month")


def running_monthly_revenue(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Purchase-month revenue (NULL as 0.00) with its running total.

    The running sum is a window over the monthly result, whose size is the
    number of months in the data, not the number of orders.
    """
    monthly = monthly_revenue_by_purchase(fact, dim_orders).filter(F.col("month").isNotNull())
    monthly = monthly.select(
        "month", F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "revenue",
        F.sum("revenue").over(running).cast(REVENUE_TYPE).alias("cumulative_revenue"),
    ).orderBy("month")


def order_status_counts(dim_orders: DataFrame) -> DataFrame:
    """Orders per status as stored (case kept, NULL a group)."""
    return dim_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def payment_mix_by_month(dim_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders per purchase month and first payment type; orders present in
    both the order dimension and the payment rollup."""
    joined = dim_orders.select("order_id", month_start("order_purchase_timestamp").alias("month")) \
        .join(payments.select("order_id", "payment_type"), "order_id")
    return joined.groupBy("month", "payment_type").agg(F.count(F.lit(1)).alias("orders"))


def _days(later: str, earlier: str):
    return seconds_between(later, earlier) / F.lit(86400.0)


def delivery_performance_by_state(
    dim_orders: DataFrame, order_customers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Per customer state: delivered orders, on-time orders and mean days from
    purchase to delivery."""
    delivered = dim_orders.filter(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    with_state = delivered.join(order_customers, "order_id").join(
        dim_customers.select("customer_id", "customer_state"), "customer_id")
    on_time = (F.col("order_delivered_customer_date").cast("date")
               <= F.col("order_estimated_delivery_date").cast("date"))
    return with_state.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(on_time, 1)).alias("on_time_orders"),
        F.avg(_days("order_delivered_customer_date", "order_purchase_timestamp"))
        .alias("avg_delivery_days"),
    )


def seller_late_shipments(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, those handed over after the
    shipping deadline, and their share."""
    lines = fact.filter(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()) \
        .select("order_id", "seller_id", "shipping_limit_date")
    carried = dim_orders.filter(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    joined = join_splitting_hot_keys(lines, carried, "order_id", sample_source=fact)
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    out = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"))
    return out.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def review_score_by_delivery(dim_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean order review score by delivery outcome: on_time, late,
    not_delivered or unknown (no estimated date)."""
    scored = reviews.filter(F.col("review_score").isNotNull())
    joined = dim_orders.join(scored, "order_id")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    outcome = (
        F.when(delivered.isNull(), "not_delivered")
        .when(estimated.isNull(), "unknown")
        .when(delivered.cast("date") <= estimated.cast("date"), "on_time")
        .otherwise("late")
    )
    return joined.groupBy(outcome.alias("delivery")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )


def person_orders(
    dim_orders: DataFrame, order_customers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Orders with the person (``customer_unique_id``) who placed them.

    An order's customer is that of its lowest-numbered order record; orders
    whose customer has no dimension row or no person drop out.
    """
    persons = dim_customers.filter(F.col("customer_unique_id").isNotNull()) \
        .select("customer_id", "customer_unique_id")
    return dim_orders.select("order_id", "order_purchase_timestamp") \
        .join(order_customers, "order_id") \
        .join(persons, "customer_id")


def repeat_customers(person_order_rows: DataFrame) -> DataFrame:
    """Persons with two or more orders under any of their customer ids."""
    out = person_order_rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customer_ids"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return out.filter(F.col("orders") >= 2)


def customer_lifetime_value(person_order_rows: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: orders, total paid (once per order), first and last purchase."""
    paid = person_order_rows.join(payments.select("order_id", "payment_value"), "order_id", "left")
    return paid.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(REVENUE_TYPE).alias("paid"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def cohort_retention(person_order_rows: DataFrame) -> DataFrame:
    """Distinct persons per first-purchase month cohort and months since it."""
    months = person_order_rows.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    joined = months.join(cohorts, "customer_unique_id")
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("bigint")
    return joined.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("persons"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more fact lines."""
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def seller_item_revenue(fact: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders, item value and freight."""
    return fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(REVENUE_TYPE).alias("item_revenue"),
        F.sum("freight_value").cast(REVENUE_TYPE).alias("freight_total"),
    )


def _per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )


def freight_share_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per English category: lines, item value, freight and freight share."""
    joined = _per_product(fact).join(
        dim_products.select("product_id", "product_category_name"), "product_id")
    out = joined.groupBy("product_category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("price_total").cast(REVENUE_TYPE).alias("price_total"),
        F.sum("freight_total").cast(REVENUE_TYPE).alias("freight_total"),
    )
    share = F.when(F.col("price_total") != 0,
                   F.col("freight_total").cast("double") / F.col("price_total").cast("double"))
    return out.withColumn("freight_share", share)


def top_products_per_category(fact: DataFrame, dim_products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest item revenue per English category.

    Ranked by a window per category; the rank filter lets Spark keep only
    ``k`` rows per category on each side of the shuffle, so a very large
    category does not land whole on one task.
    """
    revenue = fact.groupBy("product_id").agg(F.sum("price").cast(REVENUE_TYPE).alias("item_revenue"))
    joined = revenue.join(dim_products.select("product_id", "product_category_name"), "product_id")
    w = Window.partitionBy("product_category_name").orderBy(
        F.col("item_revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = joined.withColumn("product_rank", F.row_number().over(w))
    return ranked.filter(F.col("product_rank") <= k).select(
        "product_category_name", F.col("product_rank").cast("bigint").alias("product_rank"),
        "product_id", "item_revenue")


def state_to_state_freight(
    fact: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Lines and mean freight per seller-state -> customer-state route."""
    pairs = fact.groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
    )
    joined = join_splitting_hot_keys(pairs, dim_sellers.select("seller_id", "seller_state"),
                                     "seller_id", sample_source=fact) \
        .join(dim_customers.select("customer_id", "customer_state"), "customer_id")
    out = joined.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("freight_sum").alias("freight_sum"),
        F.sum("freight_n").alias("freight_n"),
    )
    return out.select(
        "seller_state", "customer_state", "lines",
        F.try_divide(F.col("freight_sum").cast("double"), F.col("freight_n")).alias("avg_freight"),
    )


def seller_scorecard(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Per seller: lines, orders, item value, share of lines handed to the
    carrier after the deadline, share of its orders delivered by the promised
    date, and the mean rounded review score of its orders.

    Order-level values (delivery, score) count once per seller and order:
    lines are first reduced to distinct (seller, order) pairs.
    """
    lines = fact.filter(F.col("seller_id").isNotNull())
    o = dim_orders.select("order_id", "order_delivered_carrier_date",
                          "order_delivered_customer_date", "order_estimated_delivery_date")
    per_line = join_splitting_hot_keys(lines, o, "order_id", "left", sample_source=fact)
    late_handover = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    line_stats = per_line.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast(REVENUE_TYPE).alias("item_revenue"),
        F.count(F.when(late_handover, 1)).alias("late_handover_lines"),
        F.count(F.when(F.col("order_delivered_carrier_date").isNotNull()
                       & F.col("shipping_limit_date").isNotNull(), 1)).alias("handed_lines"),
    )
    orders = per_line.groupBy("seller_id", "order_id").agg(
        F.max("review_score").alias("review_score"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.max("order_estimated_delivery_date").alias("estimated"),
    )
    on_time = F.col("delivered").cast("date") <= F.col("estimated").cast("date")
    order_stats = orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delivered").isNotNull() & F.col("estimated").isNotNull(), 1))
        .alias("delivered_orders"),
        F.count(F.when(on_time, 1)).alias("on_time_orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )
    return line_stats.join(order_stats, "seller_id").select(
        "seller_id", "lines", "orders", "item_revenue",
        F.try_divide(F.col("late_handover_lines").cast("double"), F.col("handed_lines"))
        .alias("late_handover_share"),
        F.try_divide(F.col("on_time_orders").cast("double"), F.col("delivered_orders"))
        .alias("on_time_share"),
        "avg_review_score",
    )


def category_monthly_item_revenue(fact: DataFrame, dim_products: DataFrame,
                                  dim_orders: DataFrame) -> DataFrame:
    """Lines, distinct orders and item value per English category and
    purchase month (lines of unknown products or orders drop out)."""
    lines = fact.select("order_id", "product_id", "price") \
        .join(dim_products.select("product_id", "product_category_name"), "product_id") \
        .join(dim_orders.select("order_id", month_start("order_purchase_timestamp").alias("month")),
              "order_id")
    return lines.groupBy("product_category_name", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(REVENUE_TYPE).alias("item_revenue"),
    )


def delivery_days_by_route(fact: DataFrame, dim_orders: DataFrame, dim_sellers: DataFrame,
                           dim_customers: DataFrame) -> DataFrame:
    """Per seller-state -> customer-state route: delivered orders, mean days
    from purchase to delivery and the share delivered by the promised date.

    An order counts once per route it uses (lines are reduced to distinct
    (seller, customer, order) triples first); only orders with purchase and
    delivery times count.
    """
    triples = fact.filter(F.col("seller_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("order_id", "seller_id", "customer_id").distinct()
    routes = join_splitting_hot_keys(triples, dim_sellers.select("seller_id", "seller_state"),
                                     "seller_id", sample_source=fact) \
        .join(dim_customers.select("customer_id", "customer_state"), "customer_id") \
        .select("order_id", "seller_state", "customer_state").distinct()
    delivered = dim_orders.filter(F.col("order_purchase_timestamp").isNotNull()
                                  & F.col("order_delivered_customer_date").isNotNull())
    joined = routes.join(delivered, "order_id")
    on_time = (F.col("order_delivered_customer_date").cast("date")
               <= F.col("order_estimated_delivery_date").cast("date"))
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(_days("order_delivered_customer_date", "order_purchase_timestamp"))
        .alias("avg_delivery_days"),
        F.try_divide(F.count(F.when(on_time, 1)).cast("double"),
                     F.count("order_estimated_delivery_date")).alias("on_time_share"),
    )


def category_review_scores(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per English category: orders with a score that bought in it, and
    their mean rounded score (each order once per category)."""
    pairs = fact.filter(F.col("review_score").isNotNull()) \
        .select("order_id", "product_id", "review_score") \
        .join(dim_products.select("product_id", "product_category_name"), "product_id") \
        .select("product_category_name", "order_id", "review_score").distinct()
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )


def installment_mix(payments: DataFrame) -> DataFrame:
    """Orders and mean total paid per (most installments, first payment type)
    of the payment rollup."""
    return payments.groupBy("payment_installments", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("payment_value").cast("double"), F.count("payment_value"))
        .alias("average_payment"),
    )


def cohort_retention_by_state(person_order_rows: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Cohort retention split by each person's home state: the customer
    state of their earliest order (ties by order id)."""
    dated = person_order_rows.filter(F.col("order_purchase_timestamp").isNotNull()) \
        .join(dim_customers.select("customer_id", "customer_state"), "customer_id")
    home = dated.groupBy("customer_unique_id").agg(
        F.min_by("customer_state", F.struct("order_purchase_timestamp", "order_id"))
        .alias("home_state"))
    months = dated.select("customer_unique_id",
                          month_start("order_purchase_timestamp").alias("month")).distinct()
    cohorts = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    joined = months.join(cohorts, "customer_unique_id").join(home, "customer_unique_id")
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("bigint")
    return joined.groupBy(F.col("home_state").alias("customer_state"), "cohort_month",
                          since.alias("months_since")).agg(F.count(F.lit(1)).alias("persons"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.


def _with(select: str) -> str:
    return f"WITH {STAR_CTE_SQL} {select}"


_MONTH = "CAST(date_trunc('month', {}) AS TIMESTAMP)"
_ORDER_PAY = ("order_pay AS (SELECT order_id, max(payment_value) AS payment_value "
              "FROM fact_order_items GROUP BY order_id)")
_PERSON_ORDERS = (
    "person_orders AS (SELECT o.order_id, o.order_purchase_timestamp, oc.customer_id, "
    "c.customer_unique_id FROM dim_orders_context o JOIN order_customers oc USING (order_id) "
    "JOIN dim_customers c ON oc.customer_id = c.customer_id "
    "WHERE c.customer_unique_id IS NOT NULL)")

REVENUE_ONCE_PER_ORDER_SQL = _with(
    f", {_ORDER_PAY} SELECT CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue, "
    "CAST(count(*) AS BIGINT) AS orders FROM order_pay")
MONTHLY_REVENUE_BY_PURCHASE_SQL = _with(
    f", {_ORDER_PAY} SELECT {_MONTH.format('o.order_purchase_timestamp')} AS month, "
    "CAST(count(*) AS BIGINT) AS orders, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS revenue "
    "FROM order_pay p JOIN dim_orders_context o USING (order_id) GROUP BY 1 ORDER BY 1 NULLS LAST")
AVERAGE_ORDER_VALUE_BY_MONTH_SQL = _with(
    f", {_ORDER_PAY} SELECT {_MONTH.format('o.order_purchase_timestamp')} AS month, "
    "CAST(count(*) AS BIGINT) AS orders, avg(p.payment_value)::DOUBLE AS average_order_value "
    "FROM order_pay p JOIN dim_orders_context o USING (order_id) GROUP BY 1 ORDER BY 1 NULLS LAST")
RUNNING_MONTHLY_REVENUE_SQL = _with(
    f", {_ORDER_PAY}, m AS (SELECT {_MONTH.format('o.order_purchase_timestamp')} AS month, "
    "CAST(coalesce(sum(p.payment_value), 0) AS DECIMAL(28,2)) AS revenue "
    "FROM order_pay p JOIN dim_orders_context o USING (order_id) "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1) "
    "SELECT month, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS DECIMAL(28,2)) "
    "AS cumulative_revenue FROM m ORDER BY month")
ORDER_STATUS_COUNTS_SQL = _with(
    "SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM dim_orders_context GROUP BY 1")
PAYMENT_MIX_BY_MONTH_SQL = _with(
    f"SELECT {_MONTH.format('o.order_purchase_timestamp')} AS month, p.payment_type, "
    "CAST(count(*) AS BIGINT) AS orders FROM dim_orders_context o "
    "JOIN payments_rollup p USING (order_id) GROUP BY 1, 2")
DELIVERY_PERFORMANCE_BY_STATE_SQL = _with(
    "SELECT c.customer_state, CAST(count(*) AS BIGINT) AS delivered_orders, "
    "CAST(count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) <= "
    "CAST(o.order_estimated_delivery_date AS DATE)) AS BIGINT) AS on_time_orders, "
    "avg(epoch(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400.0)::DOUBLE "
    "AS avg_delivery_days FROM dim_orders_context o JOIN order_customers oc USING (order_id) "
    "JOIN dim_customers c ON oc.customer_id = c.customer_id "
    "WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL "
    "AND o.order_delivered_customer_date IS NOT NULL "
    "AND o.order_estimated_delivery_date IS NOT NULL GROUP BY 1")
SELLER_LATE_SHIPMENTS_SQL = _with(
    "SELECT f.seller_id, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > f.shipping_limit_date) "
    "AS BIGINT) AS late_lines, (count(*) FILTER (WHERE o.order_delivered_carrier_date > "
    "f.shipping_limit_date))::DOUBLE / count(*) AS late_share "
    "FROM fact_order_items f JOIN dim_orders_context o USING (order_id) "
    "WHERE f.seller_id IS NOT NULL AND f.shipping_limit_date IS NOT NULL "
    "AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1")
REVIEW_SCORE_BY_DELIVERY_SQL = _with(
    "SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered' "
    "WHEN o.order_estimated_delivery_date IS NULL THEN 'unknown' "
    "WHEN CAST(o.order_delivered_customer_date AS DATE) <= "
    "CAST(o.order_estimated_delivery_date AS DATE) THEN 'on_time' ELSE 'late' END AS delivery, "
    "CAST(count(*) AS BIGINT) AS orders, avg(r.review_score)::DOUBLE AS avg_review_score "
    "FROM dim_orders_context o JOIN reviews_rollup r USING (order_id) "
    "WHERE r.review_score IS NOT NULL GROUP BY 1")
REPEAT_CUSTOMERS_SQL = _with(
    f", {_PERSON_ORDERS} SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) "
    "AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_ids, "
    "min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) "
    "AS last_purchase FROM person_orders GROUP BY 1 HAVING count(DISTINCT order_id) >= 2")
CUSTOMER_LIFETIME_VALUE_SQL = _with(
    f", {_PERSON_ORDERS} SELECT po.customer_unique_id, CAST(count(DISTINCT po.order_id) AS BIGINT) "
    "AS orders, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS paid, "
    "min(po.order_purchase_timestamp) AS first_purchase, "
    "max(po.order_purchase_timestamp) AS last_purchase "
    "FROM person_orders po LEFT JOIN payments_rollup p USING (order_id) GROUP BY 1")
COHORT_RETENTION_SQL = _with(
    f", {_PERSON_ORDERS}, pm AS (SELECT DISTINCT customer_unique_id, "
    f"{_MONTH.format('order_purchase_timestamp')} AS month FROM person_orders "
    "WHERE order_purchase_timestamp IS NOT NULL), "
    "c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1) "
    "SELECT c.cohort_month, CAST((year(pm.month) - year(c.cohort_month)) * 12 + month(pm.month) "
    "- month(c.cohort_month) AS BIGINT) AS months_since, CAST(count(*) AS BIGINT) AS persons "
    "FROM pm JOIN c USING (customer_unique_id) GROUP BY 1, 2")
BASKET_SIZE_DISTRIBUTION_SQL = _with(
    "SELECT lines, CAST(count(*) AS BIGINT) AS orders FROM (SELECT order_id, "
    "CAST(count(*) AS BIGINT) AS lines FROM fact_order_items GROUP BY 1) GROUP BY 1")
SELLER_ITEM_REVENUE_SQL = _with(
    "SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) "
    "AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS item_revenue, "
    "CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_total FROM fact_order_items GROUP BY 1")
FREIGHT_SHARE_BY_CATEGORY_SQL = _with(
    "SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(f.price) AS DECIMAL(28,2)) AS price_total, "
    "CAST(sum(f.freight_value) AS DECIMAL(28,2)) AS freight_total, "
    "CASE WHEN sum(f.price) <> 0 THEN sum(f.freight_value)::DOUBLE / sum(f.price)::DOUBLE END "
    "AS freight_share FROM fact_order_items f JOIN dim_products p USING (product_id) GROUP BY 1")
TOP_PRODUCTS_PER_CATEGORY_SQL = _with(
    ", r AS (SELECT p.product_category_name, f.product_id, "
    "CAST(sum(f.price) AS DECIMAL(28,2)) AS item_revenue FROM fact_order_items f "
    "JOIN dim_products p USING (product_id) GROUP BY 1, 2) "
    "SELECT product_category_name, CAST(product_rank AS BIGINT) AS product_rank, product_id, "
    "item_revenue FROM (SELECT *, row_number() OVER (PARTITION BY product_category_name "
    "ORDER BY item_revenue DESC NULLS LAST, product_id) AS product_rank FROM r) "
    "WHERE product_rank <= 3")
STATE_TO_STATE_FREIGHT_SQL = _with(
    "SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS lines, "
    "avg(f.freight_value)::DOUBLE AS avg_freight FROM fact_order_items f "
    "JOIN dim_sellers s USING (seller_id) JOIN dim_customers c ON f.customer_id = c.customer_id "
    "GROUP BY 1, 2")
SELLER_SCORECARD_SQL = _with(
    ", pl AS (SELECT f.*, o.order_delivered_carrier_date AS carrier, "
    "o.order_delivered_customer_date AS delivered, o.order_estimated_delivery_date AS estimated "
    "FROM fact_order_items f LEFT JOIN dim_orders_context o USING (order_id) "
    "WHERE f.seller_id IS NOT NULL), "
    "ls AS (SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(price) AS DECIMAL(28,2)) AS item_revenue, "
    "count(*) FILTER (WHERE carrier > shipping_limit_date) AS late_lines, "
    "count(*) FILTER (WHERE carrier IS NOT NULL AND shipping_limit_date IS NOT NULL) AS handed "
    "FROM pl GROUP BY 1), "
    "so AS (SELECT seller_id, order_id, max(review_score) AS review_score, max(delivered) AS d, "
    "max(estimated) AS e FROM pl GROUP BY 1, 2), "
    "os AS (SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, "
    "count(*) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL) AS delivered_orders, "
    "count(*) FILTER (WHERE CAST(d AS DATE) <= CAST(e AS DATE)) AS on_time_orders, "
    "avg(review_score)::DOUBLE AS avg_review_score FROM so GROUP BY 1) "
    "SELECT seller_id, lines, orders, item_revenue, "
    "late_lines::DOUBLE / nullif(handed, 0) AS late_handover_share, "
    "on_time_orders::DOUBLE / nullif(delivered_orders, 0) AS on_time_share, avg_review_score "
    "FROM ls JOIN os USING (seller_id)")
CATEGORY_MONTHLY_ITEM_REVENUE_SQL = _with(
    f"SELECT p.product_category_name, {_MONTH.format('o.order_purchase_timestamp')} AS month, "
    "CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, "
    "CAST(sum(f.price) AS DECIMAL(28,2)) AS item_revenue FROM fact_order_items f "
    "JOIN dim_products p USING (product_id) JOIN dim_orders_context o USING (order_id) "
    "GROUP BY 1, 2")
DELIVERY_DAYS_BY_ROUTE_SQL = _with(
    ", r AS (SELECT DISTINCT f.order_id, s.seller_state, c.customer_state FROM fact_order_items f "
    "JOIN dim_sellers s ON f.seller_id = s.seller_id JOIN dim_customers c "
    "ON f.customer_id = c.customer_id) "
    "SELECT r.seller_state, r.customer_state, CAST(count(*) AS BIGINT) AS orders, "
    "avg(epoch(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400.0)::DOUBLE "
    "AS avg_delivery_days, (count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) "
    "<= CAST(o.order_estimated_delivery_date AS DATE)))::DOUBLE / "
    "nullif(count(o.order_estimated_delivery_date), 0) AS on_time_share "
    "FROM r JOIN dim_orders_context o USING (order_id) "
    "WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL "
    "GROUP BY 1, 2")
CATEGORY_REVIEW_SCORES_SQL = _with(
    ", p AS (SELECT DISTINCT d.product_category_name, f.order_id, f.review_score "
    "FROM fact_order_items f JOIN dim_products d USING (product_id) "
    "WHERE f.review_score IS NOT NULL) SELECT product_category_name, "
    "CAST(count(*) AS BIGINT) AS orders, avg(review_score)::DOUBLE AS avg_review_score "
    "FROM p GROUP BY 1")
INSTALLMENT_MIX_SQL = _with(
    "SELECT payment_installments, payment_type, CAST(count(*) AS BIGINT) AS orders, "
    "avg(payment_value)::DOUBLE AS average_payment FROM payments_rollup GROUP BY 1, 2")
COHORT_RETENTION_BY_STATE_SQL = _with(
    f", {_PERSON_ORDERS}, d AS (SELECT po.*, c.customer_state FROM person_orders po "
    "JOIN dim_customers c ON po.customer_id = c.customer_id "
    "WHERE po.order_purchase_timestamp IS NOT NULL), "
    "h AS (SELECT customer_unique_id, arg_min_null(customer_state, "
    "(order_purchase_timestamp, order_id)) AS home_state FROM d GROUP BY 1), "
    f"pm AS (SELECT DISTINCT customer_unique_id, {_MONTH.format('order_purchase_timestamp')} "
    "AS month FROM d), c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm "
    "GROUP BY 1) SELECT h.home_state AS customer_state, c.cohort_month, "
    "CAST((year(pm.month) - year(c.cohort_month)) * 12 + month(pm.month) - month(c.cohort_month) "
    "AS BIGINT) AS months_since, CAST(count(*) AS BIGINT) AS persons FROM pm "
    "JOIN c USING (customer_unique_id) JOIN h USING (customer_unique_id) GROUP BY 1, 2, 3")
