"""Reports that finance and logistics work through: payments that do not match
their order, orders on their way, and where orders lose time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import month_start, parse_money, seconds_between
from starloom.operators.dedup import distinct_records, drop_missing_keys
from starloom.plans.analytics import REVENUE_TYPE
from starloom.plans.star import FACT_CTE_SQL, DIM_ORDERS_CONTEXT_SQL, key_ok_sql, money_sql


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to their items and freight.

    ``lines`` are typed order lines, ``payments`` the raw payments, in which a
    re-sent copy counts once. A total with an unknown amount is unknown (NULL),
    and so is the difference. Lines and payments meet in one aggregation, so an
    order with very many of them is summed before the shuffle.
    """
    paid = distinct_records(
        drop_missing_keys(payments.select("order_id", "payment_value", "row_no"), ["order_id"]))
    amounts = lines.select(
        "order_id", F.lit(True).alias("is_line"), (F.col("price") + F.col("freight_value")).alias("amount")
    ).unionByName(paid.select("order_id", F.lit(False).alias("is_line"), parse_money("payment_value").alias("amount")))

    def total(rows: Column) -> Column:
        known = F.count(F.when(rows, F.col("amount"))) == F.count(F.when(rows, 1))
        return F.when(known, F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0))).cast(REVENUE_TYPE)

    is_line = F.col("is_line")
    orders = amounts.groupBy("order_id").agg(
        F.count(F.when(is_line, 1)).alias("lines"), F.count(F.when(~is_line, 1)).alias("payments"),
        total(is_line).alias("items_total"), total(~is_line).alias("paid_total"))
    difference = (F.col("paid_total") - F.col("items_total")).cast(REVENUE_TYPE)
    return orders.withColumn("difference", difference).filter(
        F.col("difference").isNull() | (F.col("difference") != 0))


def orders_in_transit_by_day(dim_orders: DataFrame) -> DataFrame:
    """Per calendar day: orders with the carrier at its end, and those overdue.

    Each order adds to a count on the day it enters it and takes away on the day
    it leaves, so work grows with the orders and not with their days on the road.
    The running totals are taken over one row per day. Delivered orders without
    a delivery date are left out, as their end is unknown.
    """
    orders = dim_orders.select(
        F.col("order_delivered_carrier_date").cast("date").alias("sent"),
        F.col("order_delivered_customer_date").cast("date").alias("arrived"),
        F.date_add(F.col("order_estimated_delivery_date").cast("date"), 1).alias("late_from"),
        F.lower("order_status").eqNullSafe("delivered").alias("delivered"),
    ).filter(F.col("sent").isNotNull() & ~(F.col("delivered") & F.col("arrived").isNull()))

    def stays(since: Column) -> Column:
        return F.when(since.isNotNull() & (F.col("arrived").isNull() | (F.col("arrived") > since)), 1).otherwise(0)

    late = F.when(F.col("late_from").isNotNull(), F.greatest("sent", "late_from"))
    on_way, overdue, none = stays(F.col("sent")), stays(late), F.lit(0)

    def change(day: Column, on_way: Column, overdue: Column, in_range: bool) -> Column:
        return F.struct(day.alias("day"), on_way.alias("on_way"), overdue.alias("overdue"),
                        F.lit(in_range).alias("in_range"), F.col("sent").alias("sent"))

    # in_range: days that the report reaches to; an estimate alone does not extend it.
    changes = orders.select(F.explode(F.array(
        change(F.col("sent"), on_way, none, True), change(F.col("arrived"), -on_way, -overdue, True),
        change(late, none, overdue, False))).alias("change")).select("change.*").filter(F.col("day").isNotNull())
    daily = changes.groupBy("day").agg(F.sum("on_way").alias("on_way"), F.sum("overdue").alias("overdue"),
                                       F.max("in_range").alias("in_range"), F.min("sent").alias("first_sent"))
    by_day, every_day = Window.orderBy("day"), Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    running = daily.select(
        "day", F.sum("on_way").over(by_day).alias("in_transit"), F.sum("overdue").over(by_day).alias("overdue"),
        F.max(F.when(F.col("in_range"), F.col("day"))).over(every_day).alias("last"),
        F.min("first_sent").over(every_day).alias("first"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
    # Deliveries dated before their own hand-over may come first, but no report starts with them.
    return running.filter((F.col("day") >= F.col("first")) & (F.col("day") <= F.col("last"))).select(
        F.explode(F.sequence("day", F.least("until", "last"))).alias("day"), "in_transit", "overdue")


# Stages of an order with the dates that begin and end each.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def order_stage_durations(dim_orders: DataFrame) -> DataFrame:
    """Per purchase month and stage: orders that passed it, and their median and 90th-percentile hours.

    Both are hours that occur among the orders. Orders are counted by length
    first, so what is sorted is bounded by the lengths that occur, however many
    orders a month has. Dates out of order give negative hours, which count too.
    """
    passed = dim_orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        month_start("order_purchase_timestamp").alias("month"),
        F.explode(F.array(*(F.struct(F.lit(stage).alias("stage"), seconds_between(end, start).alias("seconds"))
                            for stage, (start, end) in STAGES.items()))).alias("passed"),
    ).select("month", "passed.*").filter(F.col("seconds").isNotNull())
    lengths = passed.groupBy("month", "stage", "seconds").agg(F.count("*").alias("n"))
    group = Window.partitionBy("month", "stage")
    up_to = F.sum("n").over(group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = lengths.withColumns({"up_to": up_to, "orders": F.sum("n").over(group)})

    def hours(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("orders") * percent, F.col("seconds"))) / F.lit(3600.0)

    return ranked.groupBy("month", "stage").agg(
        F.max("orders").alias("orders"), hours(50).alias("median_hours"), hours(90).alias("p90_hours"))


# Reference SQL (DuckDB) over the raw tables.
PAYMENT_RECONCILIATION_SQL = f"""
WITH {FACT_CTE_SQL}, l AS (
  SELECT order_id, count(*) AS n, sum(price + freight_value) AS total,
         count(price + freight_value) = count(*) AS known
  FROM fact_order_items GROUP BY order_id
), p AS (
  SELECT order_id, count(*) AS n, sum(amount) AS total, count(amount) = count(*) AS known
  FROM (SELECT DISTINCT row_no, order_id, {money_sql('payment_value')} AS amount
        FROM order_payments WHERE {key_ok_sql('order_id')}) GROUP BY order_id
), o AS (
  SELECT order_id, coalesce(l.n, 0) AS lines, coalesce(p.n, 0) AS payments,
         CASE WHEN l.n IS NULL THEN 0 WHEN l.known THEN l.total END AS items_total,
         CASE WHEN p.n IS NULL THEN 0 WHEN p.known THEN p.total END AS paid_total
  FROM l FULL JOIN p USING (order_id)
)
SELECT *, paid_total - items_total AS difference FROM o
WHERE paid_total - items_total IS DISTINCT FROM 0
"""

ORDERS_IN_TRANSIT_BY_DAY_SQL = f"""
WITH dim AS ({DIM_ORDERS_CONTEXT_SQL}), o AS (
  SELECT CAST(order_delivered_carrier_date AS DATE) AS sent,
         CAST(order_delivered_customer_date AS DATE) AS arrived,
         CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM dim WHERE order_delivered_carrier_date IS NOT NULL
    AND (order_delivered_customer_date IS NOT NULL OR coalesce(lower(order_status), '') <> 'delivered')
), days AS (
  SELECT CAST(unnest(generate_series(min(sent), greatest(max(sent), max(arrived)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM o
)
SELECT day, count(sent) AS in_transit, count(CASE WHEN promised < day THEN 1 END) AS overdue
FROM days LEFT JOIN o ON sent <= day AND (arrived IS NULL OR arrived > day) GROUP BY day
"""

ORDER_STAGE_DURATIONS_SQL = f"WITH dim AS ({DIM_ORDERS_CONTEXT_SQL}), s AS (" + " UNION ALL ".join(
    f"SELECT order_purchase_timestamp AS bought, '{stage}' AS stage, epoch({end} - {start}) / 3600.0 AS hours FROM dim"
    for stage, (start, end) in STAGES.items()) + """
), r AS (
  SELECT CAST(date_trunc('month', bought) AS TIMESTAMP) AS month, stage, hours,
         row_number() OVER (PARTITION BY date_trunc('month', bought), stage ORDER BY hours) AS place,
         count(*) OVER (PARTITION BY date_trunc('month', bought), stage) AS n
  FROM s WHERE bought IS NOT NULL AND hours IS NOT NULL
)
SELECT month, stage, max(n) AS orders, CAST(min(hours) FILTER (place * 100 >= n * 50) AS DOUBLE) AS median_hours,
       CAST(min(hours) FILTER (place * 100 >= n * 90) AS DOUBLE) AS p90_hours
FROM r GROUP BY month, stage
"""
