"""One wide table of fact lines for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import join_splitting_hot_keys
from starloom.plans.star import STAR_CTE_SQL

COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "customer_id", "price",
           "freight_value", "payment_type", "payment_value", "order_payment_value", "review_score",
           "order_status", "order_purchase_timestamp", "product_category_name", "seller_state",
           "customer_unique_id", "customer_state")


def sales_lines(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact line with details of its order, product, seller and customer.

    An order's payment repeats on all its lines. ``order_payment_value`` holds
    it on the first line only, so that its sum counts each order once.
    ``fact`` should be stored already, since it is read more than once. Each
    join is stored too: the hot-key split reads its input twice.
    """
    orders = (fact.groupBy("order_id").agg(F.min("order_item_id").alias("first_item"))
              .join(dims["dim_orders_context"].select("order_id", "order_status", "order_purchase_timestamp"),
                    "order_id", "left"))
    details = {
        "order_id": orders,
        "product_id": dims["dim_products"].select("product_id", "product_category_name"),
        "seller_id": dims["dim_sellers"].select("seller_id", "seller_state"),
        "customer_id": dims["dim_customers"].select("customer_id", "customer_unique_id", "customer_state"),
    }
    lines = fact
    for key, right in details.items():
        lines = join_splitting_hot_keys(lines, right, key, "left").checkpoint(eager=True)
    return lines.withColumn("order_payment_value", F.when(
        F.col("order_item_id") == F.col("first_item"), F.col("payment_value"))).select(*COLUMNS)


SALES_REPORTING_DATASET_SQL = f"""
WITH {STAR_CTE_SQL}
SELECT f.order_id, f.order_item_id, f.product_id, f.seller_id, f.customer_id, f.price, f.freight_value,
       f.payment_type, f.payment_value,
       CASE WHEN f.order_item_id = min(f.order_item_id) OVER (PARTITION BY f.order_id)
            THEN f.payment_value END AS order_payment_value,
       f.review_score, o.order_status, o.order_purchase_timestamp, p.product_category_name,
       s.seller_state, c.customer_unique_id, c.customer_state
FROM fact_order_items f
LEFT JOIN dim_orders_context o ON f.order_id = o.order_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_sellers s ON f.seller_id = s.seller_id
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
"""
