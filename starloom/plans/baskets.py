"""Market-basket structure: products linked by being bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.graph import connected_components
from starloom.operators.skew import join_splitting_hot_keys
from starloom.plans.star import FACT_CTE_SQL, STAR_CTE_SQL


def copurchase_edges(fact: DataFrame) -> DataFrame:
    """Edges that connect the products of each order.

    Instead of every pair of products in an order, each product is linked to
    the order's smallest product id: the same connectivity with one edge per
    line, so a very large order adds edges linearly, not quadratically.
    """
    bought = fact.select("order_id", "product_id").filter(F.col("product_id").isNotNull()).distinct()
    hubs = bought.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    return bought.join(hubs, "order_id").filter(F.col("product_id") != F.col("hub")) \
        .select(F.col("product_id").alias("a"), F.col("hub").alias("b"))


def product_copurchase_components(fact: DataFrame) -> DataFrame:
    """Each product of the fact with the smallest product id of its
    co-purchase component (itself when it never shares an order)."""
    nodes = fact.select(F.col("product_id").alias("node")).filter(F.col("node").isNotNull()).distinct()
    labels = connected_components(nodes, copurchase_edges(fact))
    return labels.select(F.col("node").alias("product_id"), F.col("component").alias("component_id"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that some order contains, with how many orders do.

    ``lift`` compares that number with the one expected if products were bought
    independently: above 1 means more often than by chance.

    Each product's own order count travels with it into the pairing, so nothing
    is joined at the size of the pairs. The basket table is stored first: both
    inputs of the pairing then come straight from a shuffle, and adaptive
    execution can split the partition of a very large order.
    """
    bought = lines.select("order_id", "product_id").filter(F.col("product_id").isNotNull()) \
        .distinct().checkpoint(eager=True)
    orders = bought.agg(F.count_distinct("order_id")).scalar()
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    counted = join_splitting_hot_keys(bought, sizes, "product_id").checkpoint(eager=True)
    a = counted.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = counted.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b",
                        (F.col("orders").cast("double") * orders / by_chance).alias("lift"))


# Reference SQL (DuckDB) over the raw tables.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {FACT_CTE_SQL}, bought AS (
  SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL
), sizes AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought)
         / (any_value(a.n) * any_value(b.n)) AS lift
FROM bought x JOIN bought y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN sizes a ON a.product_id = x.product_id JOIN sizes b ON b.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""

# Reference SQL (DuckDB): components by repeated minimum-label propagation
# over all co-purchase pairs, iterated to a fixed point with a recursive query.
PRODUCT_COPURCHASE_COMPONENTS_SQL = (
    f"WITH RECURSIVE {STAR_CTE_SQL}, "
    "bought AS (SELECT DISTINCT order_id, product_id FROM fact_order_items "
    "WHERE product_id IS NOT NULL), "
    "pairs AS (SELECT DISTINCT x.product_id AS a, y.product_id AS b FROM bought x "
    "JOIN bought y USING (order_id)), "
    "reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r "
    "JOIN pairs p ON r.b = p.a) "
    "SELECT a AS product_id, min(b) AS component_id FROM reach GROUP BY a"
)
