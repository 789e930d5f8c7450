"""Connected components on a small hand-made graph."""

from __future__ import annotations

from starloom.operators.graph import connected_components
from starloom.plans.baskets import copurchase_edges


def test_chains_stars_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefghxz"], "node string")
    # made-up edges: a long chain, a star, and two isolated nodes (x, z)
    edges = spark.createDataFrame(
        [("h", "g"), ("g", "f"), ("f", "e"), ("e", "d"), ("b", "a"), ("c", "a")], "a string, b string")
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert out == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "g": "d", "h": "d",
                   "x": "x", "z": "z"}


def test_orders_link_products_without_all_pairs(spark):
    fact = spark.createDataFrame(
        [("o1", "p3"), ("o1", "p2"), ("o1", "p1"), ("o2", "p4"), ("o2", "p3"), ("o3", "p9"),
         ("o4", None)], "order_id string, product_id string")
    edges = copurchase_edges(fact).collect()
    assert len(edges) == 3  # one per non-hub line, not one per pair
    nodes = fact.selectExpr("product_id AS node").filter("node IS NOT NULL").distinct()
    out = {r.node: r.component for r in connected_components(nodes, copurchase_edges(fact)).collect()}
    assert out == {"p1": "p1", "p2": "p1", "p3": "p1", "p4": "p1", "p9": "p9"}
