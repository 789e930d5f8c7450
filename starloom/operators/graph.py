"""Connected components of large graphs with DataFrame operations.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is two
grouped minima and two equi-joins, and the number of rounds grows with the
logarithm of the component size rather than with its diameter. The edge set
is written to the shared checkpoint folder after every round so that lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_root


def _canonical(edges: DataFrame) -> DataFrame:
    # Undirected edge as (larger, smaller) with no self loops, each once.
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Attach every strictly larger neighbour of u to the smallest node of u's
    # closed neighbourhood.
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(sym.filter(F.col("v") > F.col("u")).join(low, "u")
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Attach u and all its smaller neighbours to the smallest of them.
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(low, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    hub = low.select(F.col("a"), F.col("m").alias("b"))
    return _canonical(moved.unionByName(hub))


def _same_edges(x: DataFrame, y: DataFrame) -> bool:
    # One job: an edge present on only one side means the round changed something.
    both = x.withColumn("_x", F.lit(True)).join(y.withColumn("_y", F.lit(True)), ["a", "b"],
                                                "full_outer")
    return both.filter(F.col("_x").isNull() | F.col("_y").isNull()).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b`` of
    the same type. Returns ``node`` and ``component``. Isolated nodes are
    their own component. Raises if the rounds do not converge.
    """
    shared_root(nodes.sparkSession)  # rounds are checkpointed to the shared folder
    current = _canonical(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        if _same_edges(nxt, current):
            break
        current = nxt
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence each component is a star around its smallest node.
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
