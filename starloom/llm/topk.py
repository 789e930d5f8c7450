"""Exact search for the vectors with the highest inner product.

Queries are dealt into tiles and candidates into shards. Each pair of tile and
shard is one matrix product, of which only the best few per query leave the
task; lists of the same query are then merged in a tree. A task holds one tile
and one shard, whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 2048
SHARD_ROWS = 8192
SCALE = 256
_FAN_IN = 64
_ROWS_AT_ONCE = 64

NEAREST_VECTORS_SQL = """
WITH v AS (SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) for x in embedding] AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len([x for x in embedding if x IS NULL OR NOT isfinite(x)]) = 0)
SELECT query_id, rank, vec_id, score FROM (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.e, c.e)::BIGINT AS score,
         row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.e, c.e) DESC, c.vec_id)::INT AS rank
  FROM v q JOIN v c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id)
WHERE rank <= 5
"""


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.floor(np.stack(vectors.to_numpy()))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return np.floor(out)


def _best(k: int):
    """For one tile and one shard: the k best candidates of each query, ties to the smaller id."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "shard": []}).astype("int64")
        candidates = candidates.sort_values("candidate_id", kind="stable")
        width = max(map(len, [*queries["values"], *candidates["vector"]]))
        q, c = _matrix(queries["values"], width), _matrix(candidates["vector"], width)
        q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["candidate_id"].to_numpy()
        n = len(c_ids)
        # Doubles add whole numbers exactly below 2**53; larger ones are multiplied as Python integers.
        exact = width * float(abs(q).max(initial=0)) * float(abs(c).max(initial=0)) * n < 2**53
        if not exact:
            q, c = (np.vectorize(int, otypes=[object])(m) for m in (q, c))
        found = []
        for first in range(0, len(q), _ROWS_AT_ONCE):
            ids = q_ids[first : first + _ROWS_AT_ONCE]
            # One key orders by score and then by position, so that equal scores never leave the choice open.
            keys = (q[first : first + _ROWS_AT_ONCE] @ c.T) * n + np.arange(n - 1, -1, -1)
            own = ids[:, None] == c_ids[None, :]
            if exact:
                keys[own] = -np.inf
                top = np.argpartition(-keys, min(k, n) - 1, axis=1)[:, :k]
            else:
                top = np.array([sorted(range(n), key=lambda i: (o[i], -r[i]))[:k] for r, o in zip(keys, own, strict=True)])
            rows = np.repeat(np.arange(len(ids)), top.shape[1])
            top = top.ravel()
            rows, top = rows[~own[rows, top]], top[~own[rows, top]]
            scores = [int(x) // n for x in keys[rows, top]]
            found.append(pd.DataFrame({"query_id": ids[rows], "vec_id": c_ids[top],
                                       "score": np.clip(np.array(scores, dtype=object), -(2**63), 2**63 - 1)}))
        return pd.concat(found).astype("int64").assign(shard=int(candidates["shard"].iloc[0]))

    return search


def _merged(lists: DataFrame, k: int, *keys: Column | str) -> DataFrame:
    order = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k candidates with the highest integer inner product for each query.

    vectors needs vec_id and embedding; other columns are ignored. Components
    are scaled by 256 and rounded down. Candidates are all rows but those with
    the query's own vec_id. Rows whose id or vector is null, or whose vector
    holds a null or non-finite component, take no part; a row that repeats
    counts once. A shorter vector counts as if it ended in zeros, and a score
    beyond the range of a long is set to its limit. Returns query_id, rank,
    vec_id and score, ties to the smaller vec_id; fewer than k rows where there
    are fewer candidates.
    """
    value = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select("vec_id", value.alias("values"), is_query.alias("is_query"))
            .distinct())
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, shards = -(-n_queries // TILE_ROWS) or 1, -(-n_rows // SHARD_ROWS) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = rows.filter("is_query").select("vec_id", "values", dealt(tiles).alias("tile"), every(shards).alias("shard"))
    candidates = rows.select(F.col("vec_id").alias("candidate_id"), F.col("values").alias("vector"),
                             every(tiles).alias("tile"), dealt(shards).alias("shard"))
    lists = queries.groupBy("tile", "shard").cogroup(candidates.groupBy("tile", "shard")).applyInPandas(
        _best(k), "query_id long, vec_id long, score long, shard int")
    while shards > _FAN_IN:
        lists = _merged(lists.withColumn("shard", F.floor(F.col("shard") / _FAN_IN)), k, "shard")
        shards = -(-shards // _FAN_IN)
    return _merged(lists, k).select("query_id", "rank", "vec_id", "score")
