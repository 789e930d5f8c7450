"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits skewed partitions only when both join inputs come
straight from a shuffle; joins against aggregated tables (rollups,
de-duplicated dimensions) do not qualify. This helper splits hot keys off
explicitly:

1. a small sample finds the keys holding at least ``hot_share`` of the left
   side's rows; at most ``1 / hot_share`` keys can qualify, so the hot set
   has a proven size bound and is broadcast;
2. left rows of cold keys join the right side as usual (a shuffled join);
3. left rows of hot keys join a broadcast of the right side's rows for the
   hot keys only, which is bounded because the right side holds one row per
   key, so the hot rows are never shuffled for the join;
4. the two parts are unioned.

NULL counts as a key when hot keys are found, so many rows without a key stay
where they are instead of meeting in one task; as in any join they match nothing.

The sample only decides which keys are split off. It is drawn once and its
keys are stored before the join, so all branches agree on them even if an
input is computed again in another row order: every row takes part in exactly
one branch, and results are those of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_root

HOT_SHARE = 0.001
SAMPLE_FRACTION = 0.01


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float = HOT_SHARE,
             sample_fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Keys holding at least ``hot_share`` of a sample of ``df`` (bounded:
    at most ``1 / hot_share`` rows)."""
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= F.lit(hot_share) * total).select(*keys)


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                            how: str = "inner", hot_share: float = HOT_SHARE,
                            sample_fraction: float = SAMPLE_FRACTION,
                            sample_source: DataFrame | None = None) -> DataFrame:
    """``left.join(right, on, how)`` for ``how`` in inner, left, left_semi and
    left_anti, where ``right`` holds at most one row per key.

    Hot keys are found in a sample of ``sample_source`` (default ``left``).
    Pass a cheaper frame with the same key columns, such as the raw table the
    left side comes from, when ``left`` is expensive to compute twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    source = left if sample_source is None else sample_source
    shared_root(left.sparkSession)
    hot = F.broadcast(hot_keys(source, keys, hot_share, sample_fraction)
                      .toDF(*(f"_hot_{k}" for k in keys)).checkpoint(eager=True))
    is_hot = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys))
    cold_part = left.join(hot, is_hot, "left_anti").join(right, keys, how)
    hot_right = F.broadcast(right.join(hot, is_hot, "left_semi"))
    hot_part = left.join(hot, is_hot, "left_semi").join(hot_right, keys, how)
    return cold_part.unionByName(hot_part)
