"""Result ordering with explicit NULL placement, and top-k.

Reports follow the usual SQL-database convention: ascending sorts put NULL
last and descending sorts put NULL first. Spark's defaults are the opposite,
so every sort here spells the placement out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_ascending(df: DataFrame, key: str) -> DataFrame:
    """Order by ``key`` ascending, NULL last."""
    return df.orderBy(F.col(key).asc_nulls_last())


def sort_descending(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Order by ``measure`` descending with NULL first, ties by ``key``
    ascending with NULL last."""
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_last())


def top_k(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """First ``k`` rows under :func:`sort_descending` (planned as a
    take-ordered, so no full sort of the groups is needed)."""
    return sort_descending(df, measure, key).limit(k)
