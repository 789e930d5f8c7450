"""Key hygiene: dropping keyless rows and keeping the first record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import is_missing


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key part is NULL or a missing-value marker."""
    cond = None
    for k in keys:
        c = ~is_missing(k)
        cond = c if cond is None else cond & c
    return df.filter(cond)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_no") -> DataFrame:
    """One row per key: the row with the lowest ``order`` value.

    Rows that share a key and an ``order`` value must be identical copies
    (re-sent records), so the choice is deterministic and all columns come
    from the same record. Each column is a ``min_by`` of its own: columns that
    nobody asks for are then not read. Spark aggregates partially before the
    shuffle, so a key whose copies make up a large share of the input is
    collapsed on the map side instead of landing whole on one reducer.
    """
    rest = [c for c in df.columns if c not in keys]
    firsts = [(F.min(c) if c == order else F.min_by(c, order)).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*firsts) if rest else df.select(*keys).distinct()


def distinct_records(df: DataFrame) -> DataFrame:
    """Collapse re-sent copies (rows equal in ``row_no``) into one record.

    Copies are identical rows, so a plain ``distinct`` removes them with a
    hash aggregate that also combines on the map side.
    """
    return df.distinct()
