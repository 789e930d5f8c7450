"""Groups of rows inside sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def runs(frames: Iterable[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with the same key; a run may go over several frames."""
    held: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return held[0] if len(held) == 1 else {c: np.concatenate([h[c] for h in held]) for c in held[0]}

    for frame in frames:
        if not len(frame):
            continue
        columns = {c: frame[c].to_numpy() for c in frame}
        values = columns[key]
        bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if held and held[0][key][0] != values[first]:
                yield joined()
                held.clear()
            held.append({c: v[first:last] for c, v in columns.items()})
    if held:
        yield joined()


def map_runs(rows: DataFrame, key: str, function: Callable[[dict[str, np.ndarray]], pd.DataFrame | None],
             schema: str, tasks: int | None = None) -> DataFrame:
    """Apply a function to the rows of each key, which must be few enough for one task.

    Cheaper than one call from Spark per group where groups are small and many.
    Give the number of tasks where rows are large; Spark chooses it otherwise.
    """

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for run in runs(frames, key):
            result = function(run)
            if result is not None and len(result):
                found.append(result)
                size += len(result)
            if size > 10_000:
                yield pd.concat(found)
                found, size = [], 0
        if found:
            yield pd.concat(found)

    dealt = rows.repartition(key) if tasks is None else rows.repartition(tasks, key)
    return dealt.sortWithinPartitions(key).mapInPandas(apply, schema)
