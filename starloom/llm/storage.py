"""Tables written once to the shared folder and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df under the session's shared folder and return the written table.

    The result no longer depends on the work behind df: a lost executor costs
    at most a new read of the files, and nothing is computed twice.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
