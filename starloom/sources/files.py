"""Parquet folders: those that may not exist yet, and intermediate tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import fresh_folder


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` under the session's shared folder and return the stored table.

    For results that several steps read, or that a join should get straight
    from files. Readers of the result read only the columns they need.
    zstd halves the hexadecimal ids that fill most tables; Spark's default,
    snappy, leaves them as they are.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_if_present(spark: SparkSession, path: str, schema: StructType | str | None,
                            base_path: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path`` (a folder or glob) with ``schema`` (None: as
    stored), or None when nothing exists there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
