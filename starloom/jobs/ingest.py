"""Jobs that read raw exports delivered as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starloom.schemas import RAW_SCHEMAS
from starloom.sources.extracts import read_headed_csv

# Every review column as text, row_no included.
REVIEW_TEXT_SCHEMA = StructType([StructField(f.name, StringType())
                                 for f in RAW_SCHEMAS["reviews"].fields])


def reviews_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from a headed CSV export, columns bound by header name in any
    order, messages spanning lines read whole, all values as text."""
    return read_headed_csv(spark, path, REVIEW_TEXT_SCHEMA, multiline=True)
