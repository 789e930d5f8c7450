"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import star
from starloom.sources.extracts import RawExtracts


def extracts(spark: SparkSession, source_dir: str) -> RawExtracts:
    return RawExtracts.read(spark, source_dir)


def fact(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The order-item fact, or just some columns of it."""
    return star.fact_from(extracts(spark, source_dir), columns)
