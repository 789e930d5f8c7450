"""Jobs that build one star-schema table from raw extracts and store it.

Each inserts the table's unseen keys into a warehouse (a new folder under
the shared checkpoint folder unless ``root`` is given) and returns the table
as stored; stored rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.common import extracts
from starloom.operators import rollups
from starloom.plans import star
from starloom.plans.load import store_table
from starloom.session import fresh_folder


def _store(spark: SparkSession, name: str, rows: DataFrame, root: str | None) -> DataFrame:
    return store_table(spark, name, rows, root or fresh_folder(spark, "warehouse"))


def dim_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _store(spark, "dim_customers",
                  star.dim_customers(extracts(spark, source_dir)["customers"]), root)


def dim_sellers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _store(spark, "dim_sellers", star.dim_sellers(extracts(spark, source_dir)["sellers"]),
                  root)


def dim_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    raw = extracts(spark, source_dir)
    return _store(spark, "dim_products", star.dim_products(raw["products"], raw["categories"]),
                  root)


def dim_orders_context(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _store(spark, "dim_orders_context",
                  star.dim_orders_context(extracts(spark, source_dir)["orders"]), root)


def fact_order_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _store(spark, "fact_order_items", star.fact_from(extracts(spark, source_dir)), root)


def payments_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.payments_rollup(extracts(spark, source_dir)["payments"])


def reviews_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.reviews_rollup(extracts(spark, source_dir)["reviews"])
