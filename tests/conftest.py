"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "shop_customers", "shop_sellers", "shop_products", "category_names", "shop_orders",
    "order_lines", "order_payments", "order_reviews", "zip_geo",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="starloom-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with all tables of a scale registered as views."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(scale: str) -> duckdb.DuckDBPyConnection:
        if scale not in cache:
            con = duckdb.connect()
            for file in sorted(Path(data_dir(scale)).glob("*.parquet")):
                con.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            cache[scale] = con
        return cache[scale]

    return connect
