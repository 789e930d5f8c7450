"""How many different ids the stored fact holds, added up from its loads.

Stored rows never change, so an id counts for the load that brought it first.
Each load compares its ids with those seen before, bucket by bucket, and keeps
one number per id column. The total is then the sum of a few numbers, however
long the history is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources.files import read_parquet_if_present
from starloom.sources.warehouse import Warehouse

COUNTED = ("order_id", "customer_id")
COUNTS = "_first_seen"
COUNTS_SCHEMA = "load_id string, id_column string, ids long"


def record(warehouse: Warehouse, load_id: str, earlier: list[str]) -> None:
    """Count the ids that a load's fact rows hold and no load in ``earlier`` does."""
    spark = warehouse.spark
    rows = warehouse.table("fact_order_items", [load_id])

    def keep_new(column: str) -> DataFrame:
        table, buckets = warehouse.bucketed_table(f"seen_{column}", StructType([StructField(column, StringType())]))
        ids = rows.select(column).filter(F.col(column).isNotNull()).distinct()
        if earlier:
            seen = spark.table(table).filter(F.col("load_id").isin(earlier)).select(column)
            ids = ids.join(seen, column, "left_anti")
        ids.repartition(buckets, column).withColumn("load_id", F.lit(load_id)).write.insertInto(table)
        return spark.table(table).filter(F.col("load_id") == load_id).agg(
            F.lit(load_id).alias("load_id"), F.lit(column).alias("id_column"), F.count(column).alias("ids"))

    with ThreadPoolExecutor(max_workers=len(COUNTED)) as pool:  # independent small jobs
        counts = list(pool.map(keep_new, COUNTED))
    reduce(DataFrame.unionByName, counts).coalesce(1).write.mode("append").parquet(f"{warehouse.root}/{COUNTS}")


def distinct_ids(warehouse: Warehouse, column: str, name: str) -> DataFrame:
    """Number of different ids in a column of the stored fact, as one row with column ``name``.

    Loads without counts, from before these were kept, make it count the fact itself.
    """
    loads = warehouse.fact_loads(warehouse.published_loads())
    counts = read_parquet_if_present(warehouse.spark, f"{warehouse.root}/{COUNTS}", COUNTS_SCHEMA)
    if counts is not None:
        counts = counts.filter((F.col("id_column") == column) & F.col("load_id").isin(loads))
        if counts.count() == len(loads):
            return counts.agg(F.coalesce(F.sum("ids"), F.lit(0)).alias(name))
    return warehouse.table("fact_order_items", loads).agg(F.count_distinct(column).alias(name))
