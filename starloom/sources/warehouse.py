"""A Parquet warehouse with insert-only, all-or-nothing loads.

Layout under the warehouse root::

    <table>/load_id=<id>/part-*.parquet   rows inserted by one load attempt
    _keys/<table>/part-*.parquet          keys of all rows, in buckets by key hash
    _layout/<table>/part-*.parquet        number of buckets, fixed by the first load
    _first_seen/part-*.parquet            numbers of order and customer ids that each load brought first
    _loads/part-*.parquet                 one row per published load id

A load writes each table's new rows under its own ``load_id`` partition and
publishes the id last, as one small file. Readers only see partitions whose
id is published, so an attempt that stops part-way shows nothing, and a rerun
simply uses a new id: no cleanup by hand is ever needed. Partition pruning on
``load_id`` keeps the filter free. A single writer is assumed.

Each load deals its fact rows to files by ranges of the shipping deadline, so
that readers who ask for some months skip most files (see :meth:`Warehouse.table`).

A load compares its rows with the stored keys bucket by bucket: only the new
rows are shuffled, however many keys there are.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from starloom.functions.ids import pack_ids, unpack_ids
from starloom.schemas import LEGACY_FACT_COLUMNS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from starloom.sources.extracts import MissingColumnError
from starloom.sources.files import read_parquet_if_present

LOADS = "_loads"
KEYS = "_keys"
LAYOUT = "_layout"
LOADS_SCHEMA = StructType([
    StructField("load_id", StringType()),
    StructField("published_at", TimestampType()),
])

# Stored beside the fact's own columns, since Parquet readers skip no data by zone-free timestamps.
MONTH = "shipping_month"


# Column names of each published load's fact, which never change.
_FACT_COLUMNS: dict[str, list[str]] = {}


def new_load_id() -> str:
    """A fresh, time-ordered load id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _month() -> Column:
    """Month of the shipping deadline as a number like 202301."""
    return (F.year("shipping_limit_date") * 100 + F.month("shipping_limit_date")).cast("int")


def _by_month(fact: DataFrame) -> DataFrame:
    """The fact's rows with their month, in order of the shipping deadline over all tasks.

    Finding the ranges takes a sample, which repeats what follows the last shuffle
    or stored table. Rows must therefore not be counted while they are written.
    """
    return unpack_ids(pack_ids(fact).withColumn(MONTH, _month()).repartitionByRange("shipping_limit_date", "order_id")
                      .sortWithinPartitions("shipping_limit_date"))


class Warehouse:
    """Reader and writer of one warehouse root.

    ``key_buckets`` is the number of buckets for the stored keys of tables that
    hold none yet, by default the session's number of shuffle partitions.
    Choose it for the size that the warehouse will grow to.
    """

    def __init__(self, spark: SparkSession, root: str, key_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_buckets = key_buckets

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def published_loads(self) -> list[str]:
        """Ids of published loads; an absent log means an empty warehouse."""
        log = read_parquet_if_present(self.spark, self._path(LOADS), LOADS_SCHEMA)
        if log is None:
            return []
        return [r.load_id for r in log.select("load_id").distinct().collect()]

    def table(self, name: str, loads: list[str] | None = None,
              months: tuple[int, int] | None = None) -> DataFrame:
        """A warehouse table as readers see it: rows of published loads only,
        with its fixed schema. Facts stored under legacy column names come
        back under the canonical ones.

        ``months`` keeps only fact lines whose shipping deadline lies in these
        months, first and last included, as in ``(202211, 202301)``. Files
        without such lines are skipped, but for those of loads from before
        months were stored.
        """
        if months and name != "fact_order_items":
            raise ValueError(f"{name} has no months")
        schema = WAREHOUSE_SCHEMAS[name]
        loads = self.published_loads() if loads is None else loads
        layouts = self._fact_layouts(loads) if name == "fact_order_items" else {(): loads}
        parts = [self._rows(name, renamed, ids, months) for renamed, ids in layouts.items() if ids]
        parts = [p for p in parts if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def _rows(self, name: str, renamed: tuple[str, ...], loads: list[str],
              months: tuple[int, int] | None = None) -> DataFrame | None:
        """Rows of some loads, which store the columns in ``renamed`` under those legacy names."""
        path = self._path(name)
        stored_as = {LEGACY_FACT_COLUMNS[old]: old for old in renamed}
        fields = [StructField(stored_as.get(f.name, f.name), f.dataType)
                  for f in WAREHOUSE_SCHEMAS[name].fields]
        df = read_parquet_if_present(self.spark, path, StructType(
            [*fields, *([StructField(MONTH, IntegerType())] if months else []),
             StructField("load_id", StringType())]), base_path=path)
        if df is None:
            return None
        df = (df.filter(F.col("load_id").isin(loads)).drop("load_id")
              .withColumnsRenamed({old: new for new, old in stored_as.items()}))
        if not months:
            return df
        return df.filter(F.col(MONTH).isNull() | F.col(MONTH).between(*months)).filter(_month().between(*months)).drop(MONTH)

    def fact_loads(self, loads: list[str]) -> list[str]:
        """Those of some loads that wrote the fact."""
        return [load_id for ids in self._fact_layouts(loads).values() for load_id in ids]

    def _fact_layouts(self, loads: list[str]) -> dict[tuple[str, ...], list[str]]:
        """Loads that hold fact rows, by the legacy column names they store.

        A canonical name wins over its legacy one; a load with neither is an error.
        """
        layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
        for load_id in loads:
            path = f"{self._path('fact_order_items')}/load_id={load_id}"
            if path not in _FACT_COLUMNS:
                stored = read_parquet_if_present(self.spark, path, None)
                if stored is None:  # a load of other tables
                    continue
                _FACT_COLUMNS[path] = stored.columns
            found = _FACT_COLUMNS[path]
            renamed = tuple(old for old, new in LEGACY_FACT_COLUMNS.items()
                            if old in found and new not in found)
            known = {*found, *(LEGACY_FACT_COLUMNS[old] for old in renamed)}
            missing = [c for c in WAREHOUSE_SCHEMAS["fact_order_items"].names if c not in known]
            if missing:
                raise MissingColumnError(f"{path} lacks columns {missing}")
            layouts[renamed].append(load_id)
        return layouts

    def write_rows(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Write one attempt's new rows of a table and their keys (invisible until published).

        Every attempt has its own load id, so the folder is always new.
        """
        path = f"{self._path(name)}/load_id={load_id}"
        # Only the fact has this column; copies under legacy names are written as they are.
        dealt = _by_month(rows) if "shipping_limit_date" in rows.columns else rows
        dealt.write.option("compression", "zstd").parquet(path)
        keys = self.spark.read.schema(self._key_schema(name)).parquet(path).withColumn("load_id", F.lit(load_id))
        table, buckets = self.bucketed_table(name, self._key_schema(name))
        keys.repartition(buckets, *WAREHOUSE_KEYS[name]).write.insertInto(table)

    @staticmethod
    def _key_schema(name: str) -> StructType:
        return StructType([f for f in WAREHOUSE_SCHEMAS[name].fields if f.name in WAREHOUSE_KEYS[name]])

    def bucketed_table(self, name: str, keys: StructType) -> tuple[str, int]:
        """A table of keys and their load ids in buckets by key hash: its name in
        the session's catalog and its number of buckets.

        Spark reads and writes buckets by catalog name only; the files lie in the warehouse.
        """
        path, layout = self._path(f"{KEYS}/{name}"), self._path(f"{LAYOUT}/{name}")
        known = read_parquet_if_present(self.spark, layout, "buckets int")
        if known is None:
            buckets = self.key_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.spark.range(1, numPartitions=1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
        else:
            buckets = known.first()[0]
        table = "stored_keys_" + hashlib.sha256(path.encode()).hexdigest()[:20]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load_id STRING) USING parquet OPTIONS (compression 'zstd') "
                       f"CLUSTERED BY ({', '.join(keys.names)}) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.spark.catalog.refreshTable(table)  # another session may have added files
        return table, buckets

    def stored_keys(self, name: str, loads: list[str]) -> DataFrame:
        """Keys of the rows that some loads inserted, read in buckets by key hash."""
        from_before = read_parquet_if_present(self.spark, self._path(f"{LAYOUT}/{name}"), "buckets int") is None
        table, buckets = self.bucketed_table(name, self._key_schema(name))
        if from_before:  # loads of a warehouse that kept no keys yet; theirs are added once
            for load_id in loads:
                keys = self.table(name, [load_id]).select(*WAREHOUSE_KEYS[name]).withColumn("load_id", F.lit(load_id))
                keys.repartition(buckets, *WAREHOUSE_KEYS[name]).write.insertInto(table)
        return self.spark.table(table).filter(F.col("load_id").isin(loads)).drop("load_id")

    def publish(self, load_id: str) -> None:
        """Make a load's rows visible, all tables at once."""
        row = self.spark.createDataFrame(
            [(load_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], LOADS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._path(LOADS))

    def new_rows(self, name: str, offered: DataFrame, loads: list[str]) -> DataFrame:
        """Rows of ``offered`` whose key is not stored yet (an anti-join on the
        key columns, so stored rows never change)."""
        if not loads:
            return offered
        return offered.join(self.stored_keys(name, loads), list(WAREHOUSE_KEYS[name]), "left_anti")
