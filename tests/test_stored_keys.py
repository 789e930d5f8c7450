"""Loads compare their rows with the stored keys without moving these."""

from __future__ import annotations

from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.session import fresh_folder
from starloom.sources.warehouse import Warehouse

SELLERS = WAREHOUSE_SCHEMAS["dim_sellers"]


def sellers(spark, *ids: str):
    return spark.createDataFrame([(i, 1000, "made-up city", "SP") for i in ids], SELLERS)


def insert(warehouse: Warehouse, rows, load_id: str, publish: bool = True) -> None:
    warehouse.write_rows("dim_sellers", warehouse.new_rows("dim_sellers", rows, warehouse.published_loads()), load_id)
    if publish:
        warehouse.publish(load_id)


def test_only_unseen_keys_of_published_loads_are_new(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "it's a warehouse"), key_buckets=3)
    insert(warehouse, sellers(spark, "a", "b"), "one")
    insert(warehouse, sellers(spark, "c"), "stopped", publish=False)
    insert(warehouse, sellers(spark, "b", "c", "d"), "two")
    again = Warehouse(spark, warehouse.root, key_buckets=7)  # the first load has fixed the number of buckets
    assert sorted(r.seller_id for r in again.table("dim_sellers").collect()) == ["a", "b", "c", "d"]
    new = again.new_rows("dim_sellers", sellers(spark, "a", "c", "e"), again.published_loads())
    assert [r.seller_id for r in new.collect()] == ["e"]


def test_stored_keys_are_not_shuffled(spark, monkeypatch):
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"), key_buckets=16)
    insert(warehouse, sellers(spark, *map(str, range(50))), "one")
    insert(warehouse, sellers(spark, *map(str, range(90))), "two")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = warehouse.new_rows("dim_sellers", sellers(spark, "a", "7", "80"), ["one", "two"])
        assert [r.seller_id for r in new.collect()] == ["a"]
        plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # the offered rows


def test_a_warehouse_without_stored_keys_keeps_its_rows_unique(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "older-warehouse"), key_buckets=2)
    sellers(spark, "a", "b").write.parquet(f"{warehouse.root}/dim_sellers/load_id=old")
    warehouse.publish("old")
    insert(warehouse, sellers(spark, "b", "c"), "two")
    insert(warehouse, sellers(spark, "a", "c", "d"), "three")
    assert sorted(r.seller_id for r in warehouse.table("dim_sellers").collect()) == ["a", "b", "c", "d"]
