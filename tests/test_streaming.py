"""Streaming jobs on a few hand-made order and payment records.

All records are made up for the test. They arrive in two waves with a stop
in between; the second wave holds a lower-numbered record for an order that
was already stored, and a re-sent copy.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans import star
from starloom.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from starloom.session import fresh_folder
from starloom.streaming import live

ORDERS_WAVE_1 = [
    # order_id, customer_id, status, purchase, row_no
    ("o1", "c1", "shipped", "2022-01-01 10:15:00", 5),
    ("o2", "c2", "delivered", "2022-01-01 11:30:00", 6),
    ("o3", "c3", "created", "junk", 7),
]
ORDERS_WAVE_2 = [
    ("o1", "c1", "delivered", "2022-01-01 09:05:00", 2),   # earlier record arrives late
    ("o2", "c2", "delivered", "2022-01-01 11:30:00", 6),   # re-sent copy
    ("o4", "c4", "delivered", "2022-01-02 00:00:00", 8),
]
PAYMENTS_WAVE_1 = [("o1", "1", "credit_card", "1", "10.00", 1), ("o9", "1", "boleto", "1", "5.00", 2)]
PAYMENTS_WAVE_2 = [("o2", "1", "voucher", "1", "7.50", 3), ("o1", "2", "voucher", "1", "2.50", 4)]


def _orders(spark, rows):
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                     "order_purchase_timestamp string, row_no bigint")
    return df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast("string").alias(f.name)
                      for f in RAW_SCHEMAS["orders"].fields])


def _payments(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["payments"])


def _write(df, src, kind):
    df.coalesce(1).write.mode("append").parquet(f"{src}/{RAW_TABLE_NAMES[kind]}")


def _run_twice(spark, job, waves):
    root = fresh_folder(spark, "test-stream")
    src, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    out = None
    for wave in waves:
        for kind, df in wave:
            _write(df, src, kind)
        out = job(spark, src, target, ckpt)
    return out


def test_order_dimension_takes_lowest_record_across_restarts(spark):
    out = _run_twice(spark, live.orders_stream_ingest,
                     [[("orders", _orders(spark, ORDERS_WAVE_1))],
                      [("orders", _orders(spark, ORDERS_WAVE_2))]])
    expected = star.dim_orders_context(
        _orders(spark, ORDERS_WAVE_1).unionByName(_orders(spark, ORDERS_WAVE_2)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    by_id = {r.order_id: r for r in out.collect()}
    assert by_id["o1"].order_status == "delivered"


def test_orders_per_hour_moves_a_late_record(spark):
    out = _run_twice(spark, live.realtime_orders_per_hour,
                     [[("orders", _orders(spark, ORDERS_WAVE_1))],
                      [("orders", _orders(spark, ORDERS_WAVE_2))]])
    hours = {r.hour.strftime("%Y-%m-%d %H"): r.orders for r in out.collect()}
    assert hours == {"2022-01-01 09": 1, "2022-01-01 11": 1, "2022-01-02 00": 1}


def test_revenue_by_day_joins_streams_in_any_order(spark):
    out = _run_twice(spark, live.realtime_revenue_by_day, [
        [("orders", _orders(spark, ORDERS_WAVE_1)), ("payments", _payments(spark, PAYMENTS_WAVE_1))],
        [("orders", _orders(spark, ORDERS_WAVE_2)), ("payments", _payments(spark, PAYMENTS_WAVE_2))],
    ])
    days = {r.day.isoformat(): (r.orders, r.revenue) for r in out.collect()}
    assert days == {"2022-01-01": (2, Decimal("20.00"))}
