"""Packed ids take half the room and come back as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.ids import pack_id, pack_ids, unpack_ids

DIGITS = "00ff" * 8


def test_any_text_comes_back_and_stays_different(spark):
    ids = [DIGITS, DIGITS.upper(), DIGITS[:-1], DIGITS[:-1] + "g", DIGITS + "0", "", " ", "NA", "é" * 16, "0" * 15, "0" * 16,
           "\x00" * 16, "\x00" * 17, "x\x00", "x", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(ids)], "n int, order_id string")
    packed = pack_ids(rows)
    assert [r.order_id for r in unpack_ids(packed).orderBy("n").collect()] == ids
    assert packed.select("order_id").distinct().count() == len(ids)


def test_hexadecimal_digits_take_half_the_bytes(spark):
    row = spark.range(1).select(F.octet_length(pack_id(F.lit(DIGITS))).alias("size")).first()
    assert row.size == 16
