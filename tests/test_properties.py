"""Properties that hold for any input: partition counts do not change
results, revenue splits add up, and text variants of a number parse alike."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import parse_int, parse_money
from starloom.jobs import reports
from starloom.jobs.common import fact
from tests.conftest import data_dir
from tests.frames import assert_same_rows

SCALE = "sf0.01"


def test_fact_does_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = fact(spark, data_dir(SCALE)).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = fact(spark, data_dir(SCALE)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_revenue_splits_sum_to_total(spark):
    total = reports.total_revenue(spark, data_dir(SCALE)).first()[0]
    for split in (reports.monthly_revenue, reports.revenue_by_seller,
                  reports.revenue_by_payment_type):
        assert split(spark, data_dir(SCALE)).agg(F.sum("revenue")).first()[0] == total


def test_integer_and_money_text_variants(spark):
    rng = random.Random(5)
    cases = []
    for _ in range(300):
        n = rng.randint(0, 10**9)
        form = rng.choice(["{n}", "0{n}", "{n}.0", " {n} ", "{n}.000", "{n}e0"])
        cases.append((form.format(n=n), n))
    df = spark.createDataFrame(cases, "text string, n bigint")
    bad = df.filter(parse_int("text") != F.col("n")).count()
    assert bad == 0
    money = spark.createDataFrame([("12.345",), (" 7",), ("0.005",), ("-1.005",), ("1,00",)], "t string")
    got = [r[0] for r in money.select(parse_money("t")).collect()]
    assert got == [Decimal("12.35"), Decimal("7.00"), Decimal("0.01"), Decimal("-1.01"), None]
