"""Analyses agree with their reference SQL; estimates meet their bounds."""

from __future__ import annotations

import math

import pytest

from starloom.jobs import analyses as j
from starloom.jobs.common import fact
from starloom.plans.star import DIM_CUSTOMERS_SQL
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_distinct_order_estimates_within_five_percent(spark):
    from starloom.jobs import reports

    exact = {r.month: r.total_orders for r in reports.orders_by_month(spark, data_dir(SCALE)).collect()}
    est = {r.month: r.orders_estimate
           for r in j.approx_distinct_orders_by_month(spark, data_dir(SCALE)).collect()}
    assert exact.keys() == est.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_person_estimates_within_five_percent(spark, duck):
    exact = dict(duck(SCALE).execute(
        "WITH d AS (" + DIM_CUSTOMERS_SQL + ") "
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM d GROUP BY 1").fetchall())
    est = {r.customer_state: r.persons_estimate
           for r in j.approx_distinct_persons_by_state(spark, data_dir(SCALE)).collect()}
    assert exact.keys() == est.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def test_percentiles_within_rank_band(spark):
    from starloom.jobs import star as sj

    values = sorted(float(r.payment_value) for r in sj.payments_rollup(spark, data_dir(SCALE)).collect()
                    if r.payment_value is not None)
    n = len(values)
    for r in j.approx_order_value_percentiles(spark, data_dir(SCALE)).collect():
        lo = max(1, math.floor((r.quantile - 0.01) * n))
        hi = min(n, math.ceil((r.quantile + 0.01) * n))
        assert float(r.value) in values[lo - 1:hi]


def test_heavy_hitter_sellers(spark):
    f = fact(spark, data_dir(SCALE))
    counts = {}
    for r in f.filter("seller_id IS NOT NULL").groupBy("seller_id").count().collect():
        counts[r.seller_id] = r["count"]
    n = sum(counts.values())
    listed = {r.seller_id: r.lines_estimate for r in j.approx_top_sellers_by_lines(spark, data_dir(SCALE)).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in listed
        if c < 0.005 * n:
            assert s not in listed
    for s, e in listed.items():
        assert abs(e - counts[s]) <= 0.001 * n
