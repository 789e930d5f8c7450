"""Star builds and business questions agree with their reference SQL."""

from __future__ import annotations

import pytest

from starloom.jobs import reports, star as star_jobs
from starloom.plans import questions as q
from starloom.plans import star
from tests.conftest import data_dir
from tests.frames import assert_same_rows

SCALE = "sf0.01"

CASES = [
    (star_jobs.dim_customers, star.DIM_CUSTOMERS_SQL, False),
    (star_jobs.dim_sellers, star.DIM_SELLERS_SQL, False),
    (star_jobs.dim_products, star.DIM_PRODUCTS_SQL, False),
    (star_jobs.dim_orders_context, star.DIM_ORDERS_CONTEXT_SQL, False),
    (star_jobs.fact_order_items, star.FACT_ORDER_ITEMS_SQL, False),
    (star_jobs.payments_rollup, star.PAYMENTS_ROLLUP_SQL, False),
    (star_jobs.reviews_rollup, star.REVIEWS_ROLLUP_SQL, False),
    (reports.total_revenue, q.TOTAL_REVENUE_SQL, False),
    (reports.total_orders, q.TOTAL_ORDERS_SQL, False),
    (reports.total_customers, q.TOTAL_CUSTOMERS_SQL, False),
    (reports.average_review_score, q.AVERAGE_REVIEW_SCORE_SQL, False),
    (reports.monthly_revenue, q.MONTHLY_REVENUE_SQL, True),
    (reports.top_categories, q.TOP_CATEGORIES_SQL, True),
    (reports.top_sellers, q.TOP_SELLERS_SQL, True),
    (reports.orders_by_payment_type, q.ORDERS_BY_PAYMENT_TYPE_SQL, False),
    (reports.order_value_by_review_score, q.ORDER_VALUE_BY_REVIEW_SCORE_SQL, True),
    (reports.freight_by_installments, q.FREIGHT_BY_INSTALLMENTS_SQL, True),
    (reports.revenue_by_state, q.REVENUE_BY_STATE_SQL, True),
    (reports.orders_by_month, q.ORDERS_BY_MONTH_SQL, True),
    (reports.revenue_by_category, q.REVENUE_BY_CATEGORY_SQL, True),
    (reports.revenue_by_seller, q.REVENUE_BY_SELLER_SQL, True),
    (reports.orders_by_review_score, q.ORDERS_BY_REVIEW_SCORE_SQL, True),
    (reports.revenue_by_payment_type, q.REVENUE_BY_PAYMENT_TYPE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, job, sql, ordered):
    actual = job(spark, data_dir(SCALE)).toPandas()
    expected = duck(SCALE).execute(sql).df()
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("job", [reports.dashboard_executive, reports.dashboard_operational,
                                 reports.dashboard_trend], ids=lambda j: j.__name__)
def test_dashboards_bundle_their_charts(spark, job):
    out = job(spark, data_dir(SCALE))
    assert out.columns == ["chart", "label", "value"]
    rows = out.collect()
    charts = {r.chart for r in rows}
    expected = {"dashboard_executive": q.EXECUTIVE_CHARTS,
                "dashboard_operational": q.OPERATIONAL_CHARTS,
                "dashboard_trend": q.TREND_CHARTS}[job.__name__]
    assert charts == set(expected)
    for name in ("top_sellers", "top_categories"):
        assert sum(1 for r in rows if r.chart == name) <= 10
    keys = [(r.chart, r.label) for r in rows]
    assert len(keys) == len(set(keys))


def test_question_suite_in_order(spark):
    out = reports.question_suite(spark, data_dir(SCALE)).collect()
    assert sorted({r.question_no for r in out}) == list(range(1, 12))
    first = [r for r in out if r.question_no == 1]
    assert first[0].question == "What is the total revenue?"
    assert first[0].label == "total_revenue"
