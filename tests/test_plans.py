"""Physical plans stay on the JVM, prune columns and combine before shuffles."""

from __future__ import annotations

import pytest

from starloom.jobs import analyses, reports
from starloom.plans import bundles, star
from starloom.sources import files
from starloom.sources.extracts import RawExtracts
from tests.conftest import RAW_TABLES, data_dir

SCALE = "sf0.001"


def fact_build(spark, source_dir):
    return star.fact_from(RawExtracts.read(spark, source_dir))


def products_build(spark, source_dir):
    raw = RawExtracts.read(spark, source_dir)
    return star.dim_products(raw["products"], raw["categories"])


def customers_build(spark, source_dir):
    return star.dim_customers(RawExtracts.read(spark, source_dir)["customers"])


JOBS = [fact_build, products_build, reports.top_categories,
        reports.revenue_by_state, reports.orders_by_month, analyses.cohort_retention,
        analyses.top_products_per_category, analyses.freight_by_distance,
        analyses.key_quality_report, analyses.approx_top_sellers_by_lines,
        analyses.state_to_state_freight, analyses.seller_scorecard]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, data_dir(SCALE)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython",
                "BatchEvalPython"):
        assert bad not in plan


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Runs a job and returns the table scans of all its plans, stored steps included."""
    plans: list[str] = []

    def recorded(df, label):
        plans.append(_plan(df))
        return files.write_once(df, label)

    for module in (star, bundles):
        monkeypatch.setattr(module, "write_once", recorded)

    def run(job) -> dict[str, list[str]]:
        plans.clear()
        plans.append(_plan(job(spark, data_dir(SCALE))))
        lines = "\n".join(plans).splitlines()
        return {t: [line for line in lines if "FileScan" in line and f"/{t}.parquet" in line] for t in RAW_TABLES}

    return run


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, scans_of):
    payments_scan = scans_of(reports.total_revenue)["order_payments"]
    # only the two columns the measure needs reach the scan
    assert len(payments_scan) == 1
    assert "ReadSchema: struct<order_id:string,payment_value:string>" in payments_scan[0]
    scans = scans_of(fact_build)
    assert "PushedFilters: [IsNotNull(order_id)" in "".join(sum(scans.values(), []))
    assert all("review_comment_message" not in line for line in scans["order_reviews"])


def test_each_raw_table_is_read_at_most_once(scans_of):
    for job, unused in ((fact_build, ()), (reports.total_revenue, ("shop_orders", "order_reviews")),
                        (reports.top_sellers, ("shop_orders", "order_reviews")),
                        (reports.total_orders, ("shop_orders", "order_payments", "order_reviews"))):
        scans = scans_of(job)
        assert all(len(found) <= 1 for found in scans.values()), job.__name__
        assert len(scans["order_lines"]) == 1 and not any(scans[table] for table in unused), job.__name__


def test_a_bundle_of_reports_reads_the_fact_once(scans_of):
    for job in (reports.question_suite, reports.dashboard_executive, reports.dashboard_trend):
        scans = scans_of(job)
        assert [len(scans[t]) for t in ("order_lines", "order_payments", "order_reviews")] == [1, 1, 1], job.__name__


def test_revenue_by_state_reads_three_customer_columns(scans_of):
    customers, = scans_of(reports.revenue_by_state)["shop_customers"]
    assert "ReadSchema: struct<customer_id:string,customer_state:string,row_no:bigint>" in customers


def test_keep_first_combines_before_the_shuffle(spark):
    plan = _plan(customers_build(spark, data_dir(SCALE)))
    # a partial aggregate below the exchange collapses copies on the map side
    assert "partial_min_by" in plan
    assert plan.index("Exchange") < plan.rindex("partial_min_by")
