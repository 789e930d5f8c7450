"""Jobs answering the business questions and building dashboard datasets.

Each job asks for the columns of the fact that it needs, so raw tables without
any of them are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.common import extracts, fact
from starloom.plans import bundles, sales, star
from starloom.plans import questions as q
from starloom.session import fresh_folder
from starloom.sources.files import write_once


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return star.dim_products(raw["products"], raw["categories"])


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customers(extracts(spark, source_dir)["customers"])


def _dims(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"dim_products": _products(spark, source_dir),
            "dim_customers": _customers(spark, source_dir)}


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.total_revenue(fact(spark, source_dir, "payment_value"))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.total_orders(fact(spark, source_dir, "order_id"))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.total_customers(fact(spark, source_dir, "customer_id"))


def average_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.average_review_score(fact(spark, source_dir, "review_score"))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.monthly_revenue(fact(spark, source_dir, "shipping_limit_date", "payment_value"))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.top_categories(fact(spark, source_dir, "product_id", "payment_value"), _products(spark, source_dir))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.top_sellers(fact(spark, source_dir, "seller_id", "payment_value"))


def orders_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.orders_by_payment_type(fact(spark, source_dir, "payment_type"))


def order_value_by_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.order_value_by_review_score(fact(spark, source_dir, "review_score", "payment_value"))


def freight_by_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.freight_by_installments(fact(spark, source_dir, "payment_installments", "freight_value"))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_state(fact(spark, source_dir, "customer_id", "payment_value"), _customers(spark, source_dir))


def orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.orders_by_month(fact(spark, source_dir, "shipping_limit_date", "order_id"))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_category(fact(spark, source_dir, "product_id", "payment_value"), _products(spark, source_dir))


def revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_seller(fact(spark, source_dir, "seller_id", "payment_value"))


def orders_by_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.orders_by_review_score(fact(spark, source_dir, "review_score", "order_id"))


def revenue_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_payment_type(fact(spark, source_dir, "payment_type", "payment_value"))


def _bundle(spark: SparkSession, source_dir: str, charts: tuple[str, ...]) -> DataFrame:
    lines = fact(spark, source_dir, *bundles.fact_columns(charts))
    return bundles.dashboard(charts, lines, _dims(spark, source_dir))


def dashboard_executive(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bundle(spark, source_dir, q.EXECUTIVE_CHARTS)


def dashboard_operational(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bundle(spark, source_dir, q.OPERATIONAL_CHARTS)


def dashboard_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bundle(spark, source_dir, q.TREND_CHARTS)


def question_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = fact(spark, source_dir, *bundles.fact_columns(name for name, _ in q.QUESTIONS))
    return bundles.question_suite(lines, _dims(spark, source_dir))


def sales_reporting_dataset(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the wide table of sales lines at ``path`` (a new folder under the
    shared checkpoint folder when not given) and return it as stored."""
    path = path or fresh_folder(spark, "sales-lines")
    built = star.build_star(extracts(spark, source_dir))
    lines = sales.sales_lines(write_once(built["fact_order_items"], "fact"), built)
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)
