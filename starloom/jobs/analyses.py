"""Jobs for order, customer, delivery, quality, geo and basket analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import month_start
from starloom.jobs.common import extracts, fact
from starloom.operators import approx, rollups
from starloom.plans import analytics as a
from starloom.plans import arrivals, baskets, follow_up, geo, quality, star
from starloom.session import fresh_folder, shared_root
from starloom.sources.files import write_once


def _stored_fact(spark, source_dir, *columns):
    # Written once to the shared folder: these analyses read the fact twice
    # (a sample to find hot keys, then the join), so it is not rebuilt.
    return write_once(fact(spark, source_dir, *columns), "fact")


def _orders_dim(spark, source_dir):
    return star.dim_orders_context(extracts(spark, source_dir)["orders"])


def _person_orders(spark, source_dir):
    raw = extracts(spark, source_dir)
    return a.person_orders(star.dim_orders_context(raw["orders"]),
                           star.order_customers(raw["orders"]),
                           star.dim_customers(raw["customers"]))


def revenue_once_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.revenue_once_per_order(fact(spark, source_dir, "order_id", "payment_value"))


def monthly_revenue_by_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = fact(spark, source_dir, "order_id", "payment_value")
    return a.monthly_revenue_by_purchase(lines, _orders_dim(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = fact(spark, source_dir, "order_id", "payment_value")
    return a.average_order_value_by_month(lines, _orders_dim(spark, source_dir))


def running_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = fact(spark, source_dir, "order_id", "payment_value")
    return a.running_monthly_revenue(lines, _orders_dim(spark, source_dir))


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.order_status_counts(_orders_dim(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.payment_mix_by_month(star.dim_orders_context(raw["orders"]),
                                  rollups.payments_rollup(raw["payments"]))


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.delivery_performance_by_state(star.dim_orders_context(raw["orders"]),
                                           star.order_customers(raw["orders"]),
                                           star.dim_customers(raw["customers"]))


def seller_late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _stored_fact(spark, source_dir, "order_id", "seller_id", "shipping_limit_date")
    return a.seller_late_shipments(lines, _orders_dim(spark, source_dir))


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.review_score_by_delivery(star.dim_orders_context(raw["orders"]),
                                      rollups.reviews_rollup(raw["reviews"]))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.repeat_customers(_person_orders(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.customer_lifetime_value(_person_orders(spark, source_dir),
                                     rollups.payments_rollup(raw["payments"]))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.cohort_retention(_person_orders(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.basket_size_distribution(fact(spark, source_dir, "order_id"))


def seller_item_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = fact(spark, source_dir, "order_id", "seller_id", "price", "freight_value")
    return a.seller_item_revenue(lines)


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.freight_share_by_category(fact(spark, source_dir, "product_id", "price", "freight_value"),
                                       star.dim_products(raw["products"], raw["categories"]))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.top_products_per_category(fact(spark, source_dir, "product_id", "price"),
                                       star.dim_products(raw["products"], raw["categories"]))


def state_to_state_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    lines = _stored_fact(spark, source_dir, "seller_id", "customer_id", "freight_value")
    return a.state_to_state_freight(lines, star.dim_sellers(raw["sellers"]),
                                    star.dim_customers(raw["customers"]))


def key_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_quality_report(extracts(spark, source_dir))


def rejected_rows_quarantine(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """Write the rejected records beside the warehouse and return them."""
    target = target or fresh_folder(spark, "rejected_rows")
    quality.rejected_rows(extracts(spark, source_dir)).write.parquet(target)
    return spark.read.parquet(target)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _stored_fact(spark, source_dir, "order_id", "order_item_id", "product_id", "seller_id", "customer_id")
    return quality.orphan_references(lines, _all_dims(spark, source_dir))


def _all_dims(spark, source_dir):
    built = star.build_star(extracts(spark, source_dir))
    return {k: v for k, v in built.items() if k.startswith("dim_")}


def category_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return quality.category_translation_gaps(raw["products"], raw["categories"],
                                             fact(spark, source_dir, "product_id"))


def late_order_arrivals(spark: SparkSession, source_dir: str,
                        side_table: str | None = None) -> DataFrame:
    """Write late order records to a side table and return them; the order
    dimension itself still takes every record."""
    side_table = side_table or fresh_folder(spark, "late_order_arrivals")
    arrivals.late_order_arrivals(extracts(spark, source_dir)["orders"]) \
        .write.parquet(side_table)
    return spark.read.parquet(side_table)


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.review_response_time(extracts(spark, source_dir)["reviews"])


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.zip_centroids(extracts(spark, source_dir)["geolocation"])


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    lines = _stored_fact(spark, source_dir, "seller_id", "customer_id", "freight_value")
    return geo.freight_by_distance(lines, star.dim_sellers(raw["sellers"]),
                                   star.dim_customers(raw["customers"]),
                                   geo.zip_centroids(raw["geolocation"]))


def customer_geo_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return geo.customer_geo_clusters(star.dim_customers(raw["customers"]),
                                     geo.zip_centroids(raw["geolocation"]))


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_copurchase_components(fact(spark, source_dir, "order_id", "product_id"))


def approx_distinct_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    f = fact(spark, source_dir, "shipping_limit_date", "order_id")
    return f.groupBy(month_start("shipping_limit_date").alias("month")).agg(
        approx.approx_distinct("order_id").alias("orders_estimate"))


def approx_distinct_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = star.dim_customers(extracts(spark, source_dir)["customers"])
    return dim.groupBy("customer_state").agg(
        approx.approx_distinct("customer_unique_id").alias("persons_estimate"))


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    pay = rollups.payments_rollup(extracts(spark, source_dir)["payments"])
    return approx.approx_quantiles(pay.filter(F.col("payment_value").isNotNull()),
                                   "payment_value", (0.5, 0.9, 0.99))


def approx_top_sellers_by_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    hitters = approx.heavy_hitters(fact(spark, source_dir, "seller_id"), "seller_id", 0.01)
    return hitters.select("seller_id", F.col("n").cast("double").alias("lines_estimate"))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _stored_fact(spark, source_dir, "order_id", "seller_id", "shipping_limit_date", "price", "review_score")
    return a.seller_scorecard(lines, _orders_dim(spark, source_dir))


def category_monthly_item_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    lines = fact(spark, source_dir, "order_id", "product_id", "price")
    return a.category_monthly_item_revenue(
        lines, star.dim_products(raw["products"], raw["categories"]),
        star.dim_orders_context(raw["orders"]))


def delivery_days_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    lines = _stored_fact(spark, source_dir, "order_id", "seller_id", "customer_id")
    return a.delivery_days_by_route(lines,
                                    star.dim_orders_context(raw["orders"]),
                                    star.dim_sellers(raw["sellers"]),
                                    star.dim_customers(raw["customers"]))


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.category_review_scores(fact(spark, source_dir, "order_id", "product_id", "review_score"),
                                    star.dim_products(raw["products"], raw["categories"]))


def installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.installment_mix(rollups.payments_rollup(extracts(spark, source_dir)["payments"]))


def cohort_retention_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return a.cohort_retention_by_state(_person_orders(spark, source_dir),
                                       star.dim_customers(raw["customers"]))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return follow_up.payment_reconciliation(star.order_lines(raw["lines"]), raw["payments"])


def orders_in_transit_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return follow_up.orders_in_transit_by_day(_orders_dim(spark, source_dir))


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return follow_up.order_stage_durations(_orders_dim(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_root(spark)
    return baskets.products_bought_together(star.order_lines(extracts(spark, source_dir)["lines"]))
