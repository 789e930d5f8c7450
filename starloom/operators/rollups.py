"""Order-grain rollups of payments and reviews.

Both rollups count every raw row, re-sent copies included, exactly as the
order-item fact expects. Each is one grouped aggregation keyed by order id
with partial aggregation before the shuffle, so a hot order is combined on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import (
    MONEY_TYPE,
    parse_int,
    parse_money,
    parse_number,
    present,
    round_half_even,
)
from starloom.operators.dedup import drop_missing_keys


def first_present(value: str, order: str = "row_no"):
    """Aggregate: the value of the lowest-``order`` row whose value is not
    NULL; NULL when no row has one."""
    v = F.col(value)
    return F.min_by(v, F.struct(v.isNull(), F.col(order)))


def parse_payments(payments: DataFrame) -> DataFrame:
    """Typed payment rows with an order id; other rows are ignored."""
    return drop_missing_keys(payments, ["order_id"]).select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        present("payment_type").alias("payment_type"),
        parse_int("payment_installments").alias("payment_installments"),
        parse_money("payment_value").alias("payment_value"),
        "row_no",
    )


def rollup_parsed_payments(parsed: DataFrame) -> DataFrame:
    """Per order: highest sequence, first present type, most installments and
    the total paid (0.00 when every value is NULL)."""
    return parsed.groupBy("order_id").agg(
        F.max("payment_sequential").alias("payment_sequential"),
        first_present("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.coalesce(F.sum("payment_value"), F.lit(0).cast(MONEY_TYPE))
        .cast(MONEY_TYPE)
        .alias("payment_value"),
    )


def payments_rollup(payments: DataFrame) -> DataFrame:
    """One payment summary per order id present in the raw payments."""
    return rollup_parsed_payments(parse_payments(payments))


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with an order id and the score parsed as a number."""
    return drop_missing_keys(reviews, ["order_id"]).select(
        "order_id", parse_number("review_score").alias("score"), "row_no"
    )


def rollup_parsed_reviews(parsed: DataFrame) -> DataFrame:
    """Per order: mean score rounded half to even; NULL without scores."""
    return parsed.groupBy("order_id").agg(
        round_half_even(F.avg("score")).alias("review_score")
    )


def reviews_rollup(reviews: DataFrame) -> DataFrame:
    """One rounded review score per order id present in the raw reviews."""
    return rollup_parsed_reviews(parse_reviews(reviews))
