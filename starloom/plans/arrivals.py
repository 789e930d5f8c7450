"""Analyses that follow the order in which raw records arrive (``row_no``)
and the review timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import parse_number, parse_timestamp, seconds_between
from starloom.plans.star import num_sql, ts_sql

# Records per block of arrival numbers when computing running maxima.
ARRIVAL_BLOCK = 1 << 16


def late_order_arrivals(orders: DataFrame, tolerance_seconds: int = 86400,
                        block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Order records that arrive more than ``tolerance_seconds`` behind the
    newest purchase time already seen.

    Arrival order is ``row_no``; re-sent copies are one record; only records
    whose purchase time parses count. A record's mark is the latest purchase
    time among earlier records minus the tolerance; it is late when its own
    purchase time is before the mark.

    The running maximum is computed without a global sort: records are cut
    into blocks of consecutive arrival numbers, each block's maximum is
    combined into a prefix maximum over the (small) table of blocks, and a
    window inside each block (at most ``block`` records) finishes the job.
    """
    recs = orders.select(
        "row_no", "order_id", parse_timestamp("order_purchase_timestamp").alias("ts")
    ).filter(F.col("ts").isNotNull()).distinct()
    recs = recs.withColumn("block", F.floor(F.col("row_no") / F.lit(block)).cast("bigint"))
    block_max = recs.groupBy("block").agg(F.max("ts").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("block", F.max("block_max").over(before).alias("prior_max"))
    inside = Window.partitionBy("block").orderBy("row_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    running = recs.withColumn("inside_max", F.max("ts").over(inside)) \
        .join(prior, "block")
    newest = F.greatest("inside_max", "prior_max")
    mark = newest - F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    flagged = running.withColumn("mark", mark).filter(F.col("ts") < F.col("mark"))
    return flagged.select(
        "row_no", "order_id", F.col("ts").alias("order_purchase_timestamp"),
        seconds_between("mark", "ts").alias("lateness_seconds"),
    )


def review_records(reviews: DataFrame) -> DataFrame:
    """Distinct review records (one per ``row_no``) with parsed score and dates."""
    recs = reviews.select("row_no", "order_id", "review_score", "review_creation_date",
                          "review_answer_timestamp").distinct()
    return recs.select(
        "row_no", "order_id",
        parse_number("review_score").alias("score"),
        parse_timestamp("review_creation_date").alias("created"),
        parse_timestamp("review_answer_timestamp").alias("answered"),
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per whole score 1-5: reviews and mean hours from creation to answer
    (negative gaps kept)."""
    recs = review_records(reviews).filter(
        F.col("score").isin(1.0, 2.0, 3.0, 4.0, 5.0)
        & F.col("created").isNotNull() & F.col("answered").isNotNull())
    return recs.groupBy(F.col("score").cast("bigint").alias("review_score")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(seconds_between("answered", "created") / F.lit(3600.0)).alias("avg_response_hours"),
    )


def review_daily_score(reviews: DataFrame) -> DataFrame:
    """Per review creation date: reviews with a numeric score and their mean."""
    recs = review_records(reviews).filter(F.col("score").isNotNull() & F.col("created").isNotNull())
    return recs.groupBy(F.col("created").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

LATE_ORDER_ARRIVALS_SQL = (
    "WITH r AS (SELECT DISTINCT row_no, order_id, "
    f"{ts_sql('order_purchase_timestamp')} AS ts FROM shop_orders), "
    "m AS (SELECT *, max(ts) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND "
    "1 PRECEDING) - INTERVAL 1 DAY AS mark FROM r WHERE ts IS NOT NULL) "
    "SELECT row_no, order_id, ts AS order_purchase_timestamp, "
    "CAST(epoch(mark - ts) AS BIGINT) AS lateness_seconds FROM m WHERE ts < mark"
)

REVIEW_RESPONSE_TIME_SQL = (
    "WITH r AS (SELECT DISTINCT row_no, review_score, review_creation_date, "
    "review_answer_timestamp FROM order_reviews), p AS (SELECT "
    f"{num_sql('review_score')} AS score, {ts_sql('review_creation_date')} AS c, "
    f"{ts_sql('review_answer_timestamp')} AS a FROM r) "
    "SELECT CAST(score AS BIGINT) AS review_score, CAST(count(*) AS BIGINT) AS reviews, "
    "avg(epoch(a - c) / 3600.0)::DOUBLE AS avg_response_hours FROM p "
    "WHERE score IN (1, 2, 3, 4, 5) AND c IS NOT NULL AND a IS NOT NULL GROUP BY 1"
)

REVIEW_DAILY_SCORE_SQL = (
    "WITH r AS (SELECT DISTINCT row_no, review_score, review_creation_date FROM order_reviews), "
    f"p AS (SELECT {num_sql('review_score')} AS score, "
    f"{ts_sql('review_creation_date')} AS c FROM r) "
    "SELECT CAST(c AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews, "
    "avg(score)::DOUBLE AS avg_score FROM p WHERE score IS NOT NULL AND c IS NOT NULL GROUP BY 1"
)
