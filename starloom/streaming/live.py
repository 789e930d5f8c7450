"""Structured Streaming jobs over arriving raw records.

Records may arrive in any order and in any batching; every job's final
result equals the batch definition over all records that arrived. Progress
is checkpointed by Spark; each micro-batch's output lands in a
:class:`~starloom.streaming.store.BatchStore` under its batch id, so a
restart after a stop resumes from the checkpoint with no lost or doubled
rows.

Two patterns are used:

* **Stateful aggregation in update mode.** The order dimension, live hourly
  order counts, live daily revenue and daily review scores keep their
  per-key state in Spark's state store and emit only changed keys per batch;
  hourly counts are then adjusted by per-hour count changes.
* **Recompute affected keys.** The order-item fact depends on four streams;
  each batch stores the new raw records (bucketed by order id) and rebuilds
  the fact rows of the orders it touched from their buckets only; those rows
  then replace the stored rows of the same orders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions.cleaning import hour_start, parse_money, parse_number, parse_timestamp
from starloom.operators.dedup import drop_missing_keys, keep_first
from starloom.plans import star
from starloom.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES, WAREHOUSE_SCHEMAS
from starloom.sources.files import write_once
from starloom.streaming.store import BATCH, BatchStore


def record_stream(spark: SparkSession, path: str, kind: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records of one kind arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[kind])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _source(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{RAW_TABLE_NAMES[kind]}"


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query whose micro-batches go to ``sink``.

    By default it processes everything available and stops; pass
    ``available_now=False`` and a ``processing_time`` to keep it running.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ---------------------------------------------------------------------------
# Order dimension kept current by upsert


def orders_dimension_query(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """Keep, per order id, the lowest-numbered record seen so far.

    The per-order state lives in the state store; each batch upserts the
    orders whose kept record changed.
    """
    stream = record_stream(spark, _source(source_root, "orders"), "orders", max_files_per_trigger)
    first = keep_first(drop_missing_keys(stream, ["order_id"]), ["order_id"])
    store = BatchStore(spark, target, RAW_SCHEMAS["orders"])
    return start(first, store.write, checkpoint, **kw)


def current_orders_dimension(spark: SparkSession, target: str) -> DataFrame:
    """The order dimension as stored: one parsed row per order id."""
    rows = BatchStore(spark, target, RAW_SCHEMAS["orders"]).batches().drop(BATCH)
    return star.dim_orders_context(rows)


def orders_stream_ingest(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(orders_dimension_query(spark, source_root, target, checkpoint,
                                               max_files_per_trigger))
    return current_orders_dimension(spark, target)


# ---------------------------------------------------------------------------
# Live orders per purchase hour

_PURCHASES = StructType([
    StructField("order_id", StringType()),
    StructField("order_purchase_timestamp", StringType()),
    StructField("row_no", LongType()),
])


_HOUR_DELTAS = StructType([
    StructField("hour", TimestampNTZType()),
    StructField("delta", LongType()),
])


class HourlyOrderCounts:
    """Orders per purchase hour, updated batch by batch.

    Each batch receives the orders whose lowest-numbered record changed. Their
    previous record is looked up in the order store (only the buckets they
    hash to, only earlier batches, so a replayed batch computes the same
    thing), and the batch stores one count change per hour: -1 where an order
    leaves an hour, +1 where it enters one.
    """

    def __init__(self, spark: SparkSession, target: str, buckets: int = 32):
        root = target.rstrip("/")
        self.orders = BatchStore(spark, f"{root}/orders", _PURCHASES, bucket_by="order_id",
                                 buckets=buckets)
        self.deltas = BatchStore(spark, f"{root}/hour_deltas", _HOUR_DELTAS)

    @staticmethod
    def _hour(col: str):
        ts = parse_timestamp(col)
        return F.when(ts.isNotNull(), hour_start(ts))

    def merge_batch(self, changed: DataFrame, batch_id: int) -> None:
        # The changed orders are stored first and read back from their own
        # attempt folder, which gives later steps a plain, re-readable input.
        attempt = self.orders.write(changed, batch_id)
        spark = self.orders.spark
        changed = spark.read.schema(self.orders.schema).parquet(attempt)
        keys = changed.select("order_id")
        # At most ``buckets`` values, so this list is small by construction.
        buckets = [r[0] for r in keys.select(self.orders.bucket_of("order_id").alias("b"))
                   .distinct().collect()]
        earlier = self.orders.batches(buckets, before=batch_id) \
            .join(keys, "order_id", "left_semi") \
            .withColumn("_newest_first", -F.col(BATCH))
        previous = keep_first(earlier, ["order_id"], order="_newest_first")
        leaving = previous.select(self._hour("order_purchase_timestamp").alias("hour"),
                                  F.lit(-1).cast("bigint").alias("delta"))
        entering = changed.select(self._hour("order_purchase_timestamp").alias("hour"),
                                  F.lit(1).cast("bigint").alias("delta"))
        moves = leaving.unionByName(entering).filter(F.col("hour").isNotNull()) \
            .groupBy("hour").agg(F.sum("delta").alias("delta")) \
            .filter(F.col("delta") != 0)
        self.deltas.write(moves, batch_id)

    def current(self) -> DataFrame:
        """Orders per hour as of the last stored batch."""
        return self.deltas.batches().groupBy("hour").agg(F.sum("delta").alias("orders")) \
            .filter(F.col("orders") > 0)


def orders_per_hour_query(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """Track each order's lowest-numbered record (state store), whose
    purchase hour is where the order counts; a late lower-numbered record
    moves the order to its own hour."""
    stream = record_stream(spark, _source(source_root, "orders"), "orders", max_files_per_trigger)
    first = keep_first(
        drop_missing_keys(stream.select("order_id", "order_purchase_timestamp", "row_no"),
                          ["order_id"]), ["order_id"])
    return start(first, HourlyOrderCounts(spark, target).merge_batch, checkpoint, **kw)


def current_orders_per_hour(spark: SparkSession, target: str) -> DataFrame:
    return HourlyOrderCounts(spark, target).current()


def realtime_orders_per_hour(spark: SparkSession, source_root: str, target: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(orders_per_hour_query(spark, source_root, target, checkpoint,
                                              max_files_per_trigger))
    return current_orders_per_hour(spark, target)


# ---------------------------------------------------------------------------
# Live revenue per purchase day (orders joined with payments)

_ORDER_REVENUE = StructType([
    StructField("order_id", StringType()),
    StructField("purchase", StringType()),
    StructField("order_records", LongType()),
    StructField("payment_rows", LongType()),
    StructField("paid", DecimalType(28, 2)),
])


def revenue_by_day_query(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """One stateful aggregation per order over both streams: the purchase
    time of its lowest-numbered order record and the sum of all its payment
    rows, whichever arrives first."""
    orders = record_stream(spark, _source(source_root, "orders"), "orders", max_files_per_trigger) \
        .select("order_id", "row_no", F.col("order_purchase_timestamp").alias("purchase"),
                F.lit(None).cast("decimal(18,2)").alias("value"), F.lit(True).alias("is_order"))
    payments = record_stream(spark, _source(source_root, "payments"), "payments",
                             max_files_per_trigger) \
        .select("order_id", "row_no", F.lit(None).cast("string").alias("purchase"),
                parse_money("payment_value").alias("value"), F.lit(False).alias("is_order"))
    both = drop_missing_keys(orders.unionByName(payments), ["order_id"])
    per_order = both.groupBy("order_id").agg(
        F.min_by("purchase", F.struct(~F.col("is_order"), F.col("row_no"))).alias("purchase"),
        F.count(F.when(F.col("is_order"), 1)).alias("order_records"),
        F.count(F.when(~F.col("is_order"), 1)).alias("payment_rows"),
        F.sum("value").cast("decimal(28,2)").alias("paid"),
    )
    return start(per_order, BatchStore(spark, target, _ORDER_REVENUE).write, checkpoint, **kw)


def current_revenue_by_day(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchStore(spark, target, _ORDER_REVENUE).latest(["order_id"])
    ts = parse_timestamp("purchase")
    matched = rows.filter((F.col("order_records") > 0) & (F.col("payment_rows") > 0)
                          & ts.isNotNull())
    return matched.groupBy(ts.cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("paid", F.lit(0).cast("decimal(28,2)"))).cast("decimal(28,2)")
        .alias("revenue"),
    )


def realtime_revenue_by_day(spark: SparkSession, source_root: str, target: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(revenue_by_day_query(spark, source_root, target, checkpoint,
                                             max_files_per_trigger))
    return current_revenue_by_day(spark, target)


# ---------------------------------------------------------------------------
# Daily review count and mean raw score

_DAILY_SCORES = StructType([
    StructField("day", DateType()),
    StructField("reviews", LongType()),
    StructField("score_sum", DoubleType()),
])


def review_daily_query(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """Drop re-sent copies by record number (stateful de-duplication), then
    keep a running count and score sum per creation day."""
    stream = record_stream(spark, _source(source_root, "reviews"), "reviews", max_files_per_trigger)
    records = stream.select("row_no", "review_score", "review_creation_date") \
        .dropDuplicates(["row_no"])
    scored = records.select(parse_number("review_score").alias("score"),
                            parse_timestamp("review_creation_date").alias("created")) \
        .filter(F.col("score").isNotNull() & F.col("created").isNotNull())
    daily = scored.groupBy(F.col("created").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("score_sum"))
    return start(daily, BatchStore(spark, target, _DAILY_SCORES).write, checkpoint, **kw)


def current_review_daily_score(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchStore(spark, target, _DAILY_SCORES).latest(["day"])
    return rows.select("day", "reviews", (F.col("score_sum") / F.col("reviews")).alias("avg_score"))


def review_stream_daily_score(spark: SparkSession, source_root: str, target: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(review_daily_query(spark, source_root, target, checkpoint,
                                           max_files_per_trigger))
    return current_review_daily_score(spark, target)


# ---------------------------------------------------------------------------
# Order-item fact maintained from four streams

FACT_KINDS = ("lines", "orders", "payments", "reviews")


class FactStores:
    """Raw-record stores of the four streams and the merged fact store.

    Record stores are bucketed by order id, so rebuilding the orders a batch
    touched reads only the buckets those orders hash to.
    """

    def __init__(self, spark: SparkSession, target: str, buckets: int = 32):
        root = target.rstrip("/")
        self.records = {k: BatchStore(spark, f"{root}/records/{k}", RAW_SCHEMAS[k],
                                      bucket_by="order_id", buckets=buckets)
                        for k in FACT_KINDS}
        fact_schema = WAREHOUSE_SCHEMAS["fact_order_items"]
        self.fact = BatchStore(spark, f"{root}/fact", fact_schema)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch's records, then rebuild and replace the fact rows
        of every order the batch touched.

        The batch's own records are all needed, so only those of earlier
        batches are searched for touched orders.
        """
        spark, batch = self.fact.spark, batch.persist()
        try:
            stored = {kind: self.records[kind].write(batch.filter(F.col("_kind") == kind), batch_id)
                      for kind in FACT_KINDS}
        finally:
            batch.unpersist()
        current = {kind: spark.read.schema(self.records[kind].schema).parquet(path).select(self.records[kind].schema.names)
                   for kind, path in stored.items()}
        if batch_id > 0:
            ids = reduce(DataFrame.unionByName, (rows.select("order_id") for rows in current.values()))
            touched = write_once(drop_missing_keys(ids, ["order_id"]).distinct(), "touched-orders")
            # At most as many values as there are buckets, so this list is small by construction.
            buckets = [r[0] for r in touched.select(self.records["lines"].bucket_of("order_id")).distinct().collect()]
            current = {kind: rows.unionByName(self.records[kind].batches(buckets, before=batch_id).drop(BATCH)
                                              .join(touched, "order_id", "left_semi"))
                       for kind, rows in current.items()}
        self.fact.write(star.fact_from(current, keep_context=False), batch_id)

    def current_fact(self) -> DataFrame:
        """Per order, the fact rows of the latest batch that rebuilt it."""
        rows = self.fact.batches()
        newest = rows.groupBy("order_id").agg(F.max(BATCH).alias("_newest"))
        joined = rows.join(newest, "order_id").filter(F.col(BATCH) == F.col("_newest"))
        return star.conform(joined, "fact_order_items")


def fact_query(spark: SparkSession, source_root: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """One query over the union of the four record streams, each record
    tagged with its kind."""
    streams = [
        record_stream(spark, _source(source_root, k), k, max_files_per_trigger)
        .withColumn("_kind", F.lit(k)) for k in FACT_KINDS
    ]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    stores = FactStores(spark, target)
    return start(union, stores.merge_batch, checkpoint, output_mode="append", **kw)


def fact_stream_upsert(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(fact_query(spark, source_root, target, checkpoint, max_files_per_trigger))
    return FactStores(spark, target).current_fact()
