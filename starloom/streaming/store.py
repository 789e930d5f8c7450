"""Merge-on-read storage for streaming results, on plain Parquet.

Each micro-batch writes its changed rows to a fresh folder
``batch_id=<id>/attempt=<uuid>`` and then records a commit marker. A batch
replayed after a restart writes a second attempt; readers use exactly one
committed attempt per batch id, so every batch counts once and nothing is
ever overwritten or deleted. Readers merge on read: per key, the row of the
latest batch wins (for keep-first tables this is also the lowest record
number, because a key's record number only ever goes down).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.operators.dedup import keep_first
from starloom.sources.files import read_parquet_if_present

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMITS = "_commits"
BUCKET = "bucket"
_COMMIT_SCHEMA = StructType([StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())])


class BatchStore:
    """One merge-on-read table under ``root``.

    With ``bucket_by``, rows are also filed under ``bucket=<n>`` (a hash of
    that column modulo ``buckets``) so readers interested in a few keys read
    only their buckets.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 bucket_by: str | None = None, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_by, self.buckets = bucket_by, buckets

    def bucket_of(self, col: str) -> Column:
        """The bucket of a key column's values."""
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets))

    def write(self, rows: DataFrame, batch_id: int) -> str:
        """Store one micro-batch's rows as a new attempt, commit it and
        return the attempt's folder."""
        attempt = uuid.uuid4().hex
        out = rows.select([f.name for f in self.schema.fields])
        path = f"{self.root}/{BATCH}={int(batch_id)}/{ATTEMPT}={attempt}"
        if self.bucket_by:
            out.withColumn(BUCKET, self.bucket_of(self.bucket_by)) \
                .write.partitionBy(BUCKET).parquet(path)
        else:
            out.write.parquet(path)
        marker = self.spark.createDataFrame([(int(batch_id), attempt)], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return path

    def batches(self, buckets: list[int] | None = None,
                before: int | None = None) -> DataFrame:
        """Every stored row of one committed attempt per batch, with
        ``batch_id``; with ``buckets``, only rows filed under those buckets;
        with ``before``, only batches numbered lower."""
        extra = [StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())]
        if self.bucket_by:
            extra.append(StructField(BUCKET, LongType()))
        full = StructType(self.schema.fields + extra)
        log = read_parquet_if_present(self.spark, f"{self.root}/{COMMITS}", _COMMIT_SCHEMA)
        rows = None if log is None else read_parquet_if_present(
            self.spark, f"{self.root}/{BATCH}=*", full, base_path=self.root)
        if rows is None:
            return self.spark.createDataFrame([], full).drop(ATTEMPT, BUCKET)
        if self.bucket_by and buckets is not None:
            rows = rows.filter(F.col(BUCKET).isin(*buckets))
        if before is not None:
            rows = rows.filter(F.col(BATCH) < F.lit(int(before)))
            log = log.filter(F.col(BATCH) < F.lit(int(before)))
        commits = log.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
        return rows.join(commits, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT, BUCKET)

    def latest(self, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest batch."""
        rows = self.batches().withColumn("_newest_first", -F.col(BATCH))
        return keep_first(rows, keys, order="_newest_first").drop("_newest_first", BATCH)
