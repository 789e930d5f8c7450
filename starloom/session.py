"""Session settings and the shared folder for materialised intermediates.

Jobs that must cut lineage, keep a warehouse or a streaming checkpoint write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs. Adaptive execution
# re-plans joins from measured sizes, coalesces small shuffle partitions and
# splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-key streaming state (order dimension, live counts) lives in RocksDB
    # on executor disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def initial_shuffle_partitions(shuffle_bytes: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partition count for an expected shuffle size, so that
    adaptive execution starts from partitions of about ``target_bytes`` and
    only coalesces (for example 20 TB of shuffled lines -> 81,920)."""
    return max(1, -(-shuffle_bytes // target_bytes))


class SharedFolderNotSet(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Read from ``spark.checkpoint.dir``; if only the SparkContext has one set,
    that is used. Raises when neither is set: callers (for example tests) set
    their own folder explicitly in that case.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ctx = spark.sparkContext.getCheckpointDir()
        if ctx:
            root = ctx.rsplit("/", 1)[0]
    if not root:
        raise SharedFolderNotSet(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"
