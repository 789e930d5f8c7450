"""Bloom filters of bounded size as small DataFrames, built and probed with SQL functions.

A filter holds one row per non-zero 64-bit word. It never has more than
MAX_BITS / 64 rows of 16 bytes (32 MB), so it can be broadcast whatever the
size of the data. Beyond that size it only lets more rows through; whoever
probes it must treat a hit as "perhaps".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27


def bits_for(rows: int, bits_per_row: int = 16) -> int:
    """Filter size for so many keys: a power of two between 2 ** 16 and MAX_BITS."""
    return min(MAX_BITS, 1 << max(16, (rows * bits_per_row - 1).bit_length()))


def _position(key: Column, bits: int, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(bits - 1))


def build(rows: DataFrame, key: Column, bits: int, seed: int = 0, least: int = 1) -> DataFrame:
    """Filter of the keys whose bit is hit by at least `least` rows.

    Counts per bit are summed before the shuffle, so a key that a third of all
    rows share costs one row per task.
    """
    hits = rows.groupBy(_position(key, bits, seed).alias("position")).agg(F.count("*").alias("hits"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("position") % 64).cast("int"))
    return (hits.filter(F.col("hits") >= least)
            .groupBy(F.floor(F.col("position") / 64).alias("bloom_word"))
            .agg(F.bit_or(bit).alias("bloom_bits")))


def perhaps(rows: DataFrame, key: Column, words: DataFrame, bits: int, seed: int = 0) -> DataFrame:
    """rows as column `row`, with a boolean `perhaps`: false only where the key is not in the filter."""
    position = _position(key, bits, seed)
    tagged = rows.select(F.struct("*").alias("row"), position.alias("position"))
    found = tagged.join(F.broadcast(words), F.floor(F.col("position") / 64) == F.col("bloom_word"), "left")
    hit = F.bit_get(F.col("bloom_bits"), (F.col("position") % 64).cast("int")) == 1
    return found.select("row", F.coalesce(hit, F.lit(False)).alias("perhaps"))
