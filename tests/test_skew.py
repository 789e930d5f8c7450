"""A key holding a third of the rows is spread over tasks and joins exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.skew import hot_keys, join_splitting_hot_keys


def _skewed(spark):
    # made-up rows: key 'hot' holds a third of the left side
    left = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("k"),
        F.col("id").alias("v"))
    left = left.unionByName(spark.createDataFrame([(None, -1)], "k string, v long"))
    right = spark.range(400).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"),
                                    (F.col("id") * 10).alias("w"))
    right = right.unionByName(spark.createDataFrame([("hot", 7)], "k string, w long"))
    return left, right


def test_hot_key_is_found(spark):
    left, _ = _skewed(spark)
    assert [r.k for r in hot_keys(left, ["k"], hot_share=0.1, sample_fraction=0.2).collect()] == ["hot"]


def test_spread_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = left.join(right, "k", how)
        spread = join_splitting_hot_keys(left, right, "k", how, hot_share=0.1, sample_fraction=0.2)
        assert sorted(map(tuple, spread.select(plain.columns).collect()), key=str) == \
            sorted(map(tuple, plain.collect()), key=str), how


def test_hot_rows_are_not_shuffled_for_the_join(spark):
    left, right = _skewed(spark)
    out = join_splitting_hot_keys(left, right, "k", "inner", hot_share=0.1, sample_fraction=0.2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # the hot part joins a broadcast of the hot keys' right-hand rows
    assert plan.count("BroadcastHashJoin") >= 3
    assert out.filter(F.col("k") == "hot").count() == 3000
