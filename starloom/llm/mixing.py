"""Mixing document sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than
max_epochs times what it has. What the clamped sources cannot take is shared
among the others by weight, again and again, until no source is above its
limit. In order of limit / weight that fixed point is one cumulative sum.

A source that needs 2.4 times its words gives every document twice, and a
seeded choice of documents with 0.4 times its words once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Documents of a source are split by the top bits of their draw, so that only one slice is ever sorted.
_SLICE_BITS = 12
_DRAW_BITS = 63


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1)


def targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
            share: float = 1.0) -> DataFrame:
    """Add `target`, the words to take from each source, to rows of source and source_size.

    Sources in code point order, null last, take the weights in turn. The
    targets add up to share times all words, or to all limits if those are
    less. There is one row per source, which is all that one task sorts.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_epochs)))
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    wanted = F.sum("source_size").over(everywhere) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (limits.withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def plan(sizes: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
         max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: source_size, target, whole repetitions and the draw up to which documents come once more.

    sizes has doc_id, source and size. The extra documents are taken in order
    of their draw until their words are as near the target as whole documents allow.
    """
    drawn = sizes.withColumn("draw", _draw(seed)).withColumn(
        "slice", F.shiftright("draw", _DRAW_BITS - _SLICE_BITS))
    slices = stored(drawn.groupBy("source", "slice").agg(F.sum("size").alias("size")), "source-slices")
    sources = targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = stored(sources.withColumn("whole", F.floor(rate)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")

    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    same_source = slices["source"].eqNullSafe(sources["source"])
    last_slices = (slices.withColumn("before", F.coalesce(F.sum("size").over(up_to), F.lit(0)))
                   .join(sources, same_source)
                   .filter(F.col("before") <= F.col("extra"))
                   .groupBy(slices["source"]).agg(
                       F.max_by(F.struct("slice", "before", "extra"), "slice").alias("last"))
                   .select(F.col("source").alias("last_source"), "last.*"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    inside = (drawn.join(last_slices.withColumnRenamed("slice", "last_slice"),
                         F.col("source").eqNullSafe(F.col("last_source")) & (F.col("slice") == F.col("last_slice")))
              .withColumn("middle", F.col("before") + reached - F.col("size") / 2)
              .filter(F.col("middle") <= F.col("extra"))
              .groupBy("source").agg(F.max("draw").alias("draw")))
    first_of_slice = last_slices.select(
        F.col("last_source").alias("source"), (F.shiftleft("slice", _DRAW_BITS - _SLICE_BITS) - 1).alias("draw"))
    cuts = first_of_slice.unionByName(inside).groupBy("source").agg(F.max("draw").alias("last_draw"))
    return stored(sources.join(cuts.withColumnRenamed("source", "cut_source"),
                               F.col("source").eqNullSafe(F.col("cut_source")), "left")
                  .select("source", "source_size", "target", "whole",
                          F.coalesce("last_draw", F.lit(-1)).alias("last_draw")), "mixing-plan")


def _repeats(seed: int) -> Column:
    return F.col("whole") + (_draw(seed) <= F.col("last_draw")).cast("long")


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
        max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words that the mix takes from every document, repeats counted.

    docs needs doc_id, text and source; other columns are ignored. Null is a
    source like any other, and a null text has no words. Rows that repeat a
    doc_id are drawn together. Returns doc_id, size, source_size, target and
    taken; the same seed gives the same result. An empty table gives an empty one.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = plan(sizes, seed, weights, max_epochs)
    return (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _repeats(seed)).alias("taken"),
                    sizes["source"]))


def mixed_documents(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
                    max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    Documents without words weigh nothing and come as often as their source's others.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = plan(sizes, seed, weights, max_epochs).withColumnRenamed("source", "plan_source")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("document", F.explode(F.array_repeat(F.lit(0), _repeats(seed).cast("int"))))
            .select("document.*"))
