"""Mines hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors are stored in blocks along a Hilbert curve, one label per block, so
that a block's rows lie close together. Beside each block stand the least and
greatest value of every dimension. From these alone follow bounds on the score
of any anchor with any row of the block, and so which blocks an anchor's
windows of scores must read; no other block is.

Anchors are searched in groups that lie together on the curve. A task holds
one group and the rows of a few blocks, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

SCALE = 256
BLOCK_ROWS = 256
#: Rows, anchors and blocks that meet in one task.
TASK_ROWS = 8192
TASK_ANCHORS = 32768
TASK_ZONES = 16384
_CURVE_BITS = 4
_SCORES_AT_ONCE = 1 << 21
_BLOCKS = ("block long, part int, label long, n int, low binary, high binary, ids binary, vectors binary, "
           "anchors array<int>")
_LONG = np.iinfo(np.int64)


def curve_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along the Hilbert curve of rows of whole numbers below 2 ** bits; they sort as bytes.

    Cells are turned and mirrored bit by bit into the curve's own frame and
    then put into Gray code (J. Skilling, Programming the Hilbert curve, 2004).
    """
    axes = cells.T.astype(np.uint32)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        lower = np.uint32(bit - 1)
        for axis in axes:
            mirrored = (axis & bit) != 0
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(mirrored, lower, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(axes[-1] & bit, bit - 1, 0).astype(np.uint32)
    axes ^= turned
    digits = np.stack([(axes >> b) & 1 for b in range(bits - 1, -1, -1)])  # bit, dimension, row
    return [row.tobytes() for row in np.packbits(digits.reshape(-1, len(cells)).T.astype(np.uint8), axis=1)]


def _matrix(blobs: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype="<f8").reshape(-1, width)


def _placed(width: int, low: float, high: float) -> Callable:
    """Vectors as bytes of equal width, with their places on the curve."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.zeros((len(frame), width))
            for row, vector in zip(values, frame.pop("values"), strict=True):
                row[: len(vector)] = vector
            cells = (values / 2 - low / 2) / max(high / 2 - low / 2, 0.5) * (2**_CURVE_BITS - 1)
            yield frame.assign(vector=[row.tobytes() for row in values], place=curve_places(cells, _CURVE_BITS))

    return place


def _blocks(width: int) -> Callable:
    """Rows in order as blocks of one label; a row equal to the one before it is left out."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, last = TaskContext.get().partitionId(), 0, None
        held: list = []

        def block() -> pd.DataFrame:
            values = _matrix([row.vector for row in held], width)
            return pd.DataFrame({
                "block": [(part << 32) + number], "part": [part], "label": [held[0].label], "n": [len(held)],
                "low": [values.min(axis=0).tobytes()], "high": [values.max(axis=0).tobytes()],
                "ids": [np.array([row.vec_id for row in held], dtype="<i8").tobytes()], "vectors": [values.tobytes()],
                "anchors": [[i for i, row in enumerate(held) if row.is_anchor]]})

        for frame in frames:
            for row in frame.itertuples(index=False):
                if row == last:
                    continue
                if held and (len(held) == BLOCK_ROWS or held[0].label != row.label):
                    yield block()
                    number, held = number + 1, []
                held.append(row)
                last = row
        if held:
            yield block()

    return build


def _grouped_anchors(blocks: DataFrame, width: int) -> DataFrame:
    """The anchors of all blocks, in groups of neighbours that fit a task."""

    def take(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                at = np.asarray(row.anchors, dtype=np.int64)
                vectors = np.frombuffer(row.vectors, dtype="<f8").reshape(-1, width)
                yield pd.DataFrame({"anchor": row.block * BLOCK_ROWS + at, "part": row.part, "label": row.label,
                                    "anchor_id": np.frombuffer(row.ids, dtype="<i8")[at],
                                    "vector": [vectors[i].tobytes() for i in at]})

    n_anchors, parts = blocks.agg(F.sum(F.size("anchors")), F.max("part") + 1).first()
    parts = parts or 1
    groups = (n_anchors or 0) // TASK_ANCHORS + 1
    splits = -(-groups // parts)
    group = F.floor(F.col("part") * min(groups, parts) / parts) * splits + F.pmod(F.xxhash64("anchor"), F.lit(splits))
    return (blocks.filter(F.size("anchors") > 0).select("block", "part", "label", "ids", "vectors", "anchors")
            .mapInPandas(take, "anchor long, part int, label long, anchor_id long, vector binary")
            .select("anchor", "label", "anchor_id", "vector", group.cast("long").alias("anchor_group")))


def _exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether sums of products are whole numbers that doubles hold exactly."""
    return a.shape[1] * float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) < 2**53


def _windows(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(anchors["least"].to_numpy()), np.stack(anchors["most"].to_numpy())


def _chosen_blocks(width: int, same_label: bool, k: int) -> Callable:
    """Which blocks may hold one of the k best rows of any window of a group of anchors."""

    def choose(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or zones.empty:
            return pd.DataFrame({"anchor_group": [], "block": []}, dtype="int64")
        vectors, low, high = (_matrix(c, width) for c in (anchors["vector"], zones["low"], zones["high"]))
        least, most = _windows(anchors)
        needed = np.zeros(len(zones), dtype=bool)
        if not (_exact(vectors, low) and _exact(vectors, high)):
            needed[:] = True
        for first in range(0, 0 if needed.all() else len(anchors), 128):
            here = slice(first, first + 128)
            above, below = np.maximum(vectors[here], 0), np.minimum(vectors[here], 0)
            top, bottom = above @ high.T + below @ low.T, above @ low.T + below @ high.T
            fits = (anchors["label"].to_numpy()[here, None] == zones["label"].to_numpy()) == same_label
            for lo, hi in zip(least[here].T[..., None], most[here].T[..., None], strict=True):
                # Blocks that lie in the window as a whole promise rows; with enough of them, lower blocks can't matter.
                floor = np.where(fits & (bottom >= lo) & (top <= hi), bottom, -np.inf)
                order = np.argsort(-floor, axis=1)
                promised = np.cumsum(zones["n"].to_numpy()[order], axis=1) > k  # one may be the anchor itself
                enough = np.where(promised.any(axis=1), promised.argmax(axis=1), len(zones) - 1)
                reached = np.take_along_axis(np.take_along_axis(floor, order, 1), enough[:, None], 1)
                reached[~promised.any(axis=1)] = -np.inf
                needed |= (fits & (top >= np.maximum(lo, reached)) & (bottom <= hi) & (lo <= hi)).any(axis=0)
        return pd.DataFrame({"anchor_group": anchors["anchor_group"].iloc[0], "block": zones["block"][needed]})

    return choose


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if _exact(a, b):
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, _LONG.min + 1, _LONG.max).astype(np.int64)


def _best_rows(width: int, same_label: bool, k: int) -> Callable:
    """The k best rows in each window of each anchor, ties to the smaller id."""

    def search(anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor": [], "nth": [], "vec_id": [], "score": []}, dtype="int64")]
        if anchors.empty or blocks.empty:
            return found[0]
        vectors, rows = _matrix(anchors["vector"], width), _matrix(blocks["vectors"], width)
        ids, labels = np.frombuffer(b"".join(blocks["ids"]), dtype="<i8"), np.repeat(blocks["label"], blocks["n"]).to_numpy()
        least, most = _windows(anchors)
        step = max(1, _SCORES_AT_ONCE // len(rows))
        for first in range(0, len(anchors), step):
            here = slice(first, first + step)
            scores = _scores(vectors[here], rows)
            fits = ((anchors["label"].to_numpy()[here, None] == labels) == same_label) & (
                anchors["anchor_id"].to_numpy()[here, None] != ids)
            for nth, (lo, hi) in enumerate(zip(least[here].T[..., None], most[here].T[..., None], strict=True)):
                inside = np.where(fits & (scores >= lo) & (scores <= hi), scores, _LONG.min)
                if k < len(ids):
                    inside[inside < np.partition(inside, -k, axis=1)[:, -k, None]] = _LONG.min
                anchor, row = np.nonzero(inside != _LONG.min)
                order = np.lexsort((ids[row], -scores[anchor, row], anchor))
                anchor, row = anchor[order], row[order]
                place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
                anchor, row = anchor[place < k], row[place < k]
                found.append(pd.DataFrame({"anchor": anchors["anchor"].to_numpy()[here][anchor], "nth": nth,
                                           "vec_id": ids[row], "score": scores[anchor, row]}))
        return pd.concat(found)

    return search


def _search(anchors: DataFrame, blocks: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows of each window: anchor, nth (the window), rank, vec_id and score."""
    n_blocks, n_rows = blocks.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    groups = anchors.agg(F.coalesce(F.max("anchor_group"), F.lit(0))).first()[0] + 1

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(parts)).cast("long")

    shards, pieces = n_blocks // TASK_ZONES + 1, n_rows // TASK_ROWS + 1
    zones = blocks.select("block", "label", "n", "low", "high", dealt(shards).alias("shard"),
                          every(groups).alias("anchor_group"))
    chosen = stored(anchors.withColumn("shard", every(shards)).groupBy("anchor_group", "shard")
                    .cogroup(zones.groupBy("anchor_group", "shard"))
                    .applyInPandas(_chosen_blocks(width, same_label, k), "anchor_group long, block long")
                    .withColumn("piece", dealt(pieces)), "chosen-blocks")
    read = chosen.join(blocks.select("block", "label", "n", "ids", "vectors"), "block")
    searched = anchors.join(chosen.groupBy("anchor_group", F.col("piece").alias("piece")).count(), "anchor_group")
    lists = searched.groupBy("anchor_group", "piece").cogroup(read.groupBy("anchor_group", "piece")).applyInPandas(
        _best_rows(width, same_label, k), "anchor long, nth int, vec_id long, score long")
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that reach least_percent of the positive's score.

    vectors needs vec_id, label and embedding; other columns are ignored.
    Components are scaled by 256 and rounded down, and a score is the inner
    product. An anchor's positives are the best other rows of its label; its
    negatives score no higher than the positive. Ties go to the smaller vec_id.

    Rows whose id, label or vector is null, or whose vector holds a null or
    non-finite component, take no part. Rows that repeat count once; rows that
    share only their vec_id are rows of their own, but never each other's
    positives or negatives. A shorter vector counts as if it ended in zeros, and a score
    beyond the range of a long is set to its limit.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; no row where nothing lies in the window.
    """
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), value.alias("values"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "labelled-vectors")
    width, low, high = rows.agg(F.max(F.size("values")), F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    width = width or 1
    order = ["label", "place", "vec_id"]
    blocks = stored(rows.mapInPandas(_placed(width, low or 0, high or 0),
                                     "vec_id long, label long, is_anchor boolean, vector binary, place binary")
                    .repartitionByRange(*order).sortWithinPartitions(*order, "vector", "is_anchor")
                    .mapInPandas(_blocks(width), _BLOCKS), "vector-blocks")
    anchors = stored(_grouped_anchors(blocks, width), "anchors")

    anything = {"least": F.array(F.lit(_LONG.min)), "most": F.array(F.lit(_LONG.max))}
    best = stored(_search(anchors.withColumns(anything), blocks, width, True, positives), "positives")
    scores = F.collect_list(F.struct("rank", "score"))
    limits = best.groupBy("anchor").agg(F.array_sort(scores)["score"].alias("most"))
    most = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("most", i))
    least = F.transform("most", lambda p: F.ceil(p.cast("decimal(20, 0)") * least_percent / 100).cast("long"))
    windows = stored(anchors.join(limits.withColumn("most", most), "anchor").withColumn("least", F.transform(
        least, lambda x: F.coalesce(x, F.lit(_LONG.max)))).withColumn("most", F.transform(
            "most", lambda x: F.coalesce(x, F.lit(_LONG.min)))), "negative-windows")
    found = _search(windows, blocks, width, False, negatives)
    wanted = best.select("anchor", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (found.join(wanted, ["anchor", "nth"]).join(anchors.select("anchor", "anchor_id"), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
