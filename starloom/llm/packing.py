"""Packs token ids of documents into training sequences of a fixed length.

How to pack depends only on how many pieces there are of each length, at most
as many numbers as a sequence has tokens. From these counts alone a plan is
made: lengths whose sum with one, two or three others fills a sequence, or what
is left of one, exactly are used up first; the rest goes by best fit. The plan says which pieces of a
length, by their running number, go where, so pieces find their places without
being compared with each other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.storage import stored
from starloom.llm.token_files import WordEncoder

CAPACITY = 2048
#: Running numbers of pieces are sent to all tasks up to this many, and joined by a shuffle beyond.
SMALL_TABLE = 1 << 22
_RANK_BITS = 48

Pattern = tuple[tuple[int, int], ...]  # (length, times) in order


class _ExactSums:
    """Finds one, two or three lengths with a given sum among those left.

    Lengths only ever run out, so a search goes on where the last one for the
    same sum stopped, from the largest part down.
    """

    def __init__(self, left: list[int]):
        self.left = left
        self.largest: dict[tuple[int, int], int] = {}

    def find(self, total: int, parts: int) -> tuple[int, ...] | None:
        if parts == 1:
            return (total,) if self.left[total] else None
        first = self.largest.get((total, parts), total - 1)
        while first * parts >= total:
            if self.left[first]:
                rest = self.find(total - first, parts - 1)
                if rest and rest.count(first) < self.left[first]:
                    break
            first -= 1
        self.largest[total, parts] = first
        return (first, *rest) if first * parts >= total else None


def _full_sequence(sums: _ExactSums, length: int, capacity: int) -> list[int] | None:
    """Lengths that fill a sequence exactly, the given one first.

    Where up to three others can't do it, the longest that fits is added and
    the remaining gap is tried.
    """
    chosen, gap, longest = [length], capacity - length, length
    while gap:
        for parts in range(1, min(3, gap) + 1):
            others = sums.find(gap, parts)
            if others and all((*chosen, *others).count(x) <= sums.left[x] for x in others):
                return [*chosen, *others]
        longest = min(longest, gap)
        while longest and sums.left[longest] <= chosen.count(longest):
            longest -= 1
        if not longest:
            return None
        chosen.append(longest)
        gap -= longest
    return chosen


def _fill_exactly(left: list[int], capacity: int) -> Iterator[tuple[Pattern, int]]:
    """Takes combinations that fill a sequence from the lengths left, each as often as they last."""
    sums = _ExactSums(left)
    for length in range(capacity, 0, -1):
        while left[length] and (chosen := _full_sequence(sums, length, capacity)):
            uses = Counter(chosen)
            times = min(left[x] // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= times * n
            yield tuple(uses.items()), times


def _fit_best(left: list[int], capacity: int) -> Iterator[tuple[Pattern, int]]:
    """Longest first, each piece into the fullest sequence that has room for it."""
    room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g, same in room.items() if same and g >= length), default=None)
            pattern, sequences = room[gap].pop() if gap else ((), left[length])
            gap = gap or capacity
            times = min(gap // length, left[length])
            used = min(sequences, left[length] // times)
            room[gap - times * length].append(((*pattern, (length, times)), used))
            left[length] -= used * times
            if pattern and used < sequences:
                room[gap].append((pattern, sequences - used))
    for same in room.values():
        yield from same


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Contents of all sequences as patterns with their numbers, for so many pieces of each length."""
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    return [*_fill_exactly(left, capacity), *_fit_best(left, capacity)]


class _Places:
    """Sequence and offset of the n-th piece of a length, for whole columns."""

    def __init__(self, patterns: list[tuple[Pattern, int]]):
        taken: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for pattern, sequences in patterns:
            offset = 0
            for length, times in pattern:
                rows.append(((length << _RANK_BITS) + taken[length], sequence, times, offset))
                taken[length] += times * sequences
                offset += length * times
            sequence += sequences
        self.first, self.sequence, self.times, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T

    def __call__(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length = frame["length"].to_numpy(np.int64)
            key = (length << _RANK_BITS) + frame.pop("number").to_numpy()
            row = np.searchsorted(self.first, key, side="right") - 1
            nth = key - self.first[row]
            yield frame.assign(sequence_id=self.sequence[row] + nth // self.times[row],
                               offset=self.offset[row] + nth % self.times[row] * length)


def _cut(docs: DataFrame, definition: str, end_id: int, capacity: int, width: int) -> DataFrame:
    """Pieces of at most `capacity` ids of `width` bytes, numbered by length within each partition."""
    kind = f"<u{width}"
    end = np.array([end_id], dtype=kind).tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = WordEncoder(definition, kind), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"], strict=True):
                ids = encoder.encode(text or "") + end
                for piece, first in enumerate(range(0, len(ids), width * capacity)):
                    held = ids[first : first + width * capacity]
                    length = len(held) // width
                    rows.append((doc_id, piece, first // width, length, part, seen[length], held))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "part", "rank", "ids"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, part int, rank long, ids binary")


def write(docs: DataFrame, folder: str, definition: str, end_id: int, capacity: int = CAPACITY) -> None:
    """Write the token ids of all texts to a new folder as sequences of at most `capacity` ids.

    docs needs doc_id and text; other columns are ignored. definition is the
    tokenizer's JSON text. Every document gets end_id at its end, an empty or
    null text only that. Documents longer than a sequence are cut into full
    pieces and a last one; others stay whole. Rows with equal or null doc_id
    are documents of their own. A document is encoded as a whole, so its ids
    must fit a task's memory. An empty table gives no sequences.

    Each row is a sequence: sequence_id, width (bytes of an id, 2 where the
    vocabulary allows and 4 elsewhere), ids (little-endian unsigned integers)
    and pieces (offset, doc_id, piece, start, length) in order.
    """
    width = 2 if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else 4
    # Written once: the numbers given to pieces then hold, whichever tasks are run again.
    pieces = stored(_cut(docs, definition, end_id, capacity, width), "token-pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most one row per token of a sequence
    places = _Places(plan({row["length"]: row["n"] for row in lengths}, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= SMALL_TABLE:
        before = F.broadcast(before)
    fields = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    placed = (pieces.join(before, ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids", (F.col("rank") + F.col("before")).alias("number"))
              .mapInPandas(places, fields))
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    ids = F.aggregate("held", F.lit(b""), lambda all_ids, one: F.concat(all_ids, one["ids"]))
    (placed.groupBy("sequence_id").agg(held.alias("held"))
     .select("sequence_id", F.lit(width).alias("width"), ids.alias("ids"), F.transform("held", lambda one: one.dropFields("ids")).alias("pieces"))
     .write.option("compression", "zstd").parquet(folder))


def _widened(ids: pd.Series) -> pd.Series:
    return ids.map(lambda held: np.frombuffer(held, dtype="<u2").astype("<u4").tobytes())


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces in the sequences of a folder: doc_id, piece, start, length, their ids, sequence_id and offset.

    ids are little-endian unsigned 32-bit integers.
    """
    sequences = spark.read.parquet(folder)
    wide = F.when(F.col("width") == 2, F.pandas_udf(_widened, "binary")("ids")).otherwise(F.col("ids"))
    ids = F.substring("ids", (F.col("one.offset") * 4 + 1).cast("int"), (F.col("one.length") * 4).cast("int"))
    return (sequences.select("sequence_id", wide.alias("ids"), "pieces").select("sequence_id", "ids", F.explode("pieces").alias("one"))
            .select("one.doc_id", "one.piece", "one.start", "one.length", ids.alias("ids"), "sequence_id", "one.offset"))
