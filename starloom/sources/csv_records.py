"""Records of CSV files whose quoted fields may hold line breaks, found by many tasks per file.

Whether a line starts a record depends on every quote before it in its file.
Each task therefore notes, for the lines of its blocks, where a record would
start in either case: with a quoted field open at the start of the block, or
not. The few rows that sum up the blocks of a file then tell which case holds.
Only lines of records with line breaks are shuffled. The files are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import fresh_folder

# `open_*`: a quoted field is open after the line. `first_*`: number in the block of the line that
# starts its record, -1 if that lies in an earlier block. `*_0` holds if the block starts outside of
# quoted fields, `*_1` if it starts inside one.
_LINES = ("value string, file string, block long, line long, "
          "open_0 boolean, open_1 boolean, first_0 long, first_1 long")
_BLOCKS = "file string, block long, header string, inside boolean, from_block long, from_line long"


def file_path() -> Column:
    """Path of a row's file as stored; Spark reports it URL-encoded, but for '+'."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _leaves_open(line: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted field; doubled quotes must be gone.

    Quotes within a field that does not start with one are plain text.
    """
    rest = F.regexp_replace(line, r'(^|,)"[^"]*+"', "x")
    return F.contains(line, F.lit('"')) & F.regexp_like(rest, F.lit('(^|,)"'))


def open_after(from_closed: np.ndarray, from_open: np.ndarray, is_open: bool) -> np.ndarray:
    """Whether a quoted field is open after each of several stretches of text.

    The arrays say how each stretch ends if it starts outside of a quoted field
    and if it starts inside one; `is_open` is the state before the first.
    """
    settled = np.maximum.accumulate(np.where(from_closed == from_open, np.arange(len(from_closed)), -1))
    turns = np.cumsum(from_closed & ~from_open)
    since = turns - np.where(settled >= 0, turns[settled], 0)
    return np.where(settled >= 0, from_closed[settled], is_open) ^ (since % 2 == 1)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `line`, `open_*` and `first_*`; a block's lines come in order, maybe over several batches."""
    current, line, states, firsts = None, 0, [False, True], [-1, -1]
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block = batch["file"], batch["block"]
        changes = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        bounds = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
        ends = [batch[name].to_numpy(zero_copy_only=False) for name in ("from_closed", "from_open")]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            if current != (here := (file[start].as_py(), block[start].as_py())):
                current, line, states, firsts = here, 0, [False, True], [-1, -1]
            numbers = np.arange(line, line + stop - start)
            opened, first = [], []
            for case in (0, 1):
                after = open_after(ends[0][start:stop], ends[1][start:stop], states[case])
                before = np.concatenate([[states[case]], after[:-1]])
                starts = np.maximum.accumulate(np.where(before, firsts[case], numbers))
                opened.append(after)
                first.append(starts)
                states[case], firsts[case] = bool(after[-1]), int(starts[-1])
            line += stop - start
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays(
                [part["value"], part["file"], part["block"], *map(pa.array, (numbers, *opened, *first))],
                ["value", "file", "block", "line", "open_0", "open_1", "first_0", "first_1"])


def _last_lines(lines: DataFrame) -> DataFrame:
    """The state after the last line of each block, with the block's first line as `header`.

    Numbers alone are aggregated: with text, Spark would sort all lines that a task reads in its memory.
    """
    ends = lines.groupBy("file", "block").agg(F.max("line").alias("line"))
    last = lines.join(F.broadcast(ends), ["file", "block", "line"])
    heads = lines.filter(F.col("line") == 0).select(
        "file", "block", F.regexp_replace("value", r"^\x{FEFF}|\r\z", "").alias("header"))
    return (last.select("file", "block", "open_0", "open_1", "first_0", "first_1")
            .join(F.broadcast(heads), ["file", "block"]))


def _settle_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of one file: whether it starts inside a quoted field, and where that record starts."""
    blocks = blocks.sort_values("block", ignore_index=True)
    after = open_after(blocks["open_0"].to_numpy(bool), blocks["open_1"].to_numpy(bool), False)
    inside = np.concatenate([[False], after[:-1]])
    first = np.where(inside, blocks["first_1"], blocks["first_0"])
    last = np.maximum.accumulate(np.where(first >= 0, np.arange(len(first)), 0))
    before = np.concatenate([[0], last[:-1]])
    return blocks.assign(header=blocks["header"].iloc[0], inside=inside,
                         from_block=blocks["block"].to_numpy()[before], from_line=first[before])[
        ["file", "block", "header", "inside", "from_block", "from_line"]]


def csv_records(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The records of a headed CSV file, or of all below a folder, as unparsed text by header line.

    Each table has record and place (number of the file in order of their paths,
    block and n: sorts records as they stand in the files). Headers and empty lines are no records. Lines end with a line feed, with or without a
    carriage return before it. A quoted field that is never closed takes in the
    rest of its file.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    single = F.replace("value", F.lit('""'), F.lit(""))
    ends = text.select("value", file_path().alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       _leaves_open(single).alias("from_closed"),
                       _leaves_open(F.concat(F.lit('"'), single)).alias("from_open"))
    folder = fresh_folder(spark, "csv-lines")
    ends.mapInArrow(_number_lines, _LINES).write.option("compression", "zstd").parquet(folder)
    lines = spark.read.schema(_LINES).parquet(folder)

    blocks = (_last_lines(lines)
              .groupBy("file").applyInPandas(_settle_blocks, _BLOCKS))
    folder = fresh_folder(spark, "csv-blocks")
    blocks.write.parquet(folder)
    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    # Places go along with every record through later shuffles, so they hold a number instead of the path.
    numbers = blocks.select("file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file")))
    headers = [row.header for row in blocks.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()]
    # A row per block is little to send to each task; shuffled, the lines of a large file would meet in a few tasks.
    placed = lines.join(F.broadcast(blocks.join(F.broadcast(numbers), "file")), ["file", "block"])

    first = F.when(F.col("inside"), F.col("first_1")).otherwise(F.col("first_0"))
    here = first >= 0
    place = F.struct(F.col("file_no").alias("file"), F.when(here, F.col("block")).otherwise(F.col("from_block")).alias("block"),
                     F.when(here, first).otherwise(F.col("from_line")).alias("n"))
    whole = (first == F.col("line")) & ~F.when(F.col("inside"), F.col("open_1")).otherwise(F.col("open_0"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (placed.filter(~whole).groupBy("header", place.alias("place"))
              .agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record")))
    # Null instead of a part of a record: filters on parsed fields may run before the one on `whole`.
    records = (placed.filter(whole).select("header", place.alias("place"), F.when(whole, F.col("value")).alias("record"))
               .unionByName(joined).filter((F.col("place.block") > 0) | (F.col("place.n") > 0))
               .withColumn("record", F.regexp_replace("record", r"\r\z", "")).filter(F.col("record") != ""))
    return {header: records.filter(F.col("header") == header).drop("header") for header in headers}
