"""Large CSV files with line breaks in fields are read by many tasks, with the same rows."""

from __future__ import annotations

import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql.types import StructType

from starloom.session import fresh_folder
from starloom.sources.csv_records import _LINES, _last_lines, open_after
from starloom.sources.extracts import read_headed_csv
from tests.test_csv_extracts import write

PIECES = ["", "plain", "a,b", 'say "so"', "line\nbreak", '"', '""\n"', "\n\n", " , ", "é😀", 'x"\n,"y', "end\n"]


@pytest.fixture
def small_blocks(spark):
    """Split files into blocks of 200 bytes for one test."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "200b")
    yield
    spark.conf.set(name, before)


def made_up(seed: int, rows: int, end: str) -> tuple[str, list[tuple]]:
    draw, out = random.Random(seed), io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["n", "a", "b"])
    records = [(str(i), *("".join(draw.choices(PIECES, k=draw.choice((1, 1, 2, 40 if i % 50 == 7 else 3)))) for _ in "ab"))
               for i in range(rows)]
    writer.writerows(records)
    return out.getvalue(), [tuple(v or None for v in r) for r in records]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_blocks(spark, small_blocks, end):
    one, rows = made_up(1, 400, end)
    two, more = made_up(2, 90, end)
    folder = write(fresh_folder(spark, "test-csv"), {"a.csv": one, "b.csv": two, "none.csv": "b,n,a" + end})
    got = read_headed_csv(spark, folder, StructType.fromDDL("n string, a string, b string, row_no long"))
    assert [tuple(r)[:3] for r in sorted(got.collect(), key=lambda r: r.row_no)] == rows + more


def test_quotes_inside_plain_fields_are_text(spark, small_blocks):
    lines = "".join(f'{i},5" pipe,"a ""b"""\n{i},6"" pipe,"x\n,y"\n' for i in range(60))
    folder = write(fresh_folder(spark, "test-csv"), {"a.csv": "n,a,b\n" + lines})
    got = read_headed_csv(spark, folder, StructType.fromDDL("n string, a string, b string")).collect()
    assert sorted(map(tuple, got)) == sorted(
        r for i in range(60) for r in ((str(i), '5" pipe', 'a "b"'), (str(i), '6"" pipe', "x\n,y")))


def test_open_fields_are_followed_from_either_state():
    draw = np.random.default_rng(3)
    for size in (1, 2, 9, 50):
        ends = draw.integers(0, 2, (2, size)).astype(bool)
        for state in (False, True):
            expected, now = [], state
            for closed, opened in ends.T:
                now = opened if now else closed
                expected.append(now)
            assert open_after(*ends, state).tolist() == expected


def test_blocks_are_summed_up_without_sorting_their_lines(spark, capsys):
    rows = [(f"line {n}", "a.csv", block, n, n % 2 == 0, False, n, -1) for block in (0, 200) for n in range(5)]
    summed = _last_lines(spark.createDataFrame(rows, _LINES))
    assert sorted((r.block, r.header, r.open_0, r.first_0) for r in summed.collect()) == [
        (0, "line 0", True, 4), (200, "line 0", True, 4)]
    summed.explain()
    assert "Sort" not in capsys.readouterr().out
