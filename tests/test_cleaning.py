"""Missing-value markers and lenient parsers."""

from __future__ import annotations

from starloom.functions import (
    MISSING_MARKERS,
    hour_start,
    is_missing,
    month_label,
    month_start,
    parse_int,
    parse_number,
    parse_timestamp,
    parses_as_int,
    present,
    seconds_between,
)


def test_every_marker_is_missing_and_near_misses_are_not(spark):
    # made-up values: every marker, and text that only looks like one
    near = [" NA", "NaT", "none", "na ", "0"]
    df = spark.createDataFrame([(m,) for m in MISSING_MARKERS] + [(v,) for v in near] + [(None,)],
                               "v string")
    rows = df.select("v", present("v").alias("p"), is_missing("v").alias("m"),
                     parse_int("v").alias("i"), parse_number("v").alias("n")).collect()
    for r in rows:
        if r.v is None or r.v in MISSING_MARKERS:
            assert r.p is None and r.m and r.i is None and r.n is None, r.v
        else:
            assert r.p == r.v and not r.m, r.v
    assert {r.v: r.i for r in rows if r.v == "0"} == {"0": 0}


def test_zone_free_dates(spark):
    df = spark.createDataFrame([("2023-03-26 02:30:00", "2023-03-25 01:00:00"),
                                ("2024-02-29T23:59:59", "2024-02-28 00:00:00")], "a string, b string")
    out = df.select(month_start(parse_timestamp("a")).cast("string").alias("m"),
                    month_label(parse_timestamp("a")).alias("l"),
                    hour_start(parse_timestamp("a")).cast("string").alias("h"),
                    seconds_between(parse_timestamp("a"), parse_timestamp("b")).alias("s")).collect()
    assert [r.m for r in out] == ["2023-03-01 00:00:00", "2024-02-01 00:00:00"]
    assert [r.l for r in out] == ["2023-03", "2024-02"]
    assert [r.h for r in out] == ["2023-03-26 02:00:00", "2024-02-29 23:00:00"]
    assert [r.s for r in out] == [91800, 172799]


def test_near_numbers_and_dates_are_refused(spark):
    rows = spark.createDataFrame([("5d",), ("0x1p2",), ("2022-01-01\n",), ("12345678901234567890",), ("4.0",)], "t string")
    got = rows.select(parse_number("t").alias("n"), parse_timestamp("t").alias("at"), parses_as_int("t").alias("i")).collect()
    assert [r.n for r in got] == [None, None, None, 12345678901234567890.0, 4.0]
    assert [r.at for r in got] == [None] * 5
    assert [r.i for r in got] == [False, False, False, False, True]
