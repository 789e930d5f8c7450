"""Hard negatives compared with scoring every row against every anchor. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, anchor int"


def plain_negatives(rows: list[tuple], anchor: int, k: int) -> list[tuple]:
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for own, label, vector in usable:
        if own % anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i, kind == label)
                        for i, kind, other in usable if i != own)
        for score, positive, _ in [s for s in scored if s[2]][:k]:
            within = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:k]
            out += [(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(within, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple], anchor: int, k: int) -> list[tuple]:
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % anchor == 0, k, k)
    return sorted(map(tuple, found.collect()))


def test_equal_to_scoring_all(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    rows = [(i, int(draw.integers(3)), (centres[i % 12] + draw.normal(size=6) / 8).round(2).tolist(), "s", 1) for i in range(2500)]
    rows += rows[:40] + [(3000 + i, i % 3, rows[50][2], None, None) for i in range(60)]  # repeated rows and ties
    rows += [(None, 1, [1.0] * 6, None, None), (4000, None, [1.0] * 6, None, None), (4050, 1, None, None, None),
             (4100, 1, [1.0, None], None, None), (4150, 1, [math.nan] * 6, None, None), (4200, 1, [], None, None),
             (4250, 2, [0.5, 0.25], None, None)]
    assert mined(spark, rows, 50, 4) == plain_negatives(rows, 50, 4)


def test_large_components(spark):
    rows = [(i, i % 2, [float(2**20 + i), 3.0 * i], None, None) for i in range(12)]
    assert mined(spark, rows, 4, 3) == plain_negatives(rows, 4, 3)


def test_no_vectors(spark):
    assert mined(spark, [], 2, 3) == [] and mined(spark, [(2, 1, [0.5], None, None)], 2, 3) == []


def test_curve_moves_one_step_at_a_time():
    for dimensions, bits in ((2, 4), (3, 2), (5, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
        places = hn.curve_places(cells, bits)
        path = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert len(set(places)) == len(cells) and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_read():
    def packed(*values: float) -> bytes:
        return np.array(values, dtype=float).tobytes()

    zones = pd.DataFrame({"block": [1, 2, 3, 4], "label": [1, 1, 1, 2], "n": [10, 10, 2, 10],
                          "low": [packed(9, 0), packed(0, 9), packed(8, 0), packed(9, 0)],
                          "high": [packed(10, 1), packed(1, 10), packed(20, 1), packed(10, 1)]})
    anchors = pd.DataFrame({"anchor_group": [0], "label": [1], "vector": [packed(1, 0)],
                            "least": [np.array([-100])], "most": [np.array([100])]})
    assert hn._chosen_blocks(2, True, 5)(anchors, zones)["block"].tolist() == [1, 3]
    assert hn._chosen_blocks(2, False, 5)(anchors, zones)["block"].tolist() == [4]
    anchors["least"] = [np.array([11])]
    assert hn._chosen_blocks(2, True, 5)(anchors, zones)["block"].tolist() == [3]
