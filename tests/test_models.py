"""Models and clusterings, checked by held-out error and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.jobs import analyses
from tests.conftest import data_dir

SCALE = "sf0.01"


def _errors(spark, path):
    return spark.read.parquet(path).first()


def test_geo_cluster_centres_are_weighted_means(spark):
    out = analyses.customer_geo_clusters(spark, data_dir(SCALE)).toPandas()
    assert out["zip_code_prefix"].is_unique
    for _, g in out.groupby("cluster"):
        w = g["customers"].to_numpy(dtype=float)
        assert np.isclose((g["lat"] * w).sum() / w.sum(), g["center_lat"].iloc[0], atol=1e-3)
        assert np.isclose((g["lng"] * w).sum() / w.sum(), g["center_lng"].iloc[0], atol=1e-3)
