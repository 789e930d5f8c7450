"""Questions and SQL over a stored warehouse, also one with legacy column names."""

from __future__ import annotations

import pytest

from starloom.jobs import reports
from starloom.plans import sales
from tests.conftest import data_dir
from tests.frames import assert_same_rows

SCALE = "sf0.001"


def test_sales_lines_equal_reference_sql(spark, duck):
    assert_same_rows(reports.sales_reporting_dataset(spark, data_dir(SCALE)).toPandas(),
                     duck(SCALE).execute(sales.SALES_REPORTING_DATASET_SQL).df())
