"""An extract that is replaced by one with other columns is noticed."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.schemas import RAW_SCHEMAS
from starloom.session import fresh_folder
from starloom.sources.extracts import MissingColumnError, read_parquet_table


def test_replaced_file(spark):
    folder = fresh_folder(spark, "replaced")
    os.makedirs(folder)
    path = f"{folder}/shop_sellers.parquet"
    # made-up seller
    row = {"seller_id": ["s"], "seller_zip_code_prefix": ["1"], "seller_city": ["x"], "seller_state": ["SP"], "row_no": [1]}
    pq.write_table(pa.table(row), path)
    assert read_parquet_table(spark, path, RAW_SCHEMAS["sellers"]).count() == 1
    pq.write_table(pa.table({k: v for k, v in row.items() if k != "seller_state"}), path)
    with pytest.raises(MissingColumnError, match="seller_state"):
        read_parquet_table(spark, path, RAW_SCHEMAS["sellers"])
