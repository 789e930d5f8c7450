"""How loads and models store what they read again."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from starloom.sources.csv_records import csv_records


def test_places_of_records_hold_no_paths(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / f"{name}.csv").write_text(f'id,text\n1,"{name}\nx"\n2,{name}\n')
    (records,) = csv_records(spark, str(tmp_path)).values()
    assert records.schema["place"].dataType["file"].dataType.typeName() == "integer"
    assert [r.record for r in records.orderBy("place").collect()] == ['1,"a\nx"', "2,a", '1,"b\nx"', "2,b"]
