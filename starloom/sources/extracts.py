"""Raw extracts: the eight marketplace tables (plus geolocation) as DataFrames.

An extract is read by column name with a fixed all-text schema, so a file with
extra or reordered columns still binds correctly. Parquet is the usual
format; headed CSV exports are read through :func:`read_headed_csv`.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from starloom.sources.csv_records import csv_records, file_path
from starloom.sources.files import write_once


# Columns of single Parquet files by path, size and time of change; finding them
# costs a small Spark job.
_COLUMNS: dict[tuple[str, int, int], list[str]] = {}


# How delivered CSV files are written; a record of another length stops the job.
_CSV = {"quote": '"', "escape": '"', "mode": "FAILFAST"}


class MissingColumnError(ValueError):
    """An extract lacks a column the job needs."""


def _check_columns(found: list[str], schema: StructType, where: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise MissingColumnError(f"{where} lacks columns {missing}")


def _parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns of the Parquet data at ``path``, remembered for a single file until it changes."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where) or not (status := files.getFileStatus(where)).isFile():
        return spark.read.parquet(path).columns
    state = (path, status.getLen(), status.getModificationTime())
    if state not in _COLUMNS:
        _COLUMNS[state] = spark.read.parquet(path).columns
    return _COLUMNS[state]


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table binding columns by name to ``schema``.

    Columns not in ``schema`` are never read (the scan's ReadSchema holds only
    the requested columns); a required column absent from the files is an
    error rather than a silent NULL.
    """
    _check_columns(_parquet_columns(spark, path), schema, path)
    return spark.read.schema(schema).parquet(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files below ``path``, grouped by their header line. Only one row
    per file reaches the driver, which lists the files for any read anyway."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", file_path().alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))
    heads = lines.filter(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "n").alias("header"))
    files: dict[str, list[str]] = {}
    for row in heads.orderBy("file").toLocalIterator():
        files.setdefault(row.header.removeprefix("\ufeff"), []).append(row.file)
    return files


def _fields(header: str) -> str:
    """A text column for each field of a header line, named by its place."""
    return ", ".join(f"_{i} string" for i in range(len(next(csv.reader([header])))))


def _parse_lines(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Fields and place of each record by header line, for files without line breaks in fields."""
    place = F.struct(file_path().alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("n"))
    # Pruning would hide records of another length.
    return {header: spark.read.schema(_fields(header)).options(**_CSV, header=True, encoding="UTF-8", columnPruning=False)
            .csv(files).select("*", place.alias("place")) for header, files in _files_by_header(spark, path).items()}


def _parse_records(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The same for files whose fields may hold line breaks."""
    return {header: records.select(F.from_csv("record", _fields(header), {**_CSV, "multiLine": "true"}).alias("fields"),
                                   "place").select("fields.*", "place")
            for header, records in csv_records(spark, path).items()}


def read_headed_csv(spark: SparkSession, path: str, schema: StructType, *,
                    multiline: bool = True) -> DataFrame:
    """Read a headed CSV file, or all those below a folder, by header name.

    Each file is bound by its own header, so files may differ in column order
    and hold further columns. A missing column is an error, and so is a record
    with more or fewer fields than its header. An empty field is NULL; white
    space is kept. Quoted fields may hold commas, doubled quotes and, when
    ``multiline`` is on, line breaks. Many tasks share a large file either way;
    without line breaks less is shuffled and stored. Non-text columns are cast
    from the text.

    Where no file has a ``row_no`` that ``schema`` asks for, the place of the
    record stands in: file path, then place in the file. It orders records like
    a line number does, however the files are split over tasks.
    """
    parsed = (_parse_records if multiline else _parse_lines)(spark, path)
    if not parsed:
        raise FileNotFoundError(f"no headed CSV file at {path}")
    names_of = {header: next(csv.reader([header])) for header in parsed}
    by_place = "row_no" in schema.names and not any("row_no" in names for names in names_of.values())
    wanted = StructType([f for f in schema.fields if not (by_place and f.name == "row_no")])
    parts = []
    for header, names in names_of.items():
        _check_columns(names, wanted, f"a file at {path}")
        columns = [F.nullif(F.col(f"_{names.index(f.name)}"), F.lit("")).cast(f.dataType).alias(f.name)
                   for f in wanted.fields]
        parts.append(parsed[header].select(*columns, *([F.col("place").alias("row_no")] if by_place else [])))
    return reduce(DataFrame.unionByName, parts).select(schema.names)


@dataclass(frozen=True)
class RawExtracts:
    """The raw marketplace tables of one extract, keyed by kind.

    Kinds are ``customers``, ``sellers``, ``products``, ``categories``,
    ``orders``, ``lines``, ``payments``, ``reviews`` and ``geolocation``.
    """

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        root: str,
        names: Mapping[str, str] | None = None,
        kinds: tuple[str, ...] | None = None,
    ) -> "RawExtracts":
        """Lazily open the Parquet extracts stored as ``<root>/<name>.parquet``."""
        names = {**RAW_TABLE_NAMES, **(names or {})}
        kinds = kinds or tuple(RAW_SCHEMAS)
        return cls({k: _LazyTable(spark, f"{root.rstrip('/')}/{names[k]}.parquet", RAW_SCHEMAS[k])
                    for k in kinds})

    @classmethod
    def read_csv(
        cls,
        spark: SparkSession,
        root: str,
        names: Mapping[str, str] | None = None,
        kinds: tuple[str, ...] | None = None,
        single_line_kinds: tuple[str, ...] = (),
    ) -> "RawExtracts":
        """Read headed CSV extracts stored as ``<root>/<name>.csv`` (a file or a
        folder of files), with or without line numbers.

        Each table is parsed once and kept as Parquet in the session's shared
        folder, since loads read some tables several times. Name the kinds whose
        fields never hold line breaks in ``single_line_kinds``: these are parsed
        straight from the files.
        """
        names = {**RAW_TABLE_NAMES, **(names or {})}
        tables = {}
        for kind in kinds or tuple(RAW_SCHEMAS):
            parsed = read_headed_csv(spark, f"{root.rstrip('/')}/{names[kind]}.csv", RAW_SCHEMAS[kind],
                                     multiline=kind not in single_line_kinds)
            tables[kind] = write_once(parsed, f"extract-{kind}")
        return cls(tables)

    def __getitem__(self, kind: str) -> DataFrame:
        t = self.tables[kind]
        return t.frame() if isinstance(t, _LazyTable) else t

    def __getattr__(self, kind: str) -> DataFrame:
        if kind in RAW_SCHEMAS and kind in self.tables:
            return self[kind]
        raise AttributeError(kind)

    def with_tables(self, **frames: DataFrame) -> "RawExtracts":
        """A copy with some tables replaced."""
        return RawExtracts({**self.tables, **frames})

    def where(self, predicates: Mapping[str, Callable[[DataFrame], Column]]) -> "RawExtracts":
        """A copy whose listed tables keep only rows matching a predicate."""
        out = dict(self.tables)
        for kind, pred in predicates.items():
            df = self[kind]
            out[kind] = df.filter(pred(df))
        return RawExtracts(out)


class _LazyTable:
    """A table opened on first use, so a job touches only what it reads."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._df: DataFrame | None = None

    def frame(self) -> DataFrame:
        if self._df is None:
            self._df = read_parquet_table(self.spark, self.path, self.schema)
        return self._df
