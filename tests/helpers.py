"""Helpers for loading test data and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rankcast.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared input tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read a table in ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_csv_output(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in order and return their shared header and data rows."""
    headers, rows = set(), []
    for part in sorted(output_dir.glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Convert rows to plain tuples, sorted with nulls last."""
    tuples = [
        _to_nested_tuple(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(tuples, key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` run in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_rows_equal(actual, expected.fetchall())


def _to_nested_tuple(value):
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return False, tuple(map(_sort_key, value))
    return value is None, round(value, 6) if isinstance(value, float) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
