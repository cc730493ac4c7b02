"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from flowcast.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table found in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _to_spark_type(kind: object) -> str:
    type_name = str(kind)
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _SPARK_TYPES.get(type_name, type_name.lower())


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value + 1e-10 * math.pi, 6))
    return 1, value


def _close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
