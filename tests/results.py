"""Order-insensitive comparison of Spark results with rows from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wordspan.plans.expected import load_expected_sql
from wordspan.sources.tables import TABLE_SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, converting arrays and structs to tuples as well."""
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that the DataFrame has exactly the expected rows, comparing floats with a small tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _rows_match(
            actual_row, expected_row
        ), f"{str(actual_row)[:500]} != {str(expected_row)[:500]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the named query's reference SQL, run in DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        expected = connection.sql(load_expected_sql(query_name))
        assert df.dtypes == [
            (name, _to_spark_type(dtype))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows(df, expected.fetchall())


def _to_spark_type(dtype) -> str:
    if dtype.id == "list":
        return f"array<{_to_spark_type(dtype.children[0][1])}>"
    if dtype.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(child)}' for name, child in dtype.children)}>"
    return {
        "varchar": "string",
        "integer": "int",
        "timestamp with time zone": "timestamp",
    }.get(dtype.id, dtype.id)


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else value
    )


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        a == b
        or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )
        for a, b in zip(actual, expected)
    )
