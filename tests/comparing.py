"""Helpers for comparing Spark results with DuckDB results or expected rows, as multisets."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import closing
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# DuckDB to Spark type names, where they differ. DuckDB sums integers into a 128-bit type, which Spark lacks.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "hugeint": "bigint"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per Parquet table in ``data_dir``, and return the schema and rows."""
    with closing(duckdb.connect()) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = (str(sql_type).lower() for sql_type in result.types)
        return [
            (col, _SPARK_TYPES.get(dtype, dtype))
            for col, dtype in zip(result.columns, types)
        ], result.fetchall()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return only the rows."""
    return run_sql(data_dir, sql)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    unexpected = _sort_rows(actual_counts - expected_counts)
    missing = _sort_rows(expected_counts - actual_counts)
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_almost_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} unexpected: {unexpected[:5]}\n{len(missing)} missing: {missing[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``data_dir``."""
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns, f"{df.dtypes} instead of {columns}"
    assert_rows_equal(df, rows)


def _sort_rows(rows: Counter) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(rows.elements(), key=sort_key)


def _rows_almost_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
