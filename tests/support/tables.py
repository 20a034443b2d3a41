"""Helpers for loading the sample tables and comparing Spark results with DuckDB reference queries."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def records(folder: str | Path, sql: str) -> list[dict]:
    result = connect(folder).sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Doubles use a tolerance that allows for rounding of information gains."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    expected = connect(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    columns = (column.to_pylist() for column in df.toArrow().columns)
    assert_same_rows(zip(*columns), expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: str([value for value in row if not isinstance(value, float)]),
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1.1e-12)
    return actual == expected
