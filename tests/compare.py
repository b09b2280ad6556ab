"""Result comparison helpers. Row order is ignored, and only floats are compared with a tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.inputs import INPUT_SCHEMAS


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = df.toArrow().columns
    return list(zip(*[column.to_pylist() for column in columns]))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict keyed by a unique column. Values are scalars for one column, otherwise tuples."""
    rows = collect_rows(df.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with open_duckdb(data_dir) as connection:
        _assert_matches(actual, connection.sql(sql))


def assert_matches_sql_on_tables(
    actual: DataFrame, sql: str, **tables: DataFrame
) -> None:
    """Compare with a DuckDB query over tables that only Spark can produce, such as model scores."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        _assert_matches(actual, connection.sql(sql))


def _assert_matches(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    assert actual.columns == expected.columns
    assert_same_rows(collect_rows(actual), expected.fetchall())
