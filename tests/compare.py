"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise import plain_sql
from tillwise.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for every raw table in `data_dir`."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return conn


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of `query`, which may list library queries it needs in a `-- uses:` line."""
    with connect(data_dir) as conn:
        return conn.sql(plain_sql.with_dependencies(query)).fetchall()


def read_parquet_rows(directory: str | Path) -> list[tuple]:
    """Recursively read every Parquet file under `directory`, as an external reader would."""
    with duckdb.connect() as conn:
        return conn.read_parquet(
            f"{directory}/**/*.parquet", hive_partitioning=False
        ).fetchall()


def assert_matches_sql(
    df: DataFrame,
    data_dir: str,
    query: str,
    ordered: bool = False,
    rows: list | None = None,
) -> None:
    """Assert that `df` has the query's schema and values. Pass `rows` if already collected."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df if rows is None else rows, expected.fetchall(), ordered)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value)
        for value in floats_last
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-7)
    return got == want
