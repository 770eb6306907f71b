"""Helpers for comparing Spark results with DuckDB queries over the same input tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rateloom.crosscheck import expand_query


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def run_query(folder: str | Path, query: str) -> list[tuple]:
    """Expand a query with the shared SQL definitions, run it in DuckDB and return its rows."""
    with connect(folder) as connection:
        return connection.sql(expand_query(query)).fetchall()


def assert_same_rows(df: DataFrame, folder: str | Path, expected_sql: str) -> None:
    """Assert equal schemas (in order) and rows (in any order), comparing doubles with rtol=1e-9."""
    with connect(folder) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {expected_sql}")
        actual_types, expected_types = (
            dict(row[:2] for row in connection.sql(f"DESCRIBE {name}").fetchall())
            for name in ("actual", "expected")
        )
        assert list(actual_types.items()) == list(expected_types.items())
        sort_columns = sorted(
            actual_types, key=lambda name: actual_types[name] == "DOUBLE"
        )
        columns = ", ".join(f'"{name}"' for name in sort_columns)
        actual, expected = (
            connection.sql(
                f"SELECT {columns} FROM {name} ORDER BY ALL"
            ).to_arrow_table()
            for name in ("actual", "expected")
        )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_optimized_plan(df: DataFrame) -> str:
    """Return the optimized logical plan as text, with each operator above its inputs."""
    return df._jdf.queryExecution().optimizedPlan().toString()


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool for each selected test in the module that uses this fixture.

    Query planning dominates runtime on tables this small, so running concurrently is much faster.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in module_tests
            if request.fixturename in item.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
