"""Helpers for building small DataFrames and comparing results."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from scorecast.frames import create_local_dataframe
from scorecast.schema import POST_FIELDS, POST_SCHEMA
from tests.sample_data import SCHEMAS


def posts_frame(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    """Create a posts DataFrame from dictionaries. Missing fields are null."""
    return create_local_dataframe(
        spark, [[post.get(name) for name in POST_FIELDS] for post in posts], POST_SCHEMA
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in record.values()
        )
        for record in records
    ]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_key(row: Sequence) -> tuple:
        rounded = (
            round(value, 5) if isinstance(value, float) else value for value in row
        )
        return tuple((0,) if value is None else (1, value) for value in rounded)

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=tolerance, abs=tolerance)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), f"{actual_row!r:.500} instead of {expected_row!r:.500}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` concurrently with the ``name`` parameter of each selected test that uses the fixture.

    A single query on tiny tables leaves most cores idle. Each result or exception is stored in a future for the
    corresponding test to retrieve.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}
