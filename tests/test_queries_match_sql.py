"""Tests that every query with a reference SQL statement returns the same result as that statement."""

import pytest
from pyspark.sql import DataFrame

from scorecast.queries.catalog import all_queries, sql_of
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_cases_concurrently,
    run_sql,
)

QUERIES = {name: query for name, query in all_queries().items() if sql_of(query)}

JOINING = (
    "encode_known_authors",
    "out_of_fold_score_means",
    "score_box_outliers",
    "stream_encode_posts",
)


def run(spark, name: str, data_dir: str) -> tuple[DataFrame, list[tuple]]:
    result_df = QUERIES[name](spark, data_dir)
    return result_df, collect_rows(result_df)


def check(
    name: str, data_dir: str, result_df: DataFrame, actual_rows: list[tuple]
) -> None:
    expected_columns, expected_rows = run_sql(sql_of(QUERIES[name]), data_dir)
    assert expected_rows
    assert result_df.columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_cases_concurrently(
        request, lambda name: run(spark, name, str(data_root / "sf0.001"))
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_cases_concurrently(request, lambda name: run(spark, name, odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(data_root, sample_results, name):
    check(name, str(data_root / "sf0.001"), *sample_results[name].result())


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(odd_dir, odd_results, name):
    check(name, odd_dir, *odd_results[name].result())


@pytest.mark.parametrize("name", JOINING)
def test_matches_sql_without_broadcast(spark, odd_dir, no_broadcast, name):
    check(name, odd_dir, *run(spark, name, odd_dir))
