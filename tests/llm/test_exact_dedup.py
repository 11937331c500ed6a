import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from scorecast.llm import queries
from scorecast.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unique_text,
    with_clashing_columns,
)

LONG = unique_text(200_000, "long")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "ab",
    "a  b",
    " a\tb",
    "A b",
    "a\u00a0b",
    "é é",
    "éé\n",
    LONG,
    LONG + "\n",
    LONG + ".",
]
ROWS = [
    *enumerate(TEXTS),
    *[(100 + i, "hot" + " " * (i % 3)) for i in range(60)],
    *[(-5, "twice"), (-5, "twice"), (None, "ab"), (200, "one id"), (200, "two texts")],
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]


def test_edge_cases_match_brute_force_without_python_udfs(spark, uses_python):
    result_df = find_exact_duplicates(with_clashing_columns(documents(spark, ROWS)))
    assert not uses_python(result_df)
    assert_same_rows(result_df, brute_force(ROWS))


@pytest.mark.usefixtures("no_broadcast")
def test_hash_collisions_and_group_splitting_do_not_affect_results(spark):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), hash_bytes=0, slice_rows=7),
        brute_force(ROWS),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_COPIES_SQL)
    result_df = queries.exact_copies(spark, f"{data_root}/sf0.01")
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.fetchall())


def test_large_duplicate_group_is_split_across_partitions(spark, largest_task_share):
    result_df = find_exact_duplicates(
        documents(spark, dict.fromkeys(range(3000), "the same text")), slice_rows=50
    )
    assert {(row.keep_id, row.group_size) for row in result_df.collect()} == {(0, 3000)}
    assert largest_task_share(result_df) < 0.4
