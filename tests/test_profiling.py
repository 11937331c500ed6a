"""Tests for column classification, column pruning and approximate profiling."""

from collections import Counter

import pytest

from scorecast.frames import create_local_dataframe
from scorecast.operators.profiling import column_verdicts
from scorecast.operators.sketches import estimate_profile, frequent_values
from scorecast.plans.ingest import prune_months
from scorecast.queries.columns import approx_column_profile
from scorecast.queries.exploration import (
    approx_frequent_sources,
    approx_score_quartiles,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.sample_data import odd_tables

# Maps (column DDL, expected verdict) to the column's ten values.
COLUMNS = {
    ("seven int", "constant"): [7] * 10,
    ("nothing string", "constant"): [None] * 10,
    ("null_or_empty string", "constant"): [None, ""] * 5,
    ("null_or_no_items array<int>", "constant"): [None, []] * 5,
    ("deleted_or_empty string", "constant"): ["[deleted]", ""] * 5,
    ("none_or_empty string", "keep"): ["None", ""] * 5,
    ("null_or_brackets string", "keep"): [None, "[]"] * 5,
    ("null_or_deleted string", "keep"): [None, "[deleted]"] * 5,
    ("null_or_hollow struct<a: int>", "keep"): [None, {"a": None}] * 5,
    ("same_entries map<string, int>", "constant"): [{"a": 1, "b": 2}, {"b": 2, "a": 1}]
    * 5,
    ("`long.text` string", "keep"): ["x" * 500 + "a", "x" * 500 + "b"] * 5,
    ("eight_nulls int", "sparse"): [None] * 8 + [1, 2],
    ("seven_nulls int", "keep"): [None] * 7 + [1, 2, 3],
    ("nine_equal int", "dominant"): [0] * 9 + [1],
    ("eight_equal int", "keep"): [0] * 8 + [1, 2],
    ("media_embed int", "embed"): [None] * 8 + [1, 2],
    ("permalink int", "redundant"): list(range(10)),
    ("id int", "redundant"): list(range(10)),
    ("score int", "constant"): [1] * 10,
}


def test_column_verdicts_at_threshold_boundaries(spark):
    df = create_local_dataframe(
        spark, zip(*COLUMNS.values()), ", ".join(ddl for ddl, _ in COLUMNS)
    )
    verdicts = zip(df.columns, (verdict for _, verdict in COLUMNS))
    expected = [
        (name, verdict, verdict != "keep" and name not in ("id", "score"))
        for name, verdict in verdicts
    ]
    assert_same_rows(
        column_verdicts(df).select("column_name", "verdict", "dropped"), expected
    )


def test_no_columns_are_dropped_from_empty_table(spark):
    verdicts_df = column_verdicts(
        create_local_dataframe(spark, [], "title string, permalink string")
    )
    expected = [
        ("title", 0, None, None, "keep", False),
        ("permalink", 0, None, None, "redundant", False),
    ]
    assert_same_rows(verdicts_df, expected)


def test_columns_pruned_from_train_are_also_pruned_from_test(spark, tmp_path):
    schema = "id string, whitelist_status string, title string"
    train_df = create_local_dataframe(
        spark, [("a", None, "x"), ("b", None, "y")], schema
    )
    test_df = create_local_dataframe(
        spark, [("c", "all_ads", None), ("d", None, None)], schema
    )
    report_df = prune_months(train_df, test_df, str(tmp_path))
    assert [
        spark.read.parquet(str(tmp_path / split)).columns for split in ("train", "test")
    ] == [["id", "title"]] * 2
    null_counts_df = report_df.select(
        "column_name", "train_nulls_left", "test_nulls_left"
    )
    assert_same_rows(
        null_counts_df,
        [("id", 0, 0), ("whitelist_status", None, None), ("title", 0, 2)],
    )


def test_approx_profile_on_edge_cases(spark, odd_dir):
    posts = odd_tables()["posts_train"]
    profile = collect_rows(approx_column_profile(spark, odd_dir))
    assert {row[0] for row in profile} == set(posts[0]) - {
        "link_flair_richtext",
        "media_embed",
    }
    for name, row_count, null_count, distinct_count, top_share in profile:
        counts = Counter(post[name] for post in posts)
        assert (row_count, null_count) == (len(posts), counts[None])
        assert distinct_count == pytest.approx(
            len(set(counts) - {None}), rel=0.05, abs=2
        )
        assert top_share == pytest.approx(max(counts.values()) / len(posts), abs=0.01)


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    mixed_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id >= 150000 THEN -3 ELSE id END AS mixed"
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "id", mixed_expr, "bigint(NULL) AS nothing"
    )
    expected = [
        ("id", 200_000.0, 0.0),
        ("mixed", 148_953.0, 0.248),
        ("nothing", 0.0, 1.0),
    ]
    profile_df = estimate_profile(df, df.columns).select(
        "column_name", "distinct_estimate", "top_share_estimate"
    )
    assert_same_rows(profile_df, expected, 0.03)
    estimated_counts = dict(
        collect_rows(frequent_values(df, ["mixed"], 0.004, 0.0005), "value", "estimate")
    )
    assert estimated_counts == {
        -1: pytest.approx(1000, abs=100),
        -3: pytest.approx(49_650, abs=100),
    }


def test_frequent_sources_on_edge_cases(spark, odd_dir):
    posts = odd_tables()["posts_train"]
    counts = Counter(
        (kind, post[kind])
        for post in posts
        for kind in ("author", "domain")
        if post[kind] is not None
    )
    expected = [
        (*key, count, len(posts))
        for key, count in counts.items()
        if count >= 0.004 * len(posts)
    ]
    assert_same_rows(approx_frequent_sources(spark, odd_dir), expected)


def test_approx_quartiles_are_observed_scores_within_rank_error(spark, odd_dir):
    groups = {}
    for post in odd_tables()["posts_train"]:
        for kind in ("domain", "subreddit"):
            if post[kind] is not None and post["score"] is not None:
                groups.setdefault((kind, post[kind]), []).append(post["score"])
    actual = collect_rows(approx_score_quartiles(spark, odd_dir))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for kind, key, count, min_score, *quartiles, max_score in actual:
        scores = sorted(groups[kind, key])
        assert (count, min_score, max_score) == (len(scores), scores[0], scores[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [rank for rank, score in enumerate(scores, 1) if score == quartile]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )
