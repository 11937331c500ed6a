"""Tests for exploratory statistics and t-tests against hand-computed and reference results."""

import pytest

from scorecast.frames import create_local_dataframe
from scorecast.operators.t_tests import compare_levels_with_rest, screen_binary_columns
from scorecast.plans.exploration import explore
from scorecast.queries.exploration import (
    SCORE_BOX_OUTLIERS_SQL,
    binary_t_tests,
    subreddit_t_tests,
)
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.sample_data import odd_tables


def test_exploration_writes_all_plot_data_and_outliers(spark, odd_dir, tmp_path):
    outputs = explore(
        spark.read.parquet(f"{odd_dir}/posts_train.parquet"), str(tmp_path)
    )
    assert (
        len(list(tmp_path.glob("boxes/key_kind=*"))) == 6
        and len(list(tmp_path.glob("scatter/x_column=*"))) == 2
    )
    columns, expected_outliers = run_sql(SCORE_BOX_OUTLIERS_SQL, odd_dir)
    assert_same_rows(outputs.outliers.select(*columns), expected_outliers)


def test_significance_uses_one_sided_critical_value(spark):
    rows = [
        (score, level, "same", score)
        for level, start in ((9, 1), (10, 3))
        for score in range(start, start + 5)
    ]
    posts_df = create_local_dataframe(
        spark,
        [*rows, (99, None, "same", 0)],
        "score bigint, level int, flat string, many int",
    )
    expected = [
        ("level", "Variable significant", 5, 5, 3.0, 5.0, 2.0, 1.859548, 0.080516),
        *[(name, "column not binary", *[None] * 7) for name in ("flat", "many")],
    ]
    assert_same_rows(
        screen_binary_columns(posts_df, ["level", "flat", "many"]), expected, 1e-6
    )


def test_t_statistic_is_null_for_zero_variance_or_unscored_groups(spark):
    rows = [
        (1, "a", True),
        (1, "a", True),
        (7, "b", True),
        (7, "b", True),
        (None, "b", False),
    ]
    posts_df = create_local_dataframe(
        spark, rows, "score bigint, board string, flag boolean"
    )
    expected = [
        ("board", None, 2, 2, 1.0, 7.0, None, None, None),
        ("flag", None, 0, 4, None, 4.0, None, None, None),
    ]
    assert_same_rows(screen_binary_columns(posts_df, ["board", "flag"]), expected)
    expected = [
        ("a", 2, 2, 1.0, 7.0, None, None, None),
        ("b", 2, 2, 7.0, 1.0, None, None, None),
    ]
    assert_same_rows(compare_levels_with_rest(posts_df, "board"), expected)


def scores_where(predicate) -> list[int]:
    return [
        post["score"]
        for post in odd_tables()["posts_train"]
        if post["score"] is not None and predicate(post)
    ]


def test_binary_t_tests_on_edge_cases(spark, odd_dir):
    posts = odd_tables()["posts_train"]
    actual = collect_rows(binary_t_tests(spark, odd_dir))
    assert {row[0] for row in actual} == set(posts[0]) - {
        "score",
        "link_flair_richtext",
        "media_embed",
    }
    for name, verdict, n1, n2, mean1, mean2, abs_t, critical_value, p_value in actual:
        values = sorted({post[name] for post in posts} - {None})
        if len(values) != 2:
            assert (verdict, n1, abs_t) == ("column not binary", None, None)
            continue
        groups = [scores_where(lambda post: post[name] == value) for value in values]
        assert (n1, n2, mean1, mean2, abs_t, p_value) == pytest.approx(
            brute_force.t_test(*groups)
        )
        assert brute_force.student_tail(critical_value, n1 + n2 - 2) == pytest.approx(
            0.1
        )
        assert verdict == (
            "Variable significant"
            if abs_t > critical_value
            else "Variable not significant"
        )


def test_subreddit_one_vs_rest_t_tests_on_edge_cases(spark, odd_dir):
    expected = []
    for subreddit in brute_force.subreddits(odd_tables()["posts_train"]):
        groups = [
            scores_where(lambda post: (post["subreddit"] == subreddit) == in_group)
            for in_group in (True, False)
        ]
        *stats, p_value = brute_force.t_test(*groups)
        expected.append(
            (subreddit, *stats, p_value, None if p_value is None else p_value < 0.1)
        )
    assert_same_rows(subreddit_t_tests(spark, odd_dir), expected, 1e-7)
