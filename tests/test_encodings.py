"""Tests for author, domain and subreddit encodings and incremental updates to their stored aggregates."""

import pytest

from scorecast.operators.categories import Vocabulary, count_levels, with_level_encoding
from scorecast.operators.history import FoldedHistory, ScoreHistory
from scorecast.plans.lookups import merge_month, read_history, store_lookups
from tests.helpers import assert_same_rows, posts_frame, collect_rows


def author_scores_frame(spark, *author_scores):
    return posts_frame(
        spark, [{"author": author, "score": score} for author, score in author_scores]
    )


def test_null_authors_are_grouped_in_training_but_unseen_at_inference(spark):
    train_df = author_scores_frame(spark, ("a", 10), ("a", 20), ("b", 60), (None, 2))
    history = ScoreHistory.fit(train_df)
    encoded_train_df = history.encode_own(train_df).select("author", "avg_author_score")
    assert_same_rows(
        encoded_train_df, [("a", 15.0), ("a", 15.0), ("b", 60.0), (None, 2.0)]
    )
    encoded_test_df = history.encode(
        author_scores_frame(spark, ("a", 999), ("z", 999), (None, 999))
    ).select("author", "avg_author_score")
    assert_same_rows(encoded_test_df, [("a", 15.0), ("z", 23.0), (None, 23.0)])


def test_fallback_mean_weights_include_unscored_posts(spark):
    history = ScoreHistory.fit(
        author_scores_frame(
            spark, ("a", 10), ("a", None), ("b", 40), ("scoreless", None)
        )
    )
    assert collect_rows(
        history.encode(author_scores_frame(spark, ("scoreless", 1))), "avg_author_score"
    ) == [(20.0,)]


def test_common_domain_requires_more_than_twenty_posts(spark):
    train_df = posts_frame(
        spark,
        [
            {"domain": domain}
            for domain in ["twenty"] * 20 + ["more"] * 21 + [None] * 25
        ],
    )
    history = ScoreHistory.fit(train_df)
    for encoded_df in (history.encode_own(train_df), history.encode(train_df)):
        flags_df = encoded_df.select("domain", "domaincount", "commondomain").distinct()
        assert_same_rows(flags_df, [("twenty", 20, 0), ("more", 21, 1), (None, 0, 0)])


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    def get_author_means(holdout_score: int) -> list[tuple]:
        rows = [
            ("a", 10, holdout_score),
            ("solo", 20, holdout_score),
            ("a", 11, 4),
            ("b", 12, 8),
        ]
        posts_df = posts_frame(
            spark, [dict(zip(("author", "created_utc", "score"), row)) for row in rows]
        )
        return sorted(
            collect_rows(
                FoldedHistory.fit(posts_df).encode(posts_df).filter("fold = 0"),
                "author",
                "avg_author_score",
            )
        )

    assert get_author_means(0) == get_author_means(1000) == [("a", 4.0), ("solo", 6.0)]


def test_levels_are_indexed_by_frequency_then_code_point(spark):
    subreddits = [
        "b",
        "b",
        "a",
        "a",
        "🙂",
        "\N{FULLWIDTH TILDE}",
        "Z",
        None,
        None,
        None,
    ]
    vocabulary = Vocabulary.fit(
        posts_frame(spark, [{"subreddit": subreddit} for subreddit in subreddits])
    )
    assert vocabulary.levels == ("a", "b", "Z", "\N{FULLWIDTH TILDE}", "🙂")


@pytest.mark.parametrize("size", [0, 60])
def test_unseen_and_null_levels_set_no_indicator(spark, size):
    train_df = posts_frame(spark, [{"subreddit": str(i)} for i in range(size)])
    test_df = posts_frame(spark, [{"subreddit": "unseen"}, {}])
    encoded_df = with_level_encoding(test_df, count_levels(train_df))
    assert (
        collect_rows(encoded_df, "subreddit_index", "subreddit_flags")
        == [(size, "0" * size)] * 2
    )
    assert (
        collect_rows(Vocabulary.fit(train_df).with_index(test_df), "subreddit_index")
        == [(size,)] * 2
    )


def test_merge_month_is_idempotent(spark, tmp_path):
    path = str(tmp_path)
    april_df = author_scores_frame(spark, ("a", 3), ("new", None), (None, 8))
    merge_month(
        author_scores_frame(spark, ("a", 1), ("old", 5), (None, 2)), path, 200603
    )
    expected = [("old", 1, 5.0, "kept"), ("new", 1, 0.0, "inserted")]
    expected += [("a", 2, 4.0, "updated"), (None, 2, 10.0, "updated")]

    def merge_and_check_april():
        authors_df = merge_month(april_df, path, 200604).filter("key_kind = 'author'")
        assert_same_rows(
            authors_df.select("key_value", "post_count", "score_sum", "action"),
            expected,
        )

    merge_and_check_april()
    merge_and_check_april()
    # Simulate a job failure after April's files are written but before the write is committed.
    (tmp_path / "batch=200604" / "_SUCCESS").unlink()
    merge_and_check_april()
    with pytest.raises(ValueError, match="comes before"):
        merge_month(april_df, path, 200602)
    assert collect_rows(
        read_history(spark, path).encode(author_scores_frame(spark, ("a", 0))),
        "avg_author_score",
    ) == [(2.0,)]


def test_stored_lookups_match_freshly_fitted_encodings(spark, tmp_path):
    train_df = author_scores_frame(spark, ("a", 1), ("", 5), (None, 9))
    test_df = author_scores_frame(spark, ("a", 0), ("", 0), ("z", 0))
    store_lookups(train_df, str(tmp_path))
    assert_same_rows(
        read_history(spark, str(tmp_path)).encode(test_df),
        collect_rows(ScoreHistory.fit(train_df).encode(test_df)),
    )
