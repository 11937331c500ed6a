"""Queries that fit author, domain and subreddit encodings on the training month and apply them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorecast.operators.categories import count_levels, with_level_encoding
from scorecast.operators.history import (
    FoldedHistory,
    ScoreHistory,
    describe_totals,
    key_coverage,
    score_totals,
)
from scorecast.plans.lookups import merge_month, store_lookups
from scorecast.queries.sql_parts import (
    BOTH_MONTHS,
    SUBREDDIT_VOCABULARY,
    by_key_kind,
    one_hot,
    source_totals,
)
from scorecast.session import run_concurrently
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables

MEANS = ("avg_author_score", "domain_avg_score")
COVERED_KINDS = ("author", "domain", "subreddit")


def subreddit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training month's subreddits by frequency and map each to its one-hot column."""
    return count_levels(Tables(spark, data_dir).train)


SUBREDDIT_VOCABULARY_SQL = f"""
    SELECT number AS subreddit_index, subreddit, post_count,
           CASE WHEN subreddit IS NOT NULL THEN 'subreddit_' || number END AS indicator_column
    FROM {SUBREDDIT_VOCABULARY}"""


def score_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the author and domain lookups, with the fallback score for unseen keys."""
    return store_lookups(
        Tables(spark, data_dir).train, scratch_folder(spark, "lookups")
    ).drop("score_sum")


SCORE_LOOKUP_TABLES_SQL = f"""
    SELECT * EXCLUDE (commondomain),
           sum(mean_score * post_count) OVER kind / sum(post_count) FILTER (mean_score IS NOT NULL) OVER kind
               AS fallback_score
    FROM {source_totals("posts_train")} WINDOW kind AS (PARTITION BY key_kind)"""


def encode_train_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training posts with author and domain mean scores, a common-domain flag and the subreddit encoding."""
    train = Tables(spark, data_dir).train
    encoded = _fit_and_encode(train, train, ScoreHistory.encode_own)
    return encoded.select(
        "id",
        *MEANS,
        "domaincount",
        "commondomain",
        "subreddit_index",
        "subreddit_flags",
    )


def in_sample_history_sql(posts: str) -> str:
    """Build SQL that adds in-sample history features, which include each training post's own score."""
    return f"""(
        SELECT *, avg(score) OVER (PARTITION BY author) AS avg_author_score,
               avg(score) OVER (PARTITION BY domain) AS domain_avg_score,
               count(domain) OVER (PARTITION BY domain) AS domaincount, (domaincount > 20)::INT AS commondomain
        FROM {posts})"""


ENCODE_TRAIN_POSTS_SQL = f"""
    SELECT id, avg_author_score, domain_avg_score, domaincount, commondomain, subreddit_index, subreddit_flags
    FROM {one_hot(in_sample_history_sql("posts_train"))}"""


def encode_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test posts with the score history and subreddit encoding fitted on the training month."""
    tables = Tables(spark, data_dir)
    encoded = _fit_and_encode(tables.test, tables.train, ScoreHistory.encode)
    return encoded.select(
        "id", *MEANS, "commondomain", "subreddit_index", "subreddit_flags"
    )


def out_of_sample_history_sql(posts: str) -> str:
    """Build SQL that joins the training month's history features to later posts."""
    return f"""(
        WITH lookups AS ({SCORE_LOOKUP_TABLES_SQL}),
        authors AS (FROM lookups WHERE key_kind = 'author'), domains AS (FROM lookups WHERE key_kind = 'domain')
        SELECT posts.*, coalesce(authors.mean_score, (SELECT max(fallback_score) FROM authors)) AS avg_author_score,
               coalesce(domains.mean_score, (SELECT max(fallback_score) FROM domains)) AS domain_avg_score,
               (coalesce(domains.post_count, 0) > 20)::INT AS commondomain
        FROM {posts} posts
        LEFT JOIN authors ON author = authors.key_value LEFT JOIN domains ON domain = domains.key_value)"""


ENCODE_TEST_POSTS_SQL = f"""
    SELECT id, avg_author_score, domain_avg_score, commondomain, subreddit_index, subreddit_flags
    FROM {one_hot(out_of_sample_history_sql("posts_test"))}"""


def encode_known_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only test posts by authors seen in training, with each author's mean training score."""
    tables = Tables(spark, data_dir)
    history = ScoreHistory(score_totals(tables.train, ["author"]))
    return history.keep_known(tables.test, "author").select(
        "id", "author", "score", "avg_author_score"
    )


ENCODE_KNOWN_AUTHORS_SQL = """
    SELECT id, author, score, avg_author_score
    FROM posts_test
    JOIN (SELECT author, avg(score) AS avg_author_score FROM posts_train GROUP BY author) USING (author)"""


def out_of_fold_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training posts with out-of-fold author and domain mean scores to prevent target leakage."""
    train = Tables(spark, data_dir).train
    return FoldedHistory.fit(train).encode(train).select("id", "fold", *MEANS)


OUT_OF_FOLD_SCORE_MEANS_SQL = f"""
    WITH posts AS (SELECT *, coalesce((created_utc % 10 + 10) % 10, 0)::INT AS fold FROM posts_train),
    means AS (
        SELECT held, key_kind, key_value, count(*) AS n, avg(score) AS mean
        FROM (SELECT *, unnest(range(10)) AS held FROM {by_key_kind("posts", ["author", "domain"])})
        WHERE held != fold GROUP BY ALL HAVING mean IS NOT NULL),
    fallbacks AS (SELECT held, key_kind, sum(n * mean) / sum(n) AS mean FROM means GROUP BY ALL)
    SELECT id, fold, coalesce(a.mean, any_a.mean) AS avg_author_score, coalesce(d.mean, any_d.mean) AS domain_avg_score
    FROM posts
    LEFT JOIN means a ON a.held = fold AND a.key_kind = 'author' AND a.key_value = author
    LEFT JOIN means d ON d.held = fold AND d.key_kind = 'domain' AND d.key_value = domain
    LEFT JOIN fallbacks any_a ON any_a.held = fold AND any_a.key_kind = 'author'
    LEFT JOIN fallbacks any_d ON any_d.held = fold AND any_d.key_kind = 'domain'"""


def merge_month_into_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the test month into the training month's stored lookups and return the result."""
    tables = Tables(spark, data_dir)
    path = scratch_folder(spark, "totals")
    merge_month(tables.train, path, month=1)
    return describe_totals(merge_month(tables.test, path, month=2), "action")


MERGE_MONTH_INTO_LOOKUPS_SQL = f"""
    SELECT merged.*, CASE WHEN earlier.post_count IS NULL THEN 'inserted'
                          WHEN earlier.post_count = merged.post_count THEN 'kept' ELSE 'updated' END AS action
    FROM {source_totals(BOTH_MONTHS)} merged LEFT JOIN {source_totals("posts_train")} earlier
    ON merged.key_kind = earlier.key_kind AND merged.key_value IS NOT DISTINCT FROM earlier.key_value"""


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test posts by whether their author, domain or subreddit is seen in training, unseen or missing."""
    tables = Tables(spark, data_dir)
    return key_coverage(tables.train, tables.test, COVERED_KINDS)


ENCODING_COVERAGE_SQL = f"""
    WITH known AS (SELECT DISTINCT key_kind, key_value, true AS seen FROM {by_key_kind("posts_train", COVERED_KINDS)}),
    posts AS (
        SELECT id, key_kind, key_value,
               CASE WHEN key_value IS NULL THEN 'missing' WHEN seen THEN 'seen' ELSE 'unseen' END AS status
        FROM {by_key_kind("posts_test", COVERED_KINDS)} LEFT JOIN known USING (key_kind, key_value))
    SELECT key_kind, status, count(id) AS post_count, count(DISTINCT key_value) AS key_count,
           count(id) / (SELECT nullif(count(*), 0) FROM posts_test) AS post_share
    FROM (SELECT *, unnest(['seen', 'unseen', 'missing']) AS status
          FROM (SELECT unnest({list(COVERED_KINDS)}) AS key_kind))
    LEFT JOIN posts USING (key_kind, status) GROUP BY key_kind, status"""


def _fit_and_encode(
    posts: DataFrame,
    train: DataFrame,
    encode: Callable[[ScoreHistory, DataFrame], DataFrame],
) -> DataFrame:
    fit_tasks = [
        partial(ScoreHistory.fit, train),
        lambda: with_level_encoding(posts, count_levels(train)),
    ]
    return encode(*run_concurrently(train.sparkSession, fit_tasks))
