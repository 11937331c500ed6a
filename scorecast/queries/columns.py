"""Queries that profile, prune and audit the columns of the raw monthly tables."""

from pyspark.sql import DataFrame, SparkSession

from scorecast.frames import union_splits
from scorecast.operators.cleaning import clean_posts
from scorecast.operators.profiling import (
    compare_verdicts,
    scalar_columns,
    profile_columns,
)
from scorecast.operators.sketches import estimate_profile
from scorecast.plans.ingest import prune_months
from scorecast.queries.sql_parts import BOTH_MONTHS
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables


def _fill_nulls_sql(table: str) -> str:
    return f"(SELECT * REPLACE (coalesce(whitelist_status, 'no_status') AS whitelist_status) FROM {table})"


def _unpivot_sql(table: str, columns: str = "*") -> str:
    return f"""(
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS({columns}))))"""


def _verdicts_sql(table: str) -> str:
    return f"""(
        SELECT column_name, count(*) AS value_count,
               coalesce(sum(n) FILTER (value IS NULL), 0) / sum(n) AS null_share, max(n) / sum(n) AS top_share,
               CASE WHEN value_count = 1 THEN 'constant'
                    WHEN value_count = 2 AND bool_and(value IS NULL OR value IN ('', '[]')) AND null_share > 0
                        THEN 'constant'
                    WHEN value_count = 2 AND count(*) FILTER (value IN ('', '[deleted]')) = 2 THEN 'constant'
                    WHEN column_name IN ('media_embed', 'secure_media_embed') THEN 'embed'
                    WHEN null_share >= 0.8 THEN 'sparse'
                    WHEN top_share >= 0.9 THEN 'dominant'
                    WHEN column_name IN ('parent_whitelist_status', 'subreddit_id', 'subreddit_name_prefixed',
                                         'permalink', 'id') THEN 'redundant'
                    ELSE 'keep' END AS verdict
        FROM (SELECT column_name, value, count(*) AS n FROM {_unpivot_sql(table)} GROUP BY ALL) GROUP BY column_name)"""


def _remaining_nulls_sql(table: str) -> str:
    return f"(SELECT column_name, count(*) - count(value) AS nulls FROM {_unpivot_sql(_fill_nulls_sql(table))} GROUP BY ALL)"


def prune_columns_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both months without uninformative columns and return each raw column's training-month verdict."""
    tables = Tables(spark, data_dir)
    return prune_months(
        tables.read("posts_train"),
        tables.read("posts_test"),
        scratch_folder(spark, "pruned"),
    )


PRUNE_COLUMNS_BY_PROFILE_SQL = f"""
    SELECT verdicts.*, verdict != 'keep' AND column_name NOT IN ('id', 'score') AS dropped,
           CASE WHEN NOT dropped THEN train.nulls END AS train_nulls_left,
           CASE WHEN NOT dropped THEN test.nulls END AS test_nulls_left
    FROM {_verdicts_sql("posts_train")} verdicts
    JOIN {_remaining_nulls_sql("posts_train")} train USING (column_name)
    JOIN {_remaining_nulls_sql("posts_test")} test USING (column_name)"""


def prune_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's pruning verdict between the training and test months."""
    tables = Tables(spark, data_dir)
    return compare_verdicts(tables.read("posts_train"), tables.read("posts_test"))


PRUNE_VERDICT_CHANGES_SQL = f"""
    SELECT column_name, train.null_share AS train_null_share, test.null_share AS test_null_share,
           train.top_share AS train_top_share, test.top_share AS test_top_share,
           train.verdict AS train_verdict, test.verdict AS test_verdict, train.verdict != test.verdict AS changed
    FROM {_verdicts_sql("posts_train")} train JOIN {_verdicts_sql("posts_test")} test USING (column_name)"""


def cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both months without the columns on the fixed drop list and with null ``whitelist_status`` filled."""
    tables = Tables(spark, data_dir)
    return union_splits(
        clean_posts(tables.read("posts_train")), clean_posts(tables.read("posts_test"))
    )


CLEANED_POSTS_SQL = f"SELECT * FROM {_fill_nulls_sql(BOTH_MONTHS)}"


def cleaned_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per cleaned column in both months."""
    tables = Tables(spark, data_dir)
    train, test = (
        profile_columns(clean_posts(posts).drop("id"))
        for posts in (tables.train, tables.test)
    )
    return union_splits(train, test).select(
        "split", "column_name", "row_count", "null_count", "distinct_count"
    )


CLEANED_COLUMN_AUDIT_SQL = f"""
    SELECT split, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count
    FROM {_unpivot_sql(_fill_nulls_sql(BOTH_MONTHS), "* EXCLUDE (split, id)")} GROUP BY split, column_name"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and top-value share of each scalar column, for months too large to shuffle."""
    posts = Tables(spark, data_dir).read("posts_train")
    return estimate_profile(posts, scalar_columns(posts))
