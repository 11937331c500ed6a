"""Exploratory queries on the training month's score distribution and its relationship to other columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import KEY_COLUMNS, union_with_label
from scorecast.functions.calendar import calendar_columns
from scorecast.operators import distributions
from scorecast.operators.correlation import correlate
from scorecast.operators.profiling import scalar_columns
from scorecast.operators.ranking import rank_rows
from scorecast.operators.sketches import estimate_quartiles, frequent_values
from scorecast.operators.t_tests import compare_levels_with_rest, screen_binary_columns
from scorecast.plans.exploration import (
    CATEGORY_KINDS,
    NUMERIC_COLUMNS,
    OUTLIER_KINDS,
    RESPONSE_COLUMNS,
    SOURCE_KINDS,
    explore,
)
from scorecast.queries.sql_parts import (
    BOTH_MONTHS,
    by_key_kind,
    correlations,
    unpivot_numeric,
)
from scorecast.schema import LABEL
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables

# Box plot row limit per grouping column; None means no limit.
PLOTTED_ROWS = {"author": 300, "domain": 100, "subreddit": 7000, "subreddit_type": None}


def _time_features_sql(posts: str) -> str:
    timestamp_expr = "make_timestamp(created_utc * 1000000)"
    return f"(SELECT *, hour({timestamp_expr}) AS hour, dayname({timestamp_expr}) AS day_of_week FROM {posts})"


def _outlier_fences_sql(key_kinds: Sequence[str]) -> str:
    return f"""(
        SELECT *, quantile_cont(score, 0.25) OVER box AS q1, quantile_cont(score, 0.75) OVER box AS q3,
               q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM {by_key_kind(_time_features_sql("posts_train"), key_kinds)} WHERE key_value IS NOT NULL AND score IS NOT NULL
        WINDOW box AS (PARTITION BY key_kind, key_value))"""


def _box_stats_sql(key_kinds: Sequence[str]) -> str:
    return f"""
        SELECT key_kind, key_value, count(*) AS post_count, avg(score) AS mean_score, q1, median(score) AS median, q3,
               least(min(score) FILTER (score >= fence_low), q1) AS whisker_low,
               greatest(max(score) FILTER (score <= fence_high), q3) AS whisker_high,
               count(*) FILTER (score NOT BETWEEN fence_low AND fence_high) AS outlier_count
        FROM {_outlier_fences_sql(key_kinds)} GROUP BY key_kind, key_value, q1, q3"""


def mean_score_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by hour and by weekday for both months."""
    return distributions.mean_score_by_time(
        Tables(spark, data_dir).both_months, by=["split"]
    )


MEAN_SCORE_BY_TIME_SQL = f"""
    SELECT split, key_kind, key_value, count(*) AS post_count, avg(score) AS mean_score
    FROM {by_key_kind(_time_features_sql(BOTH_MONTHS), ["hour", "day_of_week"])} GROUP BY ALL"""


def complete_row_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate score, comment count and the five flags over rows where all seven are non-null."""
    return correlate(
        Tables(spark, data_dir).train, RESPONSE_COLUMNS, complete_rows=True
    )


COMPLETE_ROW_CORRELATIONS_SQL = correlations(
    unpivot_numeric(
        f"(FROM posts_train WHERE COLUMNS({list(RESPONSE_COLUMNS)}) IS NOT NULL)",
        RESPONSE_COLUMNS,
    )
)


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all cleaned numeric and boolean columns using pairwise-complete rows."""
    return correlate(Tables(spark, data_dir).train)


PAIRWISE_CORRELATIONS_SQL = correlations(
    unpivot_numeric("posts_train", NUMERIC_COLUMNS)
)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each of 24 score buckets from 0 to 600."""
    return distributions.histogram(Tables(spark, data_dir).train)


SCORE_HISTOGRAM_SQL = """
    SELECT score_from, score_from + 25 AS score_to, count(score) AS post_count
    FROM range(0, 600, 25) buckets(score_from)
    LEFT JOIN (FROM posts_train WHERE score BETWEEN 0 AND 600) ON least(score // 25 * 25, 575) = score_from
    GROUP BY score_from"""


def score_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of score against creation time and against comment count."""
    return distributions.scatter_density(Tables(spark, data_dir).train)


SCORE_SCATTER_DENSITY_SQL = """
    SELECT x_column, (floor(x / width) * width)::BIGINT AS x_from, (floor(score / 25) * 25)::BIGINT AS score_from,
           count(*) AS post_count
    FROM (SELECT score, unnest(['created_utc', 'num_comments']) AS x_column,
                 unnest([created_utc, num_comments]) AS x, unnest([86400, 10]) AS width FROM posts_train)
    WHERE x IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def score_boxes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of score per subreddit, subreddit type, weekday and hour."""
    posts = Tables(spark, data_dir).train.withColumns(
        calendar_columns(F.col("created_utc"))
    )
    return _box_measures(posts, CATEGORY_KINDS)


SCORE_BOXES_BY_CATEGORY_SQL = _box_stats_sql(CATEGORY_KINDS)


def score_boxes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of score per author and per domain."""
    return _box_measures(Tables(spark, data_dir).train, SOURCE_KINDS)


SCORE_BOXES_BY_SOURCE_SQL = _box_stats_sql(SOURCE_KINDS)


def score_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose score is an outlier for their author, domain or subreddit."""
    scores = distributions.scores_by_key(Tables(spark, data_dir).train, OUTLIER_KINDS)
    outliers = distributions.box_outliers(
        scores, distributions.box_figures(scores, KEY_COLUMNS), KEY_COLUMNS
    )
    return outliers.select(*KEY_COLUMNS, "id", LABEL, "fence_low", "fence_high", "side")


SCORE_BOX_OUTLIERS_SQL = f"""
    SELECT key_kind, key_value, id, score, fence_low, fence_high,
           CASE WHEN score < fence_low THEN 'low' ELSE 'high' END AS side
    FROM {_outlier_fences_sql(OUTLIER_KINDS)} WHERE score NOT BETWEEN fence_low AND fence_high"""


def sorted_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked rows for box plots: the first N by author, domain and subreddit, and all by subreddit type."""
    posts = Tables(spark, data_dir).train
    sort_order = [F.asc_nulls_last(name) for name in ("key_value", "id", LABEL)]
    ranked = {
        key_kind: rank_rows(
            posts.select(F.col(key_kind).alias("key_value"), "id", LABEL),
            sort_order,
            limit,
        )
        for key_kind, limit in PLOTTED_ROWS.items()
    }
    return union_with_label("key_kind", ranked).select(
        "key_kind", "row_rank", "key_value", "id", LABEL
    )


SORTED_HEAD_ROWS_SQL = f"""
    SELECT key_kind, row_number() OVER (PARTITION BY key_kind ORDER BY key_value, id, score) AS row_rank,
           key_value, id, score
    FROM {by_key_kind("posts_train", list(PLOTTED_ROWS))}
    QUALIFY row_rank <= CASE key_kind WHEN 'author' THEN 300 WHEN 'domain' THEN 100 WHEN 'subreddit' THEN 7000
                                      ELSE row_rank END"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the stored correlation, box, histogram and scatter plots as one long-format table."""
    return explore(
        Tables(spark, data_dir).read("posts_train"),
        scratch_folder(spark, "exploration"),
    ).numbers()


EXPLORATION_REPORT_SQL = f"""
    SELECT 'correlation' AS figure, column_x AS item, column_y AS measure, r AS amount
    FROM ({COMPLETE_ROW_CORRELATIONS_SQL})
    UNION ALL SELECT 'pairwise_correlation', column_x, column_y, r FROM ({PAIRWISE_CORRELATIONS_SQL})
    UNION ALL SELECT 'histogram', score_from::VARCHAR, 'post_count', post_count FROM ({SCORE_HISTOGRAM_SQL})
    UNION ALL SELECT 'scatter_' || x_column, x_from::VARCHAR, score_from::VARCHAR, post_count
    FROM ({SCORE_SCATTER_DENSITY_SQL})
    UNION ALL SELECT 'box_' || key_kind, key_value, unnest({list(distributions.BOX_MEASURES)}),
                     unnest([{", ".join(distributions.BOX_MEASURES)}])
    FROM ({_box_stats_sql(SOURCE_KINDS + CATEGORY_KINDS)})"""


def binary_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw scalar column is binary and, if so, t-test the difference in mean score."""
    posts = Tables(spark, data_dir).read("posts_train")
    return screen_binary_columns(posts, scalar_columns(posts.drop(LABEL)))


def subreddit_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-vs-rest t-test on the scores of each subreddit."""
    return compare_levels_with_rest(Tables(spark, data_dir).train, "subreddit")


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quartiles per domain and subreddit with a single shuffle of small sketches."""
    return estimate_quartiles(
        distributions.scores_by_key(
            Tables(spark, data_dir).train, ["domain", "subreddit"]
        ),
        KEY_COLUMNS,
    )


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors and domains with about 0.4% or more of the posts: all at or above 0.5%, none below 0.3%."""
    frequent = frequent_values(
        Tables(spark, data_dir).train, SOURCE_KINDS, min_share=0.004, max_error=0.0005
    )
    return frequent.filter("value IS NOT NULL").toDF(
        *KEY_COLUMNS, "post_estimate", "total_posts"
    )


def _box_measures(posts: DataFrame, key_kinds: Sequence[str]) -> DataFrame:
    box_stats = distributions.box_figures(
        distributions.scores_by_key(posts, key_kinds), KEY_COLUMNS
    )
    return box_stats.select(*KEY_COLUMNS, *distributions.BOX_MEASURES)
