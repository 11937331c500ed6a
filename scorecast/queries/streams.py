"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from scorecast.models.training_set import TrainingSet
from scorecast.models.tuning import LINEAR, fit_model
from scorecast.operators.features import Featurizer
from scorecast.operators.history import ScoreHistory, describe_totals
from scorecast.queries.dumps import CLEAN_MONTHLY_DUMPS_SQL
from scorecast.queries.encodings import out_of_sample_history_sql
from scorecast.queries.sql_parts import source_totals
from scorecast.schema import DUMP_LINE_SCHEMA, POST_SCHEMA
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables
from scorecast.streaming import jobs


def stream_clean_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw dump lines and return the cleaned posts."""
    lines = Tables(spark, data_dir).stream("dump_lines", DUMP_LINE_SCHEMA)
    return jobs.clean_dumps(lines, scratch_folder(spark, "dumps")).finish()


STREAM_CLEAN_DUMPS_SQL = CLEAN_MONTHLY_DUMPS_SQL


def stream_encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test posts and enrich them with author and domain score history from the training set."""
    tables = Tables(spark, data_dir)
    posts = tables.stream("posts_test", POST_SCHEMA)
    return jobs.encode_posts(
        posts, ScoreHistory.fit(tables.train), scratch_folder(spark, "encoded")
    ).finish()


STREAM_ENCODE_POSTS_SQL = f"""
    SELECT id, avg_author_score, domain_avg_score, commondomain FROM {out_of_sample_history_sql("posts_test")}"""


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model on the training set, then use it to score the streamed test posts."""
    tables = Tables(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    featurizer = Featurizer(tables.translations, tables.lexicon)
    fit_model(LINEAR, TrainingSet.from_posts(tables.train, featurizer)).save(
        spark, model_path
    )
    posts = tables.stream("posts_test", POST_SCHEMA)
    return jobs.score_posts(
        posts, featurizer, model_path, scratch_folder(spark, "scores")
    ).finish()


def stream_score_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training posts and incrementally update the author and domain lookups."""
    posts = Tables(spark, data_dir).stream("posts_train", POST_SCHEMA)
    return describe_totals(
        jobs.maintain_score_totals(posts, scratch_folder(spark, "totals")).finish()
    )


STREAM_SCORE_LOOKUPS_SQL = f"SELECT * FROM {source_totals('posts_train')}"


def stream_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test posts and aggregate post count and mean score by subreddit and creation hour."""
    posts = Tables(spark, data_dir).stream("posts_test", POST_SCHEMA)
    return jobs.maintain_hourly_scores(posts, scratch_folder(spark, "hours")).finish()


STREAM_HOURLY_SCORES_SQL = """
    SELECT date_trunc('hour', make_timestamp(created_utc * 1000000)) AS hour_start, subreddit,
           count(*) AS post_count, avg(score) AS mean_score
    FROM posts_test WHERE created_utc IS NOT NULL GROUP BY ALL"""


def stream_translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test posts and return the deduplicated queue of untranslated titles."""
    tables = Tables(spark, data_dir)
    posts = tables.stream("posts_test", POST_SCHEMA)
    return jobs.queue_untranslated(
        posts, tables.translations, scratch_folder(spark, "queue")
    ).finish()


STREAM_TRANSLATION_BACKLOG_SQL = """
    SELECT DISTINCT title, source_text IS NOT NULL AS failed_before
    FROM posts_test LEFT JOIN translations ON title = source_text
    WHERE title IS NOT NULL AND translated_text IS NULL"""
