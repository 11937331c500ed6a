"""Queries that apply and maintain the stored translations."""

from pyspark.sql import DataFrame, SparkSession

from scorecast.operators.translation import find_untranslated_titles, translate
from scorecast.plans.translations import TranslationStore
from scorecast.queries.sql_parts import BOTH_MONTHS, ENGLISH_POSTS
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables
from scorecast.sources.translation_service import LoggedReplies


def translate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's English title and whether it came from the stored translations."""
    tables = Tables(spark, data_dir)
    return translate(
        tables.both_months.select("split", "id", "title"), tables.translations
    )


TRANSLATE_TITLES_SQL = (
    f"SELECT split, id, title, title_translated, translated FROM {ENGLISH_POSTS}"
)


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each untranslated title with its post count."""
    tables = Tables(spark, data_dir)
    return find_untranslated_titles(tables.both_months, tables.translations)


TRANSLATION_BACKLOG_SQL = f"""
    SELECT title, count(*) AS post_count, source_text IS NOT NULL AS failed_before
    FROM {BOTH_MONTHS} LEFT JOIN translations ON title = source_text
    WHERE title IS NOT NULL AND translated_text IS NULL GROUP BY title, source_text"""


def translate_backlog_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the train and test backlog by replaying logged service responses, and return the updated store.

    A data directory has no live service configured; the ``translate-backlog`` command runs the same job against one.
    """
    tables = Tables(spark, data_dir)
    store = TranslationStore(spark, scratch_folder(spark, "translations"))
    store.start_from(tables.translations)
    store.translate_backlog(
        tables.both_months, LoggedReplies(tables.translation_replies)
    )
    return store.read()


TRANSLATE_BACKLOG_BY_SERVICE_SQL = f"""
    WITH answers AS (
        SELECT DISTINCT ON (source_text) * EXCLUDE (request_id) FROM translation_replies
        WHERE translated_text IS NOT NULL AND source_text IN (SELECT title FROM ({TRANSLATION_BACKLOG_SQL}))
        ORDER BY fetched_at DESC, request_id DESC)
    SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at)
    FROM (FROM answers UNION ALL BY NAME FROM translations ANTI JOIN answers USING (source_text))"""


def merge_translation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged service responses into the translation store and return the merged table."""
    tables = Tables(spark, data_dir)
    store = TranslationStore(spark, scratch_folder(spark, "translations"))
    store.start_from(tables.translations)
    return store.merge_replies(tables.translation_replies)


MERGE_TRANSLATION_REPLIES_SQL = """
    WITH best AS (
        SELECT DISTINCT ON (source_text) * EXCLUDE (request_id) FROM translation_replies
        WHERE translated_text IS NOT NULL ORDER BY fetched_at DESC, request_id DESC),
    changes AS (
        SELECT best.*, CASE WHEN stored.source_text IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM best LEFT JOIN translations stored ON best.source_text = stored.source_text
        WHERE stored.translated_text IS NULL OR stored.fetched_at IS NULL OR stored.fetched_at < best.fetched_at)
    SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at)
    FROM (FROM changes
          UNION ALL BY NAME SELECT *, 'kept' AS action FROM translations ANTI JOIN changes USING (source_text))"""
