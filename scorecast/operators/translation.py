"""Translate titles to English using a table of cached translations, and keep that table up to date.

Translations are applied with a join. The external service is called only for distinct titles missing from the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.joins import HotKeys, join_lookup, prefilter_by_keys

TRANSLATION_COLUMNS = ("translated_text", "source_lang", "fetched_at")


def translate(
    posts: DataFrame,
    translations: DataFrame,
    keys_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Add ``title_translated`` and ``translated``, falling back to the original title if no translation succeeded."""
    lookup = translations.filter("translated_text IS NOT NULL").selectExpr(
        "source_text AS title", "translated_text"
    )
    columns = {
        "title_translated": F.coalesce("translated_text", "title"),
        "translated": F.isnotnull("translated_text"),
    }
    return (
        join_lookup(posts, lookup, ["title"], keys_from=keys_from)
        .withColumns(columns)
        .drop("translated_text")
    )


def find_untranslated_titles(posts: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each distinct untranslated title with its ``post_count`` and a ``failed_before`` flag."""
    titles = (
        posts.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("post_count"))
    )
    statuses = translations.selectExpr(
        "source_text AS title", "translated_text IS NULL AS failed_before"
    )
    attempts = prefilter_by_keys(statuses, posts.select("title"))
    return (
        titles.join(attempts, "title", "left")
        .filter("failed_before IS NOT FALSE")
        .fillna({"failed_before": False})
    )


def get_translation_upserts(translations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows to upsert, each with its ``action``, to keep the latest successful translation per text.

    Timestamp ties between responses are broken by the highest request ID. An existing row is replaced if it
    failed, has no timestamp or is strictly older, so replaying the same responses is idempotent.
    """
    latest = (
        responses.filter("translated_text IS NOT NULL")
        .groupBy("source_text")
        .agg(
            F.max(
                F.struct("fetched_at", "request_id", "translated_text", "source_lang")
            ).alias("reply")
        )
    )
    existing = prefilter_by_keys(
        translations, responses.select("source_text")
    ).selectExpr(
        "source_text",
        "'updated' AS action",
        "IF(translated_text IS NULL, NULL, fetched_at) AS answered_at",
    )
    return (
        latest.join(existing, "source_text", "left")
        .filter("answered_at IS NULL OR answered_at < reply.fetched_at")
        .selectExpr(
            "source_text",
            *[f"reply.{name}" for name in TRANSLATION_COLUMNS],
            "coalesce(action, 'inserted') AS action",
        )
    )
