"""Shared DuckDB subqueries used by the SQL statements."""

from collections.abc import Sequence

from scorecast.schema import POST_FIELDS

POST_COLUMNS = ", ".join(POST_FIELDS)

BOTH_MONTHS = f"""(
    SELECT 'train' AS split, {POST_COLUMNS} FROM posts_train
    UNION ALL SELECT 'test', {POST_COLUMNS} FROM posts_test)"""

ENGLISH_POSTS = f"""(
    SELECT posts.*, coalesce(translated_text, title) AS title_translated, translated_text IS NOT NULL AS translated,
           regexp_extract_all(lower(coalesce(translated_text, title)), '[a-z0-9_]+') AS tokens
    FROM {BOTH_MONTHS} posts LEFT JOIN translations ON title = source_text)"""

TITLE_WORDS = f"""(
    SELECT title_translated, avg(polarity) AS polarity,
           list(word ORDER BY place) FILTER (word NOT IN (SELECT lower(word) FROM stop_words)) AS kept
    FROM (SELECT title_translated, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
          FROM (SELECT DISTINCT title_translated, tokens FROM {ENGLISH_POSTS}))
    LEFT JOIN lexicon ON word = token
    GROUP BY title_translated)"""

# Train and test posts with all row-level features (those that do not depend on other posts).
FEATURED_POSTS = rf"""(
    SELECT posts.*,
           CASE WHEN title IS NOT NULL THEN coalesce(polarity, 0) END AS title_sentiment,
           CASE WHEN title IS NOT NULL THEN coalesce(kept, []) END AS content_words,
           len(string_split(title_translated, ' '))::INT AS word_count,
           length(title_translated)::INT AS length_of_title,
           (length_of_title - word_count + 1) / word_count AS avg_word_length,
           make_timestamp(created_utc * 1000000) AS created_at,
           dayname(created_at) AS day_of_week,
           hour(created_at)::INT AS hour,
           (dayofweek(created_at) + 1)::INT AS week_day,
           regexp_replace(url, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g') AS bare_url,
           CASE WHEN url IS NOT NULL THEN coalesce(list_entropy(regexp_extract_all(bare_url, '(?s).')), 0) END
               AS entropy,
           len(regexp_extract_all(url, '\p{{Nd}}'))::INT AS no_of_digits,
           length(url)::INT AS url_length,
           (subreddit_type IS NOT DISTINCT FROM 'public')::INT AS subreddit_type_public,
           (subreddit_type IS NOT DISTINCT FROM 'archived')::INT AS subreddit_type_archived,
           (whitelist_status IS NOT DISTINCT FROM 'all_ads')::INT AS whitelist_status_all_ads,
           (whitelist_status IS NOT DISTINCT FROM 'promo_adult_nsfw')::INT AS whitelist_status_promo_adult_nsfw
    FROM {ENGLISH_POSTS} posts LEFT JOIN {TITLE_WORDS} USING (title_translated))"""

SUBREDDIT_VOCABULARY = """(
    SELECT subreddit, count(*) AS post_count,
           (row_number() OVER (ORDER BY subreddit IS NULL, count(*) DESC, subreddit) - 1)::INT AS number
    FROM posts_train GROUP BY subreddit)"""


def one_hot(relation: str) -> str:
    """Return SQL that adds ``subreddit_index`` and one-hot ``subreddit_flags`` using the training vocabulary."""
    return f"""(
        SELECT posts.*, levels, coalesce(number, levels)::INT AS subreddit_index,
               left(repeat('0', coalesce(number, levels)) || '1' || repeat('0', levels), levels) AS subreddit_flags
        FROM (SELECT *, (SELECT count(DISTINCT subreddit) FROM posts_train) AS levels FROM {relation}) posts
        LEFT JOIN {SUBREDDIT_VOCABULARY} USING (subreddit))"""


def by_key_kind(relation: str, key_columns: Sequence[str]) -> str:
    """Return SQL that unpivots ``key_columns`` into ``key_kind`` and ``key_value``, one row per post and key."""
    values = ", ".join(f"{name}::VARCHAR" for name in key_columns)
    return f"(SELECT *, unnest({list(key_columns)}) AS key_kind, unnest([{values}]) AS key_value FROM {relation})"


def source_totals(relation: str) -> str:
    """Return SQL that aggregates counts, mean score and the common-domain flag per author and per domain."""
    return f"""(
        SELECT key_kind, key_value, count(*) AS post_count, count(score) AS scored_count, avg(score) AS mean_score,
               CASE WHEN key_kind = 'domain' THEN (count(key_value) > 20)::INT END AS commondomain
        FROM {by_key_kind(relation, ["author", "domain"])} GROUP BY key_kind, key_value)"""


def correlations(subquery: str) -> str:
    """Return SQL for pairwise correlations over a long-format subquery of ``row_id``, ``name`` and ``value``."""
    return f"""
        WITH numbers AS MATERIALIZED {subquery}
        SELECT x.name AS column_x, y.name AS column_y, count(x.value + y.value) AS pair_count,
               nullif(corr(x.value, y.value), 'NaN') AS r
        FROM numbers x JOIN numbers y USING (row_id) GROUP BY x.name, y.name"""


def unpivot_numeric(relation: str, columns: Sequence[str]) -> str:
    """Return SQL that unpivots numeric ``columns`` into ``row_id``, ``name`` and ``value``."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    with_row_id = f"(SELECT *, row_number() OVER () AS row_id FROM {relation})"
    return f"(SELECT row_id, unnest({list(columns)}) AS name, unnest([{values}]) AS value FROM {with_row_id})"
