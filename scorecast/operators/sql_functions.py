"""Title and URL features exposed as Spark SQL functions."""

from pyspark.sql import DataFrame

from scorecast.functions.text import TOKEN_PATTERN
from scorecast.functions.urls import DIGIT_PATTERN, WHITE_SPACE, character_entropy
from scorecast.operators.words import Lexicon


def register_feature_functions(translations: DataFrame, lexicon: Lexicon) -> None:
    """Register four temporary functions in the session. Each returns null for a null argument.

    ``english_title(title)``, ``sentiment(text)``, ``url_entropy(url)`` and ``digit_count(text)`` match
    the DataFrame operators. They are SQL UDFs, so the optimizer inlines them into the calling
    query. ``english_title`` is planned as a join: group by title first if the titles are skewed.
    """
    spark = translations.sparkSession
    translations.createOrReplaceTempView("scorecast_translations")
    lexicon.entries.createOrReplaceTempView("scorecast_lexicon")
    spark.udf.register("character_entropy", character_entropy)
    definitions = {
        "english_title(title STRING) RETURNS STRING": """
            coalesce((SELECT max(translated_text) FROM scorecast_translations WHERE source_text = title), title)""",
        "sentiment(text STRING) RETURNS DOUBLE": _sentiment_body(lexicon),
        "url_entropy(url STRING) RETURNS DOUBLE": f"character_entropy(btrim(make_valid_utf8(url), '{WHITE_SPACE}'))",
        "digit_count(text STRING) RETURNS INT": f"regexp_count(text, r'{DIGIT_PATTERN}')",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _sentiment_body(lexicon: Lexicon) -> str:
    tokens_sql = f"regexp_extract_all(lower(text), r'{TOKEN_PATTERN}', 0)"
    if lexicon.inline is None:
        mean_sql = f"SELECT avg(value) FROM (SELECT explode({tokens_sql}) AS word) JOIN scorecast_lexicon USING (word)"
        return f"IF(text IS NULL, NULL, coalesce(({mean_sql}), 0))"
    return f"""
        aggregate(
            array_compact(transform({tokens_sql}, word -> {lexicon.inline.get_sql("word")})),
            struct(0D AS total, 0 AS count),
            (so_far, value) -> struct(so_far.total + value AS total, so_far.count + 1 AS count),
            final -> final.total / greatest(final.count, 1))"""
