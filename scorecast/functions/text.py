"""Tokenization, text length features and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII word characters, so "café" gives "caf".
TOKEN_PATTERN = "[a-z0-9_]+"
NEUTRAL_MARGIN = 1e-9


def tokenize(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract lowercase tokens, preserving order and duplicates. Returns null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def length_columns(text: Column) -> dict[str, Column]:
    """Return the word count, text length and mean word length, keyed by column name.

    Only the ASCII space delimits words. Empty words from leading, trailing or repeated spaces are counted.
    """
    length = F.length(text)
    non_space_length = F.length(F.replace(text, F.lit(" ")))
    word_count = length - non_space_length + 1
    return {
        "word_count": word_count,
        "length_of_title": length,
        "avg_word_length": non_space_length / word_count,
    }


def sentiment_label(sentiment: Column) -> Column:
    """Label a score ``negative``, ``neutral`` or ``positive``. Scores within rounding error of zero are neutral."""
    return (
        F.when(sentiment > NEUTRAL_MARGIN, "positive")
        .when(sentiment < -NEUTRAL_MARGIN, "negative")
        .when(sentiment.isNotNull(), "neutral")
    )
