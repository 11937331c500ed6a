"""The feature pipeline for posts, composed from the individual operators."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import repartition_small_input
from scorecast.functions.calendar import calendar_columns
from scorecast.functions.text import length_columns, tokenize
from scorecast.functions.urls import url_columns
from scorecast.operators.categories import indicator_columns
from scorecast.operators.joins import HotKeys
from scorecast.operators.translation import translate
from scorecast.operators.words import Lexicon, StopWords

TOKENS = "title_tokenized"
CONTENT_WORDS = "title_stopwords_removed"


def with_tokens(
    posts: DataFrame, translations: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the English title and its tokens."""
    translated_df = translate(
        repartition_small_input(posts), translations, hot_keys or posts
    )
    return translated_df.withColumn(TOKENS, tokenize(F.col("title_translated")))


def with_content_words(tokenized_df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add the title tokens with stop words removed."""
    return stop_words.remove(tokenized_df, TOKENS, CONTENT_WORDS)


class Featurizer:
    """Computes row-level post features, using the same logic for training and scoring."""

    def __init__(self, translations: DataFrame, lexicon: DataFrame):
        self.translations = translations
        self.lexicon = Lexicon(lexicon)

    def with_sentiment(
        self, posts: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add the English title, its tokens and ``title_sentiment``."""
        return self.lexicon.with_sentiment(
            with_tokens(posts, self.translations, hot_keys), TOKENS, "title_sentiment"
        )

    def transform(self, posts: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add the title, calendar, URL and categorical indicator features.

        ``hot_keys`` holds the skewed titles of the same posts, detected upstream of any expensive transformation.
        """
        return self.with_sentiment(posts, hot_keys).withColumns(self._row_columns)

    @cached_property
    def _row_columns(self) -> dict[str, Column]:
        return {
            **length_columns(F.col("title_translated")),
            **calendar_columns(F.col("created_utc")),
            **url_columns(F.col("url")),
            **indicator_columns(),
        }
