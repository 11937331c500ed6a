"""Word-level lookups on tokenized text: sentiment, stop words and other per-word values."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import (
    create_local_dataframe,
    union_with_label,
    unique_column_name,
)
from scorecast.functions.lookups import InlineMap
from scorecast.operators.joins import join_lookup
from scorecast.schema import LABEL
from scorecast.sources.scratch import materialize

MAX_INLINE_WORDS = 20_000


class WordLookup:
    """A lookup table of ``word`` and ``value``, unique on ``word``.

    A table of up to ``max_inline`` words is inlined in the query plan to avoid a shuffle. A larger one is joined
    to the exploded words, and only the matches are joined back to their rows. Both strategies give the same result.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self.entries = entries.toDF("word", "value").dropna()
        self.max_inline = max_inline

    @cached_property
    def inline(self) -> InlineMap | None:
        """The table as an inline expression, or None if it exceeds ``max_inline`` words."""
        rows = self.entries.take(self.max_inline + 1)
        value_type = self.entries.schema["value"].dataType.simpleString()
        return (
            InlineMap(dict(rows), value_type) if len(rows) <= self.max_inline else None
        )

    def with_values(
        self,
        df: DataFrame,
        words_col: str,
        output_col: str,
        summarise: Callable[[Column], Column] = lambda values: values,
    ) -> DataFrame:
        """Look up each word in ``words_col`` (null if unknown) and add ``summarise(values)`` as ``output_col``."""
        if self.inline is not None:
            return df.withColumn(
                output_col,
                summarise(F.transform(words_col, lambda word: self.inline.get(word))),
            )

        id_col = unique_column_name("_row", df)
        matches_col = unique_column_name("_hits", df)
        indexed = materialize(
            df.withColumn(id_col, F.monotonically_increasing_id()), "texts"
        )
        exploded = indexed.select(
            id_col, F.posexplode(words_col).alias("place", "word")
        )
        matched = join_lookup(exploded, self._stored, ["word"], "inner", packed=True)
        per_row = matched.groupBy(id_col).agg(
            F.sort_array(F.collect_list(F.struct("place", "value"))).alias(matches_col)
        )
        joined = indexed.join(per_row.hint("merge"), id_col, "left")
        return joined.withColumn(
            output_col, summarise(_align_by_position(F.col(matches_col), words_col))
        ).drop(id_col, matches_col)

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self.entries, "words")


class Lexicon(WordLookup):
    """A sentiment lexicon built from a table of ``token`` and ``polarity``. Entries match exactly as written."""

    def __init__(self, lexicon: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        super().__init__(lexicon.select("token", "polarity"), max_inline)

    def with_sentiment(
        self, df: DataFrame, words_col: str, output_col: str
    ) -> DataFrame:
        """Add the mean polarity over all matched word occurrences: 0 if none match, null for null input."""
        return self.with_values(df, words_col, output_col, _mean_or_zero)


class StopWords(WordLookup):
    """A stop word list built from a ``word`` column, which is lowercased and deduplicated."""

    def __init__(self, stop_words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        super().__init__(
            stop_words.select(F.lower("word"), F.lit(True)).distinct(), max_inline
        )

    @classmethod
    def english(cls, spark: SparkSession) -> "StopWords":
        """Load Spark's default English stop words, for jobs that are not given a list."""
        return cls(
            create_local_dataframe(
                spark,
                zip(StopWordsRemover.loadDefaultStopWords("english")),
                "word string",
            )
        )

    def remove(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the stop words removed, preserving word order and duplicates."""
        if self.inline is not None:
            return df.withColumn(
                output_col,
                F.filter(words_col, lambda word: self.inline.get(word).isNull()),
            )
        flagged = self.with_values(df, words_col, "_stopped")
        return flagged.withColumn(
            output_col, unmatched_words(words_col, "_stopped")
        ).drop("_stopped")


def unmatched_words(words_col: str, values: str) -> Column:
    """Return the words whose element in the parallel array column ``values`` is null."""
    return F.array_compact(
        F.zip_with(words_col, values, lambda word, value: F.when(value.isNull(), word))
    )


def word_scores(df: DataFrame, words_col: str) -> DataFrame:
    """Return the post count, total occurrences and mean post score for each ``token``."""
    # After sorting a title's words, a word's first occurrence is the one that differs from its predecessor.
    titles = df.select(LABEL, F.sort_array(words_col).alias("sorted"))
    tokens = titles.selectExpr(
        LABEL,
        "inline(arrays_zip(sorted, array_prepend(sorted, NULL))) AS (token, previous)",
    )
    is_first = ~F.col("token").eqNullSafe(F.col("previous"))
    return (
        tokens.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(
            F.count_if(is_first).alias("post_count"),
            F.count("*").alias("occurrences"),
            F.avg(F.when(is_first, F.col(LABEL))).alias("mean_score"),
        )
    )


def compare_stop_lists(
    df: DataFrame, words_col: str, stop_lists: Mapping[str, StopWords]
) -> DataFrame:
    """Return each ``token`` removed by any stop list, with a flag per list and its occurrence and post counts."""
    entries = union_with_label(
        "list", {name: stop_words.entries for name, stop_words in stop_lists.items()}
    )
    flags = [F.bool_or(F.col("list") == name).alias(name) for name in stop_lists]
    flags_df = entries.groupBy(F.col("word").alias("token")).agg(*flags)
    # Count only the stop words in each title, so the rest of the vocabulary is never shuffled.
    matched = WordLookup(flags_df.select("token", "token")).with_values(
        df, words_col, "_stopped", F.array_compact
    )
    return (
        word_scores(matched, "_stopped")
        .join(flags_df, "token")
        .select("token", *stop_lists, "occurrences", "post_count")
    )


def _align_by_position(matches: Column, words_col: str) -> Column:
    """Expand sorted matches to an array parallel to ``words_col``: each ``value`` at index ``place``, else null."""

    def pad_with_nulls(match: Column, index: Column) -> Column:
        gap = match["place"] - F.coalesce(
            F.get(matches, index - 1)["place"] + 1, F.lit(0)
        )
        return F.concat(F.array_repeat(F.lit(None), gap), F.array(match["value"]))

    values = F.coalesce(F.flatten(F.transform(matches, pad_with_nulls)), F.array())
    return F.zip_with(words_col, values, lambda word, value: value)


def _mean_or_zero(values: Column) -> Column:
    return F.aggregate(
        F.array_compact(values),
        F.expr("struct(0D AS total, 0 AS count)"),
        lambda acc, value: F.struct(
            (acc["total"] + value).alias("total"), (acc["count"] + 1).alias("count")
        ),
        lambda acc: acc["total"] / F.greatest(acc["count"], F.lit(1)),
    )
