"""Categorical encoding: indicators for fixed levels, and a one-hot vocabulary fitted on the training month."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.operators.joins import join_lookup
from scorecast.operators.ranking import rank_rows
from scorecast.sources.scratch import materialize

# The subreddit types and ad statuses that are encoded as model features.
MODEL_LEVELS = {
    "subreddit_type": ("public", "archived"),
    "whitelist_status": ("all_ads", "promo_adult_nsfw"),
}


def indicator_columns(
    levels: Mapping[str, Sequence[str]] = MODEL_LEVELS,
) -> dict[str, Column]:
    """Return a 0/1 column ``<column>_<level>`` for each given level. Other levels and null map to 0."""
    return {
        f"{column}_{level}": F.col(column).eqNullSafe(level).cast("int")
        for column, column_levels in levels.items()
        for level in column_levels
    }


def count_levels(df: DataFrame, column: str = "subreddit") -> DataFrame:
    """Return each level's ``post_count``, index and indicator column name, indexed as in :class:`Vocabulary`.

    Null ranks last and has no indicator. The result is a DataFrame, so it scales to high-cardinality columns.
    """
    ranked_df = rank_rows(_level_counts(df, column), _level_order(column))
    index = (F.col("row_rank") - 1).cast("int")
    indicator = F.when(
        F.col(column).isNotNull(), F.concat(F.lit(f"{column}_"), index.cast("string"))
    )
    return ranked_df.select(
        index.alias(f"{column}_index"),
        column,
        "post_count",
        indicator.alias("indicator_column"),
    )


def with_level_encoding(
    df: DataFrame, levels: DataFrame, column: str = "subreddit"
) -> DataFrame:
    """Add ``<column>_index`` and ``<column>_flags`` from the output of :func:`count_levels`, without collecting it."""
    index_col = f"{column}_index"
    lookup_df = materialize(
        levels.filter(F.col(column).isNotNull()).select(column, index_col), "levels"
    )
    num_levels = lookup_df.count()
    indexed_df = join_lookup(df, lookup_df, [column]).fillna({index_col: num_levels})
    return indexed_df.withColumn(
        f"{column}_flags", one_hot_string(F.col(index_col), num_levels)
    )


def one_hot_string(index: Column, num_levels: int) -> Column:
    """One-hot encode ``index`` as a string of ``num_levels`` zeros and ones, using a single expression."""
    return F.substring(
        F.overlay(F.repeat(F.lit("0"), num_levels), F.lit("1"), index + 1),
        1,
        num_levels,
    )


@dataclass(frozen=True)
class Vocabulary:
    """The levels of a categorical column, most frequent first. Models and stored schemas have one entry per level.

    Applying the same vocabulary to every month keeps the indicators consistent across months. Unseen
    levels and null share the index after the last level, which has no indicator.
    """

    column: str
    levels: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str = "subreddit") -> "Vocabulary":
        """Index the non-null levels by descending frequency, breaking ties in code point order."""
        counts = _level_counts(df.filter(F.col(column).isNotNull()), column)
        sorted_counts = counts.toArrow().sort_by(
            [("post_count", "descending"), (column, "ascending")]
        )
        return cls(column, tuple(sorted_counts[column].to_pylist()))

    @property
    def index_column(self) -> str:
        """The name of the level index column."""
        return f"{self.column}_index"

    @property
    def indicators(self) -> list[str]:
        """The names of the indicator columns, in level order."""
        return [f"{self.column}_{index}" for index in range(len(self.levels))]

    def with_index(self, df: DataFrame) -> DataFrame:
        """Add the level index. If the categorical column was dropped, ``df`` must already have the index column."""
        if self.column not in df.columns:
            return df
        return self.with_values(
            df.drop(self.index_column),
            self.index_column,
            range(len(self.levels) + 1),
            "int",
        )

    def with_values(
        self, df: DataFrame, output_col: str, values: Sequence, value_type: str
    ) -> DataFrame:
        """Add the value at each row's level index. The lookup table is broadcast only if it is small enough."""
        *level_values, default = values
        if self.column in df.columns:
            join_key = self.column
            entries = zip(self.levels, level_values, strict=True)
            key_type = "string"
        else:
            join_key = self.index_column
            entries = enumerate(level_values)
            key_type = "int"
        lookup_df = create_local_dataframe(
            df.sparkSession,
            entries,
            f"{join_key} {key_type}, {output_col} {value_type}",
        )
        return join_lookup(df, lookup_df, [join_key]).withColumn(
            output_col, F.coalesce(output_col, F.lit(default).cast(value_type))
        )


def _level_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("post_count"))


def _level_order(column: str) -> list[Column]:
    return [F.col(column).isNull(), F.desc("post_count"), F.col(column)]
