"""Hashed term frequencies and TF-IDF weights: fixed-width text features that need no vocabulary."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.numbers import double_sql

BUCKETS = 15


def count_columns(num_buckets: int = BUCKETS) -> list[str]:
    """Return the names of the term frequency columns."""
    return [f"tf_{bucket}" for bucket in range(num_buckets)]


def with_hashed_counts(
    df: DataFrame, words_col: str, num_buckets: int = BUCKETS
) -> DataFrame:
    """Add ``tf_<bucket>``, the term frequency of each hash bucket. Null input gives null counts."""
    filled = df.withColumn("_words", F.coalesce(words_col, F.array()))
    hashed = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=num_buckets
    ).transform(filled)
    tf_df = hashed.withColumn(
        "_counts", F.when(F.col(words_col).isNotNull(), vector_to_array("_counts"))
    )
    columns = [
        f"int(_counts[{bucket}]) AS {name}"
        for bucket, name in enumerate(count_columns(num_buckets))
    ]
    return tf_df.selectExpr("*", *columns).drop("_words", "_counts")


@dataclass(frozen=True)
class InverseFrequencies:
    """Inverse document frequency of each bucket in the training data: ``ln((num_docs + 1) / (doc_freq + 1))``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, tf_df: DataFrame, num_buckets: int = BUCKETS) -> "InverseFrequencies":
        """Fit IDF weights on hashed term frequencies. Empty documents are counted; null documents are not."""
        num_docs, *doc_freqs = tf_df.selectExpr(
            "count(tf_0)",
            *[f"count_if({name} > 0)" for name in count_columns(num_buckets)],
        ).first()
        return cls(
            tuple(math.log((num_docs + 1) / (doc_freq + 1)) for doc_freq in doc_freqs)
        )

    @property
    def columns(self) -> list[str]:
        """The names of the TF-IDF columns."""
        return [f"tf_idf_{bucket}" for bucket in range(len(self.weights))]

    def transform(self, tf_df: DataFrame) -> DataFrame:
        """Add ``tf_idf_<bucket>`` to a DataFrame with hashed term frequencies."""
        terms = zip(
            count_columns(len(self.weights)), self.weights, self.columns, strict=True
        )
        return tf_df.selectExpr(
            "*",
            *[f"{tf_col} * {double_sql(idf)} AS {name}" for tf_col, idf, name in terms],
        )
