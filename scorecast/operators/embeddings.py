"""Skip-gram word embeddings with negative sampling, and mean-pooled title embeddings.

The vocabulary grows with the data, so the vectors stay in a DataFrame throughout. The objective depends only
on (word, context) co-occurrence counts, which are computed once and partitioned into tiles. Each step shuffles
a word's vectors once per tile that contains the word, rather than once per pair. It then sums each word's
gradient across tiles and applies one Newton step. The pairs are not reshuffled between steps.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import estimate_size_bytes, unique_column_name
from scorecast.functions import kernels
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

# Approximate number of negative samples, redrawn by word frequency at each step.
NOISE_WORDS = 1024
# L2 regularisation strength, as an equivalent number of pairs. Stabilises the vectors of rare words.
RIDGE = 5.0
# Approximate maximum number of distinct pairs per tile, regardless of skew in word frequency.
TILE_PAIRS = 2_000_000
TILE_SCHEMA = (
    "tile long, slot int, token string, partners array<int>, counts array<long>"
)
# Number of most frequent words whose vectors are broadcast. Only occurrences of other words are shuffled.
COMMON_WORDS = 50_000
# Target maximum of stored bytes per cached partition. Tiles and vectors use at least one partition per core.
KEPT_BYTES = 16 << 20


@dataclass(frozen=True)
class Embeddings:
    """Fitted word embeddings. ``vectors`` holds each training ``token`` with its ``occurrences`` and ``vector``."""

    size: int
    vectors: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        tokens_col: str,
        size: int = 5,
        window: int = 5,
        steps: int = 6,
        seed: int = 42,
    ) -> "Embeddings":
        """Train on the array column ``tokens_col``, one sentence per row. Words with no context get a zero vector.

        Windows are symmetric, so word and context vectors share an update rule and swap roles at each step.
        """
        tiles = materialize(
            _tile_pairs(
                materialize(_count_pairs(rows, tokens_col, window), "word-pairs")
            ),
            "word-tiles",
        )
        initial_context = F.array(
            *[2 * _uniform(seed, "start", dim) - 1 for dim in range(size)]
        )
        vectors_df = _count_words(rows, tokens_col, window).withColumns(
            {"own": _zeros(size), "context": initial_context}
        )
        vectors_df = materialize(vectors_df, "word-vectors")
        total_pairs = vectors_df.agg(F.sum("pair_count")).first()[0]
        with _cached_by_key(tiles, "tile") as cached_tiles:
            for step in range(steps if total_pairs else 0):
                negatives = _sample_negatives(
                    vectors_df, total_pairs, _uniform(seed, "noise", step)
                )
                with _cached_by_key(vectors_df, "token") as cached_vectors:
                    updated_df = _update_vectors(
                        cached_vectors,
                        _positive_gradients(cached_tiles, cached_vectors, size),
                        *negatives,
                    )
                    vectors_df = materialize(updated_df, "word-vectors")
        vector = F.when(F.col("pair_count") > 0, F.col("context")).otherwise(
            _zeros(size)
        )
        return cls(
            size, vectors_df.select("token", "occurrences", vector.alias("vector"))
        )

    @property
    def columns(self) -> list[str]:
        """The output column names, one per embedding dimension."""
        return [f"v{dim + 1}" for dim in range(self.size)]

    def as_columns(self) -> DataFrame:
        """Return each ``token`` with its ``occurrences`` and one column per embedding dimension."""
        dim_exprs = [
            f"vector[{dim}] AS {name}" for dim, name in enumerate(self.columns)
        ]
        return self.vectors.selectExpr("token", "occurrences", *dim_exprs)

    def transform(self, rows: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``token_count``, ``known_count`` and the mean vector. Out-of-vocabulary tokens count as zero vectors."""
        row_id_col = unique_column_name("_row", rows)
        length_col = unique_column_name("_length", rows)
        # Store the token count so that the token array is pruned from the join unless the caller uses it downstream.
        indexed_df = rows.withColumns(
            {
                row_id_col: F.monotonically_increasing_id(),
                length_col: F.array_size(tokens_col),
            }
        )
        indexed_df = materialize(indexed_df, "sentences")
        token_vectors = self._with_vectors(
            indexed_df.select(row_id_col, F.explode(tokens_col).alias("token"))
        )
        totals = token_vectors.groupBy(row_id_col).agg(
            F.count("vector").alias("_known"), _sum("vector", self.size).alias("_sum")
        )

        def default_to_zero(value: Column) -> Column:
            return F.when(F.col(length_col).isNotNull(), F.coalesce(value, F.lit(0)))

        counts = F.col(length_col).alias("token_count"), default_to_zero(
            F.col("_known")
        ).cast("int").alias("known_count")
        divisor = F.greatest(length_col, F.lit(1))
        means = [
            default_to_zero(F.col("_sum")[dim] / divisor).alias(name)
            for dim, name in enumerate(self.columns)
        ]
        return indexed_df.join(totals, row_id_col, "left").select(
            *rows.columns, *counts, *means
        )

    def _with_vectors(self, uses: DataFrame) -> DataFrame:
        """Add the ``vector`` of each ``token``, or null if the token is out of vocabulary."""
        top_words = self.vectors.orderBy(F.desc("occurrences"), "token").limit(
            COMMON_WORDS
        )
        broadcast_vectors = F.broadcast(
            materialize(top_words.select("token", "vector"), "common-words")
        )
        rare_tokens = uses.join(broadcast_vectors, "token", "left_anti")
        rare_vectors = join_lookup(
            rare_tokens, self.vectors.select("token", "vector"), ["token"]
        )
        return uses.join(broadcast_vectors, "token").unionByName(rare_vectors)


@contextmanager
def _cached_by_key(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Repartition a materialized DataFrame by ``key`` and cache it, so that joins on that key do not reshuffle it."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(rows) / KEPT_BYTES),
    )
    cached_df = rows.repartition(num_partitions, key).persist()
    try:
        # The planner only sees the partitioning once the cache is populated.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _count_words(rows: DataFrame, tokens_col: str, window: int) -> DataFrame:
    tokens = rows.select(
        F.array_size(tokens_col).alias("length"),
        F.posexplode(tokens_col).alias("place", "token"),
    )
    context_count = F.expr(
        f"least(place, {window}) + least(length - 1 - place, {window})"
    )
    return tokens.groupBy("token").agg(
        F.count("*").alias("occurrences"), F.sum(context_count).alias("pair_count")
    )


def _count_pairs(rows: DataFrame, tokens_col: str, window: int) -> DataFrame:
    """Count co-occurrences of each unordered word pair (``low``, ``high``) within the context window."""
    right_contexts = F.transform(
        tokens_col,
        lambda token, pos: F.struct(token, F.slice(tokens_col, pos + 2, window)),
    )
    pairs = rows.select(F.inline(right_contexts).alias("one", "ahead")).select(
        "one", F.explode("ahead").alias("other")
    )
    counts = pairs.groupBy(
        F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high")
    ).count()
    return counts.dropna()


def _tile_pairs(pairs: DataFrame) -> DataFrame:
    """Hash words into buckets and group the pairs into one tile per bucket pair, with a row per word in the tile."""
    num_buckets = max(2, math.ceil(math.sqrt(2 * pairs.count() / TILE_PAIRS)))
    buckets = [
        F.pmod(F.xxhash64(column), F.lit(num_buckets)) for column in ("low", "high")
    ]
    tiled_df = pairs.withColumn(
        "tile", F.least(*buckets) * num_buckets + F.greatest(*buckets)
    )
    return tiled_df.groupBy("tile").applyInArrow(kernels.number_words, TILE_SCHEMA)


def _positive_gradients(
    tiles: DataFrame, vectors_df: DataFrame, size: int
) -> DataFrame:
    """Return the gradient from positive pairs (``pull``) for each ``token``, summed across tiles."""
    pairs = tiles.filter(F.size("partners") > 0).drop("token")
    lookup_df = vectors_df.select("token", "own", "context").hint("merge")
    tile_vectors = tiles.selectExpr("tile AS home", "slot AS place", "token").join(
        lookup_df, "token"
    )
    cogrouped = pairs.groupBy("tile").cogroup(tile_vectors.groupBy("home"))
    gradients = cogrouped.applyInArrow(
        kernels.skip_gram_pulls, "token string, pull array<double>"
    )
    return gradients.groupBy("token").agg(_sum("pull", size).alias("pull"))


def _sample_negatives(
    vectors_df: DataFrame, total_pairs: int, random_value: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Sample words by frequency and return their context vectors and normalised sample weights."""
    expected_draws = F.col("pair_count") / total_pairs * NOISE_WORDS
    sampled_df = vectors_df.filter(random_value < expected_draws).select(
        "token", "context", F.greatest(expected_draws, F.lit(1.0))
    )
    _, vectors, weights = zip(*sorted(sampled_df.collect()), strict=True)
    return np.array(vectors), np.array(weights) / sum(weights)


def _update_vectors(
    vectors_df: DataFrame,
    gradients: DataFrame,
    negatives: np.ndarray,
    negative_weights: np.ndarray,
) -> DataFrame:
    """Apply one Newton step to ``own``, then swap it with ``context`` so that the next step updates the other side."""

    @F.arrow_udf("array<double>")
    def apply_newton_step(
        vectors: pa.Array, positive_gradients: pa.Array, pair_counts: pa.Array
    ) -> pa.Array:
        return kernels.skip_gram_step(
            vectors, positive_gradients, pair_counts, negatives, negative_weights, RIDGE
        )

    updated_vector = apply_newton_step(
        "own", F.coalesce("pull", _zeros(negatives.shape[1])), "pair_count"
    )
    return vectors_df.join(gradients, "token", "left").select(
        "token",
        "occurrences",
        "pair_count",
        F.col("context").alias("own"),
        updated_vector.alias("context"),
    )


def _uniform(*salts: int | str) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the ``token`` with the salts."""
    return F.shiftrightunsigned(F.xxhash64("token", *map(F.lit, salts)), 11) / 2**53


def _sum(vector_col: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(vector_col)[dim]) for dim in range(size)])


def _zeros(size: int) -> Column:
    return F.array_repeat(F.lit(0.0), size)
