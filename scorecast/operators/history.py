"""Target encoding of authors and domains from historical post scores.

Posts are aggregated to one row of totals per key, which allows map-side partial aggregation, and the totals
are then joined back. A window partitioned by the key would send every post of a hot key to a single task.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.frames import (
    KEY_COLUMNS,
    unpivot_keys,
    create_local_dataframe,
    union_splits,
)
from scorecast.functions.numbers import FOLD_COUNT, assign_fold
from scorecast.operators.joins import HotKeys, join_lookup
from scorecast.schema import LABEL
from scorecast.sources.scratch import checkpoint

# The mean score feature column for each kind of key.
MEAN_COLUMNS = {"author": "avg_author_score", "domain": "domain_avg_score"}
TOTAL_COLUMNS = ("post_count", "scored_count", "score_sum")
TOTALS_SCHEMA = "key_kind string, key_value string, post_count bigint, scored_count bigint, score_sum double"

# A domain is common if it has more posts than this.
COMMON_DOMAIN_POSTS = 20


def score_totals(
    posts: DataFrame, kinds: Sequence[str] = tuple(MEAN_COLUMNS), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate post count, scored count and score sum per author and domain, including nulls. Supports streaming."""
    return (
        unpivot_keys(posts, kinds, *by, LABEL)
        .groupBy(*KEY_COLUMNS, *by)
        .agg(
            F.count("*").alias("post_count"),
            F.count(LABEL).alias("scored_count"),
            F.sum(F.coalesce(F.col(LABEL).cast("double"), F.lit(0.0))).alias(
                "score_sum"
            ),
        )
    )


def merge_totals(stored_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the rows to upsert: each key in ``new_totals`` with its stored totals added and its merge ``action``."""
    join_condition = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in KEY_COLUMNS
    ]
    return (
        new_totals.alias("new")
        .join(stored_totals.alias("stored"), join_condition, "left")
        .selectExpr(
            *[f"new.{name}" for name in KEY_COLUMNS],
            *[
                f"new.{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in TOTAL_COLUMNS
            ],
            "IF(stored.post_count IS NULL, 'inserted', 'updated') AS action",
        )
    )


def describe_totals(totals: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Format totals for reporting: counts, ``mean_score`` and, for domains, ``commondomain``."""
    is_common = F.when(F.col("key_kind") == "domain", _is_common(_non_null_key_count()))
    return totals.select(
        *KEY_COLUMNS,
        "post_count",
        "scored_count",
        _mean().alias("mean_score"),
        is_common.alias("commondomain"),
        *extra_cols,
    )


class ScoreHistory:
    """Target encoder backed by per-key totals of historical posts."""

    def __init__(
        self, totals: DataFrame, common_domain_posts: int = COMMON_DOMAIN_POSTS
    ):
        self.totals = totals
        self.common_domain_posts = common_domain_posts

    @classmethod
    def fit(
        cls, posts: DataFrame, common_domain_posts: int = COMMON_DOMAIN_POSTS
    ) -> "ScoreHistory":
        """Aggregate author and domain totals in one scan of the posts."""
        return cls(checkpoint(score_totals(posts)), common_domain_posts)

    @cached_property
    def fallbacks(self) -> dict[str, float | None]:
        """The fallback score for unseen keys of each kind: the average of per-key means, weighted by post count."""
        weighted_mean = _weighted_mean(_mean(), F.col("post_count"))
        return dict(self.totals.groupBy("key_kind").agg(weighted_mean).collect())

    def lookups(self) -> DataFrame:
        """Return the totals with each key's ``mean_score`` and the ``fallback_score`` for its kind."""
        fallback = F.coalesce(
            *[
                F.when(F.col("key_kind") == kind, self._fallback(kind))
                for kind in MEAN_COLUMNS
            ]
        )
        return self.totals.withColumns(
            {"mean_score": _mean(), "fallback_score": fallback}
        )

    def encode_own(
        self, posts: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Encode the posts that the history was fitted on. Each mean includes the post's own score.

        Null keys form one group. For training, use :class:`FoldedHistory` instead to avoid target leakage.
        """
        return self._attach(posts, hot_keys, match_nulls=True)

    def encode(self, posts: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Encode new posts. Keys that are null, unseen or have no scored posts get the fallback score."""
        imputed_cols = {
            column: F.coalesce(column, self._fallback(kind))
            for kind, column in MEAN_COLUMNS.items()
        }
        return self._attach(posts, hot_keys, match_nulls=False).withColumns(
            imputed_cols
        )

    def keep_known(self, posts: DataFrame, kind: str) -> DataFrame:
        """Filter to posts whose ``kind`` key (author or domain) is in the history, and add its mean score."""
        return join_lookup(posts, self._lookup(kind), [kind], "inner")

    def _attach(
        self, posts: DataFrame, hot_keys: HotKeys | None, match_nulls: bool
    ) -> DataFrame:
        hot_keys = hot_keys or HotKeys(posts, list(MEAN_COLUMNS))
        domain_lookup = self._lookup(
            "domain", _non_null_key_count().alias("domaincount")
        )
        df = join_lookup(
            posts,
            self._lookup("author"),
            ["author"],
            match_nulls=match_nulls,
            keys_from=hot_keys,
        )
        df = join_lookup(
            df, domain_lookup, ["domain"], match_nulls=match_nulls, keys_from=hot_keys
        )
        count = F.coalesce("domaincount", F.lit(0))
        return df.withColumns(
            {
                "domaincount": count,
                "commondomain": _is_common(count, self.common_domain_posts),
            }
        )

    def _lookup(self, kind: str, *extra_cols: Column) -> DataFrame:
        return _select_key_kind(
            self.totals, kind, _mean().alias(MEAN_COLUMNS[kind]), *extra_cols
        )

    def _fallback(self, kind: str) -> Column:
        return F.lit(self.fallbacks.get(kind)).cast("double")


class FoldedHistory:
    """Out-of-fold target encoder that keeps a training post's own score from leaking into its features.

    ``per_key`` holds each key's overall totals, plus its out-of-fold post counts and means as arrays indexed by fold.
    """

    def __init__(self, per_key: DataFrame, num_folds: int):
        self.per_key = per_key
        self.folds = num_folds

    @classmethod
    def fit(cls, posts: DataFrame, num_folds: int = FOLD_COUNT) -> "FoldedHistory":
        """Aggregate author and domain totals for all folds in one scan of the posts."""

        def sum_out_of_fold(column: str) -> Column:
            return F.expr(
                f"array({', '.join(f'sum(IF(fold = {fold}, 0, {column}))' for fold in range(num_folds))})"
            )

        per_fold = score_totals(
            posts.withColumn("fold", assign_fold(F.col("created_utc"), num_folds)),
            by=["fold"],
        )
        per_key = per_fold.groupBy(*KEY_COLUMNS).agg(
            *[F.sum(column).alias(column) for column in TOTAL_COLUMNS],
            sum_out_of_fold("post_count").alias("outside_posts"),
            F.zip_with(
                sum_out_of_fold("score_sum"),
                sum_out_of_fold("scored_count"),
                F.try_divide,
            ).alias("outside_means"),
        )
        return cls(checkpoint(per_key), num_folds)

    @property
    def whole(self) -> ScoreHistory:
        """The combined history of all folds, for encoding new posts."""
        return ScoreHistory(self.per_key.select(*KEY_COLUMNS, *TOTAL_COLUMNS))

    def encode(self, posts: DataFrame) -> DataFrame:
        """Add ``fold``, the out-of-fold means (equivalent to :meth:`ScoreHistory.encode` fitted on the other folds)
        and ``commondomain``, which does not depend on the label and is therefore computed over all folds.
        """
        fallback_exprs = [
            _weighted_mean(F.col("outside_means")[fold], F.col("outside_posts")[fold])
            for fold in range(self.folds)
        ]
        fallbacks = dict(
            self.per_key.groupBy("key_kind").agg(F.array(*fallback_exprs)).collect()
        )
        df = posts.withColumn("fold", assign_fold(F.col("created_utc"), self.folds))
        hot_keys = HotKeys(posts, list(MEAN_COLUMNS))
        for kind, column in MEAN_COLUMNS.items():
            lookup = _select_key_kind(
                self.per_key,
                kind,
                "outside_means",
                _non_null_key_count().alias(f"_{kind}_posts"),
            )
            fallback = F.lit(fallbacks.get(kind)).cast("array<double>")
            mean = F.coalesce(
                F.get("outside_means", F.col("fold")), F.get(fallback, F.col("fold"))
            )
            df = (
                join_lookup(df, lookup, [kind], keys_from=hot_keys)
                .withColumn(column, mean)
                .drop("outside_means")
            )
        is_common = _is_common(F.coalesce("_domain_posts", F.lit(0)))
        return df.withColumn("commondomain", is_common).drop(
            "_author_posts", "_domain_posts"
        )


def key_coverage(train: DataFrame, test: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """For each kind of key, count the test posts whose key is ``seen`` in training, ``unseen`` or ``missing``."""
    test_keys = (
        unpivot_keys(union_splits(train, test), kinds, "split")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("count_if(split = 'test') AS posts"),
            F.expr("bool_or(split = 'train') AS seen"),
        )
        .filter("posts > 0")
    )
    status_expr = "CASE WHEN key_value IS NULL THEN 'missing' WHEN seen THEN 'seen' ELSE 'unseen' END AS status"
    zero_rows = [
        (kind, status, None, 0)
        for kind in kinds
        for status in ("seen", "unseen", "missing")
    ]
    schema = "key_kind string, status string, key_value string, posts bigint"
    zero_counts = create_local_dataframe(test.sparkSession, zero_rows, schema)
    counts = (
        zero_counts.union(
            test_keys.selectExpr("key_kind", status_expr, "key_value", "posts")
        )
        .groupBy("key_kind", "status")
        .agg(
            F.sum("posts").alias("post_count"), F.count("key_value").alias("key_count")
        )
    )
    total_posts = F.sum("post_count").over(Window.partitionBy("key_kind"))
    return counts.withColumn("post_share", F.try_divide("post_count", total_posts))


def _select_key_kind(totals: DataFrame, kind: str, *columns: str | Column) -> DataFrame:
    """Select the rows for one kind of key, renaming ``key_value`` to match the join key in the posts."""
    return totals.filter(F.col("key_kind") == kind).select(
        F.col("key_value").alias(kind), *columns
    )


def _mean() -> Column:
    return F.try_divide("score_sum", "scored_count")


def _weighted_mean(mean: Column, weight: Column) -> Column:
    return F.sum(mean * weight) / F.sum(F.when(mean.isNotNull(), weight))


def _non_null_key_count() -> Column:
    """Return the post count, or 0 for a null key so that a missing domain is never flagged as common."""
    return F.expr("IF(key_value IS NULL, 0, post_count)")


def _is_common(count: Column, threshold: int = COMMON_DOMAIN_POSTS) -> Column:
    return (count > threshold).cast("int")
