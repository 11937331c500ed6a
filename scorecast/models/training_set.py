"""One month of training data, with its vocabulary, per-fold moments and principal components."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.numbers import FOLD_COUNT, assign_fold
from scorecast.models.components import COMPONENT_COUNT, Components
from scorecast.models.inputs import MEASURED_INPUTS, input_names, filter_valid_posts
from scorecast.models.moments import GroupedMoments, compute_grouped_moments
from scorecast.operators.categories import Vocabulary
from scorecast.operators.features import Featurizer
from scorecast.schema import LABEL
from scorecast.sources.scratch import checkpoint

VECTOR = "_components"

# Each partition shuffles a histogram per active tree node, regardless of its size. Partition count and size
# therefore both scale with the square root of the row count, from PARTITION_ROWS up to MAX_PARTITION_ROWS each.
PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 5_000_000


class TrainingSet:
    """The valid rows of a feature DataFrame. Derived statistics are computed lazily and cached.

    PCA and linear models need a single scan. Set ``reread`` if the rows will be scanned again, as they are
    for tree models; the features are then computed once and checkpointed.
    """

    def __init__(
        self,
        features: DataFrame,
        vocabulary: Vocabulary,
        reread: bool = False,
        fold_count: int = FOLD_COUNT,
        component_count: int = COMPONENT_COUNT,
        partition_rows: int = PARTITION_ROWS,
    ):
        fold_col = assign_fold(F.col("created_utc"), fold_count).alias("fold")
        valid_df = vocabulary.with_index(filter_valid_posts(features))
        valid_df = valid_df.select(
            "id", LABEL, fold_col, vocabulary.index_column, *MEASURED_INPUTS
        )
        self.rows = checkpoint(valid_df) if reread else valid_df
        self.vocabulary = vocabulary
        self.component_count = component_count
        self.partition_rows = partition_rows
        self._reducing = threading.Lock()
        self._cache_users = 0

    @classmethod
    def from_posts(
        cls, posts_df: DataFrame, featurizer: Featurizer, reread: bool = False
    ) -> "TrainingSet":
        """Build a training set from cleaned posts. The vocabulary is fitted on all posts, including invalid ones."""
        return cls(
            featurizer.transform(filter_valid_posts(posts_df)),
            Vocabulary.fit(posts_df),
            reread,
        )

    @cached_property
    def folds(self) -> GroupedMoments:
        """The per-fold moments of the features and the label."""
        return compute_grouped_moments(
            self.rows, (*MEASURED_INPUTS, LABEL), F.col("fold"), self.vocabulary
        )

    @property
    def row_count(self) -> int:
        """The number of valid rows."""
        return self.folds.total().count

    @cached_property
    def components(self) -> Components:
        """The principal components, fitted on all folds."""
        input_cols = input_names(self.vocabulary.indicators)
        return Components.fit(
            self.folds.total(), input_cols, self.vocabulary, self.component_count
        )

    @cached_property
    def reduced_folds(self) -> GroupedMoments:
        """The per-fold moments of the principal components and the label."""
        project = self.components.project_moments
        groups = {fold: project(moments) for fold, moments in self.folds.groups.items()}
        return GroupedMoments(groups, project(self.folds.empty))

    @property
    def reduced_partitions(self) -> int:
        """The number of partitions for training tree models, based only on the row count."""
        return math.ceil(
            max(
                1,
                math.sqrt(self.row_count / self.partition_rows),
                self.row_count / MAX_PARTITION_ROWS,
            )
        )

    @property
    def reduced(self) -> DataFrame:
        """The PCA-reduced DataFrame, with each row's fold, label and component vector."""
        # Models are fitted concurrently, so lock to ensure they share a single copy.
        with self._reducing:
            return self._reduced

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the reduced DataFrame while fitting multiple models.

        The cache is reference-counted and is unpersisted when the last caller exits.
        """
        with self._reducing:
            if not self._cache_users:
                self._reduced.persist()
            self._cache_users += 1
        try:
            yield
        finally:
            with self._reducing:
                self._cache_users -= 1
                if not self._cache_users:
                    self._reduced.unpersist()

    @cached_property
    def _reduced(self) -> DataFrame:
        # Binning and bootstrap sampling depend on a row's partition and position, so partition and sort
        # by a content hash to make both deterministic.
        projected_df = self.components.project(
            self.rows.withColumn("_place", F.xxhash64(*self.rows.columns))
        )
        partitioned_df = projected_df.repartition(
            self.reduced_partitions, "_place"
        ).sortWithinPartitions("_place")
        return checkpoint(
            with_feature_vector(partitioned_df, self.components.names).select(
                "fold", LABEL, VECTOR
            )
        )


def with_feature_vector(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble ``input_cols`` into the feature vector for tree models, replacing nulls with 0."""
    elements_sql = ", ".join(f"coalesce({name}, 0D)" for name in input_cols)
    return df.withColumn(VECTOR, array_to_vector(F.expr(f"array({elements_sql})")))
