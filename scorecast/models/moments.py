"""Counts, means and covariances: the sufficient statistics for PCA and linear models.

Moments of disjoint sets of rows can be merged. A single scan grouped by fold or month therefore covers every
combination of folds and every penalty, whereas fitting each from the raw rows would take hundreds of scans.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scorecast.functions import kernels
from scorecast.operators.categories import Vocabulary
from scorecast.operators.summaries import summarise_batches


@dataclass(frozen=True)
class Moments:
    """The count, means and centred cross products of a set of rows.

    ``names`` lists the numeric columns, then the one-hot indicators of a categorical column. ``products`` holds
    the centred cross products of every column with every numeric column. Those between two indicators are
    derived from their means, so the size grows only linearly with the number of category levels.
    """

    names: tuple[str, ...]
    count: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        left, right = (
            (moments.count, moments.means, moments.products)
            for moments in (self, other)
        )
        return Moments(self.names, *kernels.merge_moments(left, right))

    def mean(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the named columns."""
        return self.means[self._places(names)]

    def variance(self, name: str) -> float:
        """Return the population variance of one column; exactly 0 if it is constant."""
        return float(self.variances([name])[0])

    def variances(self, names: Sequence[str]) -> np.ndarray:
        """Return the population variances of the named columns."""
        indicator_means = self.means[self.products.shape[1] :]
        all_variances = np.concatenate(
            [
                self.products.diagonal() / max(self.count, 1),
                indicator_means - indicator_means * indicator_means,
            ]
        )
        return all_variances[self._places(names)]

    def covariance_times(self, names: Sequence[str], vectors: np.ndarray) -> np.ndarray:
        """Multiply the named columns' covariance matrix by column vectors, without materialising the matrix."""
        indices = self._places(names)
        numeric_count = self.products.shape[1]
        padded = np.zeros((len(self.names), vectors.shape[1]))
        padded[indices] = vectors
        numeric_cov = self.products / max(self.count, 1)
        indicator_means = self.means[numeric_count:, None]
        result = numeric_cov @ padded[:numeric_count]
        result[:numeric_count] += numeric_cov[numeric_count:].T @ padded[numeric_count:]
        result[numeric_count:] += indicator_means * (
            padded[numeric_count:] - indicator_means.T @ padded[numeric_count:]
        )
        return result[indices]

    def covariance(self, names: Sequence[str]) -> np.ndarray:
        """Return the population covariance matrix of a small set of columns, or zeros if there are no rows."""
        indices = self._places(names)
        is_numeric = indices < self.products.shape[1]
        means = self.means[indices]
        matrix = np.diag(means) - np.outer(means, means)
        numeric_cov = self.products[np.ix_(indices, indices[is_numeric])] / max(
            self.count, 1
        )
        matrix[:, is_numeric] = numeric_cov
        matrix[is_numeric, :] = numeric_cov.T
        return matrix

    def _places(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self._place_of[name] for name in names], dtype=int)

    @cached_property
    def _place_of(self) -> dict[str, int]:
        return {name: index for index, name in enumerate(self.names)}


@dataclass(frozen=True)
class GroupedMoments:
    """The moments of each group present in the data."""

    groups: dict[Hashable, Moments]
    empty: Moments

    def __getitem__(self, group: Hashable) -> Moments:
        return self.groups.get(group, self.empty)

    def total(self) -> Moments:
        """Merge the moments of all groups."""
        return sum(self.groups.values(), self.empty)

    def without(self, excluded_group: Hashable) -> Moments:
        """Merge the moments of all groups except ``excluded_group``."""
        return sum(
            (
                moments
                for group, moments in self.groups.items()
                if group != excluded_group
            ),
            self.empty,
        )


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_col: Column,
    vocabulary: Vocabulary | None = None,
) -> GroupedMoments:
    """Compute per-group moments of ``columns`` and the vocabulary's indicators in a single scan.

    The input must not contain nulls.
    """
    columns = tuple(columns)
    names = (*columns, *vocabulary.indicators) if vocabulary else columns
    level_count = len(names) - len(columns)
    indexed_df, level_expr = (
        (vocabulary.with_index(df), vocabulary.index_column)
        if vocabulary
        else (df, "0")
    )
    numeric_df = indexed_df.withColumn("_group", group_col).selectExpr(
        "_group",
        f"{level_expr} AS _level",
        *[f"double({name}) AS {name}" for name in columns],
    )

    def compute_batch_moments(batch: pa.RecordBatch) -> dict[Hashable, tuple]:
        values = kernels.as_matrix(batch, columns)
        levels = batch.column("_level").to_numpy()
        return {
            group: kernels.compute_moments(
                values[:, row_indices], levels[row_indices], level_count
            )
            for group, row_indices in kernels.group_indices_by_label(
                batch.column("_group")
            ).items()
        }

    summaries = summarise_batches(
        numeric_df, compute_batch_moments, kernels.merge_moments
    )
    empty = Moments(
        names, 0, np.zeros(len(names)), np.zeros((len(names), len(columns)))
    )
    return GroupedMoments(
        {group: Moments(names, *summaries[group]) for group in sorted(summaries)}, empty
    )
