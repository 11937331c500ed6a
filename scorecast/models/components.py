"""Principal component analysis (PCA) of the unscaled input features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.functions.numbers import weighted_sum_sql
from scorecast.models.moments import Moments
from scorecast.operators.categories import Vocabulary
from scorecast.schema import LABEL

COMPONENT_COUNT = 6

# The eigensolver starts from the subspace spanned by the highest-variance features.
INITIAL_SUBSPACE_SIZE = 96
TOLERANCE = 1e-13


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors of the feature covariance matrix, one per row of ``loadings``, by descending eigenvalue."""

    vocabulary: Vocabulary
    inputs: tuple[str, ...]
    loadings: tuple[tuple[float, ...], ...]
    explained_shares: tuple[float | None, ...]

    @classmethod
    def fit(
        cls,
        moments: Moments,
        input_cols: Sequence[str],
        vocabulary: Vocabulary,
        component_count: int = COMPONENT_COUNT,
    ) -> "Components":
        """Fit the principal components, choosing signs so that each one's largest-magnitude loading is positive."""
        eigenvalues, loadings = _leading_eigenvectors(
            moments, input_cols, component_count
        )
        # Treat magnitudes that differ only by floating-point noise as ties, and take the first.
        max_indices = np.abs(loadings).round(12).argmax(axis=1, keepdims=True)
        signs = np.sign(np.take_along_axis(loadings, max_indices, axis=1))
        total_variance = float(moments.variances(input_cols).sum())
        variance_ratios = tuple(
            max(float(value), 0.0) / total_variance if total_variance > 0 else None
            for value in eigenvalues
        )
        return cls(
            vocabulary,
            tuple(input_cols),
            tuple(map(tuple, (loadings * signs).tolist())),
            variance_ratios,
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the component columns."""
        return tuple(f"pc{number}" for number in range(1, len(self.loadings) + 1))

    def project(self, features_df: DataFrame) -> DataFrame:
        """Add each component's dot product with the row's uncentred features, or null if any feature is null.

        At most one indicator is set per row, so their contribution is looked up by category level. Nulls
        propagate through the sums as NaN, because a null check per term would make the generated code too
        large for the JVM to compile.
        """
        indicators = self.vocabulary.indicators
        numeric_cols = sorted(set(self.inputs) - set(indicators))
        cast_exprs = [
            f"coalesce(double({name}), double('NaN')) AS _{name}"
            for name in numeric_cols
        ]
        weights = dict(zip(self.inputs, map(list, zip(*self.loadings)), strict=True))
        zero_weights = [0.0] * len(self.names)
        component_exprs = []
        for i, name in enumerate(self.names):
            numeric_sum = weighted_sum_sql(
                {f"_{column}": weights[column][i] for column in numeric_cols}
            )
            component_exprs.append(
                f"nanvl({numeric_sum} + _level_part[{i}], NULL) AS {name}"
            )
        level_weights = [
            weights.get(indicator, zero_weights) for indicator in (*indicators, None)
        ]
        encoded_df = self.vocabulary.with_values(
            features_df, "_level_part", level_weights, "array<double>"
        )
        prepared_df = encoded_df.selectExpr("*", *cast_exprs)
        return prepared_df.select(*features_df.columns, *map(F.expr, component_exprs))

    def project_moments(self, moments: Moments) -> Moments:
        """Convert the moments of the features and label into those of the components and label."""
        columns = (*self.inputs, LABEL)
        projection = np.zeros((len(self.names) + 1, len(columns)))
        projection[:-1, :-1], projection[-1, -1] = self.loadings, 1.0
        products = (
            projection @ moments.covariance_times(columns, projection.T) * moments.count
        )
        return Moments(
            (*self.names, LABEL),
            moments.count,
            projection @ moments.mean(columns),
            products,
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance ratio."""
        rows = [
            (
                component + 1,
                feature_index,
                self.inputs[feature_index],
                loading,
                self.explained_shares[component],
            )
            for (component, feature_index), loading in np.ndenumerate(self.loadings)
        ]
        schema = "component int, slot int, feature string, loading double, explained_share double"
        return create_local_dataframe(spark, rows, schema)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Components":
        """Deserialize the components from a parsed JSON document."""
        return cls(
            Vocabulary(
                document["vocabulary"]["column"],
                tuple(document["vocabulary"]["levels"]),
            ),
            tuple(document["inputs"]),
            tuple(map(tuple, document["loadings"])),
            tuple(document["explained_shares"]),
        )


def _leading_eigenvectors(
    moments: Moments, input_cols: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenvalues and eigenvectors (as rows) of the covariance matrix using block Lanczos.

    The problem is solved in a small subspace, which is extended with the residuals until convergence. Memory
    and time per iteration are linear in the number of features, which includes one per subreddit.
    """
    initial_indices = np.argsort(-moments.variances(input_cols), kind="stable")[
        : max(INITIAL_SUBSPACE_SIZE, k)
    ]
    basis = np.zeros((len(input_cols), len(initial_indices)))
    basis[initial_indices, np.arange(len(initial_indices))] = 1.0
    cov_basis = moments.covariance_times(input_cols, basis)
    while True:
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ cov_basis)
        eigenvalues = eigenvalues[::-1][:k]
        eigenvectors = eigenvectors[:, ::-1][:, :k]
        directions, singular_values, _ = np.linalg.svd(
            _project_out(basis, cov_basis @ eigenvectors), full_matrices=False
        )
        next_block = directions[
            :, singular_values > TOLERANCE * np.sqrt(max(eigenvalues[0], 1.0))
        ][:, : len(input_cols) - basis.shape[1]]
        if not next_block.size:
            return eigenvalues, (basis @ eigenvectors).T
        next_block = np.linalg.qr(_project_out(basis, next_block)).Q
        basis = np.hstack([basis, next_block])
        cov_basis = np.hstack(
            [cov_basis, moments.covariance_times(input_cols, next_block)]
        )


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)
