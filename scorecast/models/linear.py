"""Elastic-net regression, solved from moments.

The objective matches ``pyspark.ml``'s ``LinearRegression`` with standardisation. The moments are sufficient
statistics for it, so fitting and evaluation trigger no additional Spark jobs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.numbers import weighted_sum_sql
from scorecast.models.metrics import Accuracy
from scorecast.models.moments import Moments
from scorecast.models.training_set import TrainingSet
from scorecast.schema import LABEL

REG_PARAM = 0.3
L1_RATIO = 0.8

MAX_ITERATIONS = 100_000
TOLERANCE = 1e-13
# A variance below this fraction of the largest is floating-point noise from projecting a constant.
NEGLIGIBLE_VARIANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights on the original feature scale. The intercept is None if fitted on no rows."""

    weights: dict[str, float]
    intercept: float | None

    @classmethod
    def fit(
        cls,
        moments: Moments,
        input_cols: Sequence[str],
        reg_param: float = REG_PARAM,
        l1_ratio: float = L1_RATIO,
    ) -> "LinearModel":
        """Minimise half the mean squared error plus the elastic-net penalty on the standardised weights.

        Constant features get weight 0, and a constant label gives an intercept-only model.
        """
        covariance = moments.covariance([*input_cols, LABEL])
        variances = covariance.diagonal()[:-1]
        label_variance = covariance[-1, -1]
        nonconstant = np.flatnonzero(variances > NEGLIGIBLE_VARIANCE * variances.max())
        weights = np.zeros(len(input_cols))
        if label_variance > 0 and nonconstant.size:
            scales = np.sqrt(variances[nonconstant])
            correlations = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
                scales, scales
            )
            l1 = reg_param * l1_ratio
            l2 = reg_param * (1 - l1_ratio) / math.sqrt(label_variance)
            weights[nonconstant] = (
                _coordinate_descent(
                    correlations, covariance[nonconstant, -1] / scales, l1, l2
                )
                / scales
            )
        intercept = (
            float(moments.mean([LABEL])[0] - moments.mean(input_cols) @ weights)
            if moments.count
            else None
        )
        return cls(dict(zip(input_cols, weights.tolist(), strict=True)), intercept)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction column, which is null if any feature is null."""
        return df.withColumn(
            output_col,
            F.expr(weighted_sum_sql(self.weights))
            + F.lit(self.intercept).cast("double"),
        )

    def accuracy(self, moments: Moments) -> Accuracy:
        """Compute RMSE and R2 from the moments of the evaluation data."""
        if self.intercept is None or not moments.count:
            return Accuracy()
        columns = [*self.weights, LABEL]
        residual_weights = np.array([*self.weights.values(), -1.0])
        bias = residual_weights @ moments.mean(columns) + self.intercept
        residual_variance = max(
            residual_weights @ moments.covariance(columns) @ residual_weights, 0.0
        )
        return Accuracy.from_error(
            float(residual_variance + bias**2), moments.variance(LABEL)
        )


@dataclass(frozen=True)
class LinearFamily:
    """Elastic-net models on the principal components, with hyperparameters ``penalty`` and ``l1_share``."""

    name: ClassVar[str] = "linear"
    parameters: ClassVar[str] = "penalty double, l1_share double"
    reads_rows: ClassVar[bool] = False

    default: tuple[float, float] = (REG_PARAM, L1_RATIO)
    grid: tuple[Sequence[float], Sequence[float]] = (
        (0.3, 0.5, 1.0, 2.0, 4.0),
        (0.1, 0.2, 0.4, 0.8),
    )

    def fit(
        self, training_set: TrainingSet, params: tuple[float, float] | None = None
    ) -> LinearModel:
        """Fit on the full training set."""
        return LinearModel.fit(
            training_set.reduced_folds.total(),
            training_set.components.names,
            *(params or self.default),
        )

    def held_out(
        self, training_set: TrainingSet, fold: int, params: tuple[float, float]
    ) -> Accuracy:
        """Fit with ``params`` on the other folds and evaluate on the held-out ``fold``."""
        folds = training_set.reduced_folds
        return LinearModel.fit(
            folds.without(fold), training_set.components.names, *params
        ).accuracy(folds[fold])

    def cross_validate(
        self, training_set: TrainingSet, folds: Sequence[int]
    ) -> dict[tuple, list[Accuracy]]:
        """Return the per-fold validation metrics for every hyperparameter combination in the grid."""
        return {
            params: [self.held_out(training_set, fold, params) for fold in folds]
            for params in product(*self.grid)
        }


def _coordinate_descent(
    correlations: np.ndarray, targets: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Run coordinate descent with soft thresholding (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(targets))
    for _ in range(MAX_ITERATIONS):
        previous_weights = weights.copy()
        for i, target in enumerate(targets):
            raw_weight = target - correlations[i] @ weights + weights[i]
            weights[i] = (raw_weight - min(max(raw_weight, -l1), l1)) / (1 + l2)
        if (
            np.abs(weights - previous_weights).max()
            <= TOLERANCE * np.abs(weights).max()
        ):
            break
    return weights
