"""Regression metrics for score predictions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.schema import LABEL


class Accuracy(NamedTuple):
    """RMSE and R2. Both are None if there are no predictions; R2 is also None if the label is constant."""

    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def from_error(cls, mean_squared_error: float, label_variance: float) -> "Accuracy":
        """Compute the metrics from the mean squared error and the label's population variance over the same rows."""
        return cls(
            math.sqrt(mean_squared_error),
            1 - mean_squared_error / label_variance if label_variance else None,
        )


def accuracy_columns(prediction_col: str = "prediction") -> list[Column]:
    """Return the ``rmse`` and ``r2`` aggregate expressions, ignoring rows with a null label or prediction."""
    mse_sql = f"avg(pow({LABEL} - {prediction_col}, 2))"
    variance_sql = f"var_pop(IF({prediction_col} IS NULL, NULL, {LABEL}))"
    return [
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr(f"1 - try_divide({mse_sql}, {variance_sql}) AS r2"),
    ]


def evaluate(
    df: DataFrame, prediction_cols: Sequence[str] = ("prediction",)
) -> dict[str, Accuracy]:
    """Compute the metrics for every prediction column in a single scan."""
    metrics = df.agg(
        *[F.struct(*accuracy_columns(name)).alias(name) for name in prediction_cols]
    ).first()
    return {name: Accuracy(*metrics[name]) for name in prediction_cols}
