"""Numeric helpers shared by the operators and models."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLD_COUNT = 10


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``. For example, -1 with step 25 gives -25."""
    return F.try_subtract(value, F.pmod(value, step))


def assign_fold(created_utc: Column, num_folds: int = FOLD_COUNT) -> Column:
    """Assign a post to a cross-validation fold, using fold 0 if its creation time is null.

    The creation second is effectively random, yet stable across runs, partitionings and repeated fetches
    of the post, so duplicates never leak across a split.
    """
    return F.coalesce(F.pmod(created_utc, num_folds), F.lit(0)).cast("int")


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def weighted_sum_sql(weights: Mapping[str, float]) -> str:
    """Build a SQL expression for the weighted sum of the named numeric or boolean columns."""
    return " + ".join(
        f"double({name}) * {double_sql(weight)}" for name, weight in weights.items()
    )
