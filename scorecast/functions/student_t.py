"""Student's t distribution as column expressions, using the incomplete beta function bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BETA_CLASS = "org.apache.commons.math3.special.Beta"

# At this cap the distribution matches the normal to eight digits; more degrees of freedom would only lose precision.
MAX_DEGREES = 1e9
BISECTION_STEPS = 52


def two_sided_tail(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for ``t`` with ``dof`` degrees of freedom."""
    capped_dof = F.least(dof.cast("double"), F.lit(MAX_DEGREES))
    tail = F.reflect(
        F.lit(BETA_CLASS),
        F.lit("regularizedBeta"),
        capped_dof / (capped_dof + t * t),
        capped_dof / 2,
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & (dof > 0), tail.cast("double"))


def upper_quantile(alpha: float, dof: Column) -> Column:
    """Return the critical value with upper-tail probability ``alpha``, for ``alpha`` below 0.5.

    Uses bisection on ``t / (1 + t)``, which maps the positive numbers to the unit interval.
    """

    def to_t_value(point: Column) -> Column:
        return point / (1 - point)

    def bisect_step(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + F.pow(0.5, step)
        return F.when(
            two_sided_tail(to_t_value(midpoint), dof) >= 2 * alpha, midpoint
        ).otherwise(lower_bound)

    steps = F.sequence(F.lit(1), F.lit(BISECTION_STEPS))
    return F.when(dof > 0, F.aggregate(steps, F.lit(0.0), bisect_step, to_t_value))
