"""Two-sample t-tests for differences in mean score between groups of posts.

The standard error allows unequal variances, the degrees of freedom are pooled, and significance is
judged against the one-sided critical value. A two-sided p-value is also reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorecast.frames import create_local_dataframe, quoted
from scorecast.functions.lookups import name_at_index
from scorecast.functions.student_t import two_sided_tail, upper_quantile
from scorecast.schema import LABEL
from scorecast.sources.scratch import checkpoint

ALPHA = 0.05
# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-9
# Relative tolerance below which a difference between sums of squares is treated as floating-point noise.
VARIANCE_TOLERANCE = 1e-13


def screen_binary_columns(
    posts: DataFrame, columns: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run a t-test on each column with exactly two distinct non-null values. The smaller value is group 1.

    A first pass without a shuffle rules out high-cardinality columns. The exact pass then aggregates only
    the remaining columns, all at once, so titles and URLs are never shuffled.
    """
    candidates = _find_binary_candidates(posts, columns)
    names_df = create_local_dataframe(
        posts.sparkSession, [(name,) for name in columns], "column_name string"
    )
    results = _with_t_test(
        names_df.join(_binary_groups(posts, candidates), "column_name", "left")
    )
    verdict = (
        F.when(F.col("n1").isNull(), "column not binary")
        .when(F.col("abs_t") > F.col("critical"), "Variable significant")
        .when(F.col("abs_t").isNotNull(), "Variable not significant")
    )
    return results.withColumn(
        "critical", upper_quantile(alpha, F.col("degrees"))
    ).select(
        "column_name",
        verdict.alias("verdict"),
        "n1",
        "n2",
        "mean1",
        "mean2",
        "abs_t",
        "critical",
        "p_value",
    )


def compare_levels_with_rest(
    posts: DataFrame, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-vs-rest t-test for each non-null level of a categorical column.

    Statistics for the rest are the totals minus the level's own, so one aggregation serves all the tests.
    """
    # `squares` is the within-group sum of squares (SS): squared deviations from the group's own mean.
    aggregates = (
        f"count({LABEL}) AS n1",
        f"sum(double({LABEL})) AS sum1",
        f"regr_sxx({LABEL}, {LABEL}) AS squares1",
    )
    levels = checkpoint(posts.groupBy(column).agg(*map(F.expr, aggregates))).fillna(
        0, ["sum1", "squares1"]
    )
    count, total = levels.selectExpr(
        "coalesce(sum(n1), 0)", "coalesce(sum(sum1), 0)"
    ).first()
    mean1 = F.try_divide("sum1", "n1")
    mean2 = F.try_divide(total - F.col("sum1"), count - F.col("n1"))
    means = levels.withColumns(
        {"n2": count - F.col("n1"), "mean1": mean1, "mean2": mean2}
    )

    def between_group_ss(count_col: str, mean_col: str) -> Column:
        return F.coalesce(
            F.col(count_col) * (F.col(mean_col) - total / max(count, 1)) ** 2, F.lit(0)
        )

    total_ss = (
        means.agg(F.sum(F.col("squares1") + between_group_ss("n1", "mean1"))).first()[0]
        or 0.0
    )
    rest_ss = (
        total_ss
        - F.col("squares1")
        - between_group_ss("n1", "mean1")
        - between_group_ss("n2", "mean2")
    )
    squares2 = F.when(rest_ss > VARIANCE_TOLERANCE * total_ss, rest_ss).otherwise(0)
    variances = {
        "var1": F.try_divide("squares1", F.col("n1") - 1),
        "var2": F.try_divide(squares2, F.col("n2") - 1),
    }
    group_stats = means.filter(F.col(column).isNotNull()).withColumns(variances)
    is_significant = (F.col("p_value") < 2 * alpha).alias("significant")
    return _with_t_test(group_stats).select(
        column, "n1", "n2", "mean1", "mean2", "abs_t", "p_value", is_significant
    )


def _find_binary_candidates(posts: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that may be binary.

    Each non-null value is hashed into a 64-bit bitmap. Three set bits imply at least three distinct values.
    """
    bit_counts = posts.selectExpr(
        *[
            f"bit_count(bit_or(IF({name} IS NULL, 0, shiftleft(1L, hash({name}) & 63)))) AS bits_{index}"
            for index, name in enumerate(map(quoted, columns))
        ]
    ).first()
    return [
        name for name, count in zip(columns, bit_counts, strict=True) if count in (1, 2)
    ]


def _binary_groups(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean and variance of the score for both groups of each binary column."""

    def sort_key_sql(name: str) -> str:
        is_string = isinstance(posts.schema[name].dataType, StringType)
        number, text = (
            ("0L", quoted(name)) if is_string else (f"bigint({quoted(name)})", "''")
        )
        return f"struct({number} AS number, {text} AS text)"

    values_sql = f"CAST(array({', '.join(map(sort_key_sql, columns))}) AS array<struct<number: bigint, text: string>>)"
    levels = (
        posts.selectExpr(LABEL, f"posexplode({values_sql}) AS (place, value)")
        .groupBy("place", "value.number", "value.text")
        .agg(
            F.count(LABEL).alias("n"),
            F.avg(LABEL).alias("mean"),
            F.var_samp(LABEL).alias("var"),
        )
        .dropna(subset=["number", "text"])
    )
    group = F.struct("number", "text", "n", "mean", "var")
    group_aggs = F.min(group).alias("group1"), F.max(group).alias("group2")
    pairs = (
        levels.groupBy("place")
        .agg(F.count("*").alias("groups"), *group_aggs)
        .filter("groups = 2")
    )
    stat_columns = [
        F.expr(f"group{i}.{name} AS {name}{i}")
        for i in (1, 2)
        for name in ("n", "mean", "var")
    ]
    return pairs.select(
        name_at_index(columns, F.col("place")).alias("column_name"), *stat_columns
    )


def _with_t_test(group_stats: DataFrame) -> DataFrame:
    """Add ``abs_t``, ``degrees`` and ``p_value``; all are null if either variance is undefined or both are zero."""
    abs_t = F.expr(
        "try_divide(abs(mean1 - mean2), sqrt(try_divide(var1, n1) + try_divide(var2, n2)))"
    )
    return (
        group_stats.withColumn("abs_t", abs_t)
        .withColumn("degrees", F.expr("IF(abs_t IS NULL, NULL, n1 + n2 - 2)"))
        .withColumn("p_value", two_sided_tail(F.col("abs_t"), F.col("degrees")))
        .withColumn(
            "p_value",
            F.when(F.col("p_value") < MIN_P_VALUE, 0.0).otherwise(F.col("p_value")),
        )
    )
