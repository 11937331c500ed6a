"""Approximate frequent values, distinct counts and quantiles, computed without shuffling the raw values.

Sketches are merged in two stages, first per shard of the input partitions and then globally, so that no task
has to read a sketch from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe, quoted
from scorecast.functions.lookups import name_at_index
from scorecast.schema import LABEL

SHARDS = 512

# A frequent-items sketch that tracks k items has a count error below FREQUENCY_ERROR * row_count / k.
FREQUENCY_ERROR = 3
# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Return the values, including null, estimated to occur in at least ``min_share`` of the rows.

    The columns must share a type. The result has ``column_name``, ``value``, ``estimate`` and the exact
    ``row_count``; an estimate is off by at most ``max_error`` times ``row_count``.
    """
    max_items = math.ceil(FREQUENCY_ERROR / max_error)
    shards = _sketch_shards(
        df, columns, "{0}", top=f"approx_top_k_accumulate({{0}}, {max_items})"
    )
    merged = shards.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(top, {max_items}), {max_items}) AS top"
        ),
    )
    estimates = merged.select(
        "column_name", F.inline("top").alias("value", "estimate"), "row_count"
    )
    return estimates.filter(F.col("estimate") >= min_share * F.col("row_count"))


def estimate_profile(
    df: DataFrame, columns: Sequence[str], max_share_error: float = 0.003
) -> DataFrame:
    """Return each column's exact row and null counts, and its approximate distinct count and top-value share."""
    max_items = math.ceil(FREQUENCY_ERROR / max_share_error)
    shards = _sketch_shards(
        df,
        columns,
        "IF({0} IS NULL, NULL, xxhash64({0}))",
        filled="count({0})",
        seen=f"hll_sketch_agg({{0}}, {REGISTER_BITS})",
        top=f"approx_top_k_accumulate({{0}}, {max_items})",
    )
    merged = shards.groupBy("column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count - filled) AS null_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(seen)) AS distinct_estimate"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(top, {max_items}), 1) AS top"
        ),
    )
    # The sketch returns no items when every frequency is below its error bound.
    top_share = F.expr("coalesce(get(top, 0).count, 1) / row_count")
    profile = merged.withColumn("top_share_estimate", top_share).drop("top")
    names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(profile, "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_estimate"]
    )


def estimate_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str = LABEL, accuracy: int = 1000
) -> DataFrame:
    """Return each group's exact count, min and max, and quartiles with a relative rank error of ``1 / accuracy``."""
    stats = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("post_count"),
            F.min(value_col).alias("low"),
            F.percentile_approx(value_col, [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
            F.max(value_col).alias("high"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    min_value = F.col("low").alias(f"min_{value_col}")
    max_value = F.col("high").alias(f"max_{value_col}")
    return stats.select(*keys, "post_count", min_value, *quartiles, max_value)


def _sketch_shards(
    df: DataFrame, columns: Sequence[str], item_template: str, **sketches: str
) -> DataFrame:
    """Return one row per shard and column, with ``row_count`` and one field per sketch.

    ``item_template`` is a SQL template that turns a column into the item to sketch, and ``sketches`` are
    aggregate templates over that item.
    """
    items = df.selectExpr(
        f"spark_partition_id() % {SHARDS} AS shard",
        *[
            f"{item_template.format(quoted(name))} AS item_{index}"
            for index, name in enumerate(columns)
        ],
    )
    struct_template = f"struct({', '.join(f'{sketch} AS {field}' for field, sketch in sketches.items())})"
    per_column = F.expr(
        f"array({', '.join(map(struct_template.format, items.columns[1:]))}) AS per_column"
    )
    shards = items.groupBy("shard").agg(F.count("*").alias("row_count"), per_column)
    exploded = shards.select(
        "row_count", F.posexplode("per_column").alias("place", "sketches")
    )
    return exploded.select(
        name_at_index(columns, F.col("place")).alias("column_name"),
        "row_count",
        "sketches.*",
    )
