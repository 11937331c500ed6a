"""Exact column profiling, and the rules that decide which columns to drop.

All columns are profiled in one scan, so the number of Spark jobs does not grow with the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from scorecast.frames import quoted
from scorecast.functions.lookups import name_at_index
from scorecast.operators.cleaning import PROTECTED_COLUMNS, REDUNDANT_COLUMNS

# Raw fields that hold the markup of an embedded player.
EMBED_COLUMNS = ("media_embed", "secure_media_embed")
DELETED = "[deleted]"
# The length of a SHA-256 digest in hex. Values at least this long are hashed before the shuffle.
DIGEST_LENGTH = 64


@dataclass(frozen=True)
class PruneRules:
    """Criteria for dropping a column. Both thresholds are inclusive."""

    sparse_share: float = 0.8
    dominant_share: float = 0.9
    embeds: Sequence[str] = EMBED_COLUMNS
    redundant: Sequence[str] = REDUNDANT_COLUMNS


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the boolean, integer and string columns."""
    scalar_types = (BooleanType, IntegralType, StringType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, scalar_types)
    ]


def count_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``null_count`` per ``column_name``, optionally grouped by the ``by`` columns."""
    columns = [name for name in df.columns if name not in by]
    null_counts = F.expr(
        f"array({', '.join(f'count(*) - count({quoted(name)})' for name in columns)}) AS nulls"
    )
    counts_df = (
        df.groupBy(*by)
        .agg(null_counts)
        .select(*by, F.posexplode("nulls").alias("place", "null_count"))
    )
    return counts_df.select(
        *by, name_at_index(columns, F.col("place")).alias("column_name"), "null_count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column.

    ``distinct_count`` excludes nulls; ``top_count``, the frequency of the mode, treats null as a value.
    ``has_empty`` flags empty strings or collections, and ``has_deleted`` flags the deleted-content marker.
    """
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(map(_canonical_text_sql, df.schema))})) AS (place, text)"
    )
    groups = long_df.groupBy(
        "place",
        F.expr(
            f"IF(octet_length(text) < {DIGEST_LENGTH}, text, sha2(text, 256)) AS value"
        ),
    )
    # Add a zero count per column so that an empty table still yields a row for each column.
    zeros_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    profile = (
        groups.count()
        .union(zeros_df)
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(count) AS top_count"),
            F.bool_or(F.col("value").eqNullSafe("")).alias("has_empty"),
            F.bool_or(F.col("value").eqNullSafe(DELETED)).alias("has_deleted"),
        )
    )
    return profile.select(
        name_at_index(df.columns, F.col("place")).alias("column_name"), "*"
    ).drop("place")


def column_verdicts(df: DataFrame, rules: PruneRules = PruneRules()) -> DataFrame:
    """Return each column's cardinality, null and top-value shares, ``verdict`` and ``dropped`` flag.

    An empty table gives no evidence, so none of its columns are dropped.
    """
    profile = profile_columns(df).withColumns(
        {
            "value_count": F.expr("distinct_count + least(null_count, 1)"),
            "null_share": F.try_divide("null_count", "row_count"),
            "top_share": F.try_divide("top_count", "row_count"),
        }
    )
    is_dropped = F.expr("verdict != 'keep' AND row_count > 0") & ~F.col(
        "column_name"
    ).isin(*PROTECTED_COLUMNS)
    return profile.withColumn("verdict", _verdict(rules)).select(
        "column_name",
        "value_count",
        "null_share",
        "top_share",
        "verdict",
        is_dropped.alias("dropped"),
    )


def compare_verdicts(
    train: DataFrame, test: DataFrame, rules: PruneRules = PruneRules()
) -> DataFrame:
    """Compare each column's shares and verdict between train and test, flagging verdicts that ``changed``."""
    metrics = ("null_share", "top_share", "verdict")
    train_verdicts, test_verdicts = (
        column_verdicts(df, rules).selectExpr(
            "column_name", *[f"{name} AS {split}_{name}" for name in metrics]
        )
        for split, df in (("train", train), ("test", test))
    )
    return train_verdicts.join(test_verdicts, "column_name", "full").select(
        "column_name",
        *[f"{split}_{name}" for name in metrics for split in ("train", "test")],
        F.expr("train_verdict IS DISTINCT FROM test_verdict AS changed"),
    )


def _verdict(rules: PruneRules) -> Column:
    only_placeholders = F.expr(
        "value_count = 2 AND has_empty AND (null_count > 0 OR has_deleted)"
    )
    return (
        F.when((F.col("value_count") == 1) | only_placeholders, "constant")
        .when(F.col("column_name").isin(*rules.embeds), "embed")
        .when(F.col("null_share") >= rules.sparse_share, "sparse")
        .when(F.col("top_share") >= rules.dominant_share, "dominant")
        .when(F.col("column_name").isin(*rules.redundant), "redundant")
        .otherwise("keep")
    )


def _canonical_text_sql(field: StructField) -> str:
    """Build SQL for a canonical string that is equal exactly when the values are. Empty collections become ''."""
    name = quoted(field.name)
    match field.dataType:
        case ArrayType():
            return f"IF(size({name}) = 0, '', to_json({name}))"
        case MapType():
            return f"IF(size({name}) = 0, '', to_json(array_sort(map_entries({name}))))"
        case StructType():
            return f"to_json({name})"
        case _:
            return f"CAST({name} AS STRING)"
