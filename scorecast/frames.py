"""Small DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns that identify a group when several groupings share one table.
KEY_COLUMNS = ("key_kind", "key_value")

# Tasks below MIN_TASK_BYTES are not worth scheduling. From SCAN_SPLIT_BYTES up, Spark splits scans automatically.
MIN_TASK_BYTES = 256 * 1024
SCAN_SPLIT_BYTES = 128 * 1024 * 1024
# Per-row overhead in a join's hash table, excluding the row's values.
ENTRY_BYTES = 64


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it is unused in all ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column ``label_col`` that identifies each row's source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test DataFrames, adding a ``split`` column."""
    return union_with_label("split", {"train": train_df, "test": test_df})


def unpivot_keys(
    df: DataFrame, key_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the grouping columns so that all groupings can be computed in a single scan.

    The result has ``key_kind`` (the column name), ``key_value`` (its value as a string) and ``passthrough_cols``.
    """
    string_keys_df = df.select(
        *passthrough_cols,
        *[F.col(name).cast("string").alias(name) for name in key_cols]
    )
    return string_keys_df.unpivot(list(passthrough_cols), list(key_cols), *KEY_COLUMNS)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= _broadcast_limit(df.sparkSession)


def fits_broadcast_in_memory(df: DataFrame) -> bool:
    """Check whether the in-memory size is within the broadcast threshold. Scans the data if the plan estimate fits.

    The optimizer relies on file sizes, but strings and arrays can be ten or more times larger in memory.
    """
    if not fits_broadcast(df):
        return False
    (size_bytes,) = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + ENTRY_BYTES)
    ).first()
    return (size_bytes or 0) <= _broadcast_limit(df.sparkSession)


def fits_broadcast_with_sources(df: DataFrame) -> bool:
    """Check whether both the DataFrame and its combined source tables are within the broadcast threshold.

    The optimizer estimates each column's share of a table's size from its data type alone, so it greatly
    underestimates a column of long strings in a table with many short ones.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return source_bytes <= _broadcast_limit(df.sparkSession) and fits_broadcast(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across the available cores before expensive per-row work.

    A large input already has more partitions than the cluster has cores and is returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    if (
        num_partitions < 2
        or size_bytes >= cores * SCAN_SPLIT_BYTES
        or 2 * len(df.inputFiles()) > num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
