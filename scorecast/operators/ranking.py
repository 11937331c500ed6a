"""Global row numbering without moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.sources.scratch import checkpoint


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Add a consecutive ``row_rank`` starting at 1. If ``limit`` is set, keep only that many top rows."""
    if limit is not None:
        top_df = df.orderBy(*order_by).limit(limit)
        return top_df.withColumn(
            "row_rank", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )

    # Ties may be ranked in any order, so the input partition ID can split a large group of tied rows.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are resampled for each action; checkpoint so that both passes below see the same ones.
    indexed = checkpoint(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )

    offsets, rows_before = [], 0
    for partition_id, min_id, size in sorted(
        indexed.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets.append((partition_id, rows_before + 1 - min_id))
        rows_before += size
    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    return indexed.join(offsets_df, "_range").select(
        *df.columns, F.expr("_serial + _shift AS row_rank")
    )
