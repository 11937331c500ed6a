"""Persist author and domain score history and update it incrementally each month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import KEY_COLUMNS
from scorecast.operators.history import (
    TOTALS_SCHEMA,
    ScoreHistory,
    merge_totals,
    score_totals,
)
from scorecast.sources.batched import UpsertTable
from scorecast.sources.files import join_path
from scorecast.sources.scratch import checkpoint
from scorecast.sources.tables import read_table, materialize


def store_lookups(posts: DataFrame, output_dir: str) -> DataFrame:
    """Write author and domain lookups with their fallback scores to ``lookups``, partitioned by ``key_kind``."""
    return materialize(
        ScoreHistory.fit(posts).lookups(),
        join_path(output_dir, "lookups"),
        ["key_kind"],
    )


def merge_month(posts: DataFrame, path: str, month: int) -> DataFrame:
    """Upsert a completed month into the running totals without rereading earlier posts.

    ``month`` is a monotonically increasing batch ID, such as 200604. The merge is idempotent: a month already
    in the table is skipped. Return a snapshot as of that month, with the merge ``action`` for each key.
    """
    table = UpsertTable(
        posts.sparkSession, path, f"{TOTALS_SCHEMA}, action string", KEY_COLUMNS
    )
    merged_months = table.batches()
    if month not in merged_months:
        if merged_months and month < merged_months[-1]:
            raise ValueError(
                f"Month {month} comes before {merged_months[-1]}, which is already merged."
            )
        table.write(merge_totals(table.read(), score_totals(posts)), month)
    action = F.when(F.col("batch") == month, F.col("action")).otherwise("kept")
    return table.read(before=month + 1).withColumn("action", action).drop("batch")


def read_history(spark: SparkSession, path: str) -> ScoreHistory:
    """Load score history from running totals (monthly or streaming), falling back to the stored lookups."""
    totals_table = UpsertTable(spark, path, TOTALS_SCHEMA, KEY_COLUMNS)
    if totals_table.batches():
        return ScoreHistory(checkpoint(totals_table.read().drop("batch")))
    return ScoreHistory(
        read_table(spark, join_path(path, "lookups"), columns=TOTALS_SCHEMA)
    )
