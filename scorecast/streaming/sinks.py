"""Streaming sinks with exactly-once semantics across restarts.

A stream's checkpoint is stored inside its output table's directory. The two must be kept together: using a new
checkpoint with an existing table would restart its batch IDs from zero.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorecast.sources.batched import AppendTable
from scorecast.sources.files import join_path


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def build_stream_writer(
    df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer for the table at ``path``.

    With a trigger ``interval`` such as "1 minute", the query runs indefinitely. Otherwise it processes all
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.trigger(**trigger).option(
        "checkpointLocation", join_path(path, "_checkpoint")
    )


def start_batch_sink(
    df: DataFrame,
    table: AppendTable,
    interval: str | None,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> RunningStream:
    """Start a sink that applies ``transform`` to each micro-batch's new or updated rows and writes them by batch ID.

    Writes are idempotent: Spark replays an uncommitted micro-batch with the same ID and rows, which overwrites
    the previous attempt.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(transform(batch_df, batch_id), batch_id)

    query = (
        build_stream_writer(df, table.path, interval)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )
    return RunningStream(query, lambda: table.read().drop("batch"))
