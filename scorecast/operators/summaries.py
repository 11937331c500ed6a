"""Tree aggregation with NumPy: summarise each Arrow batch, then merge the partial summaries."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Summary = TypeVar("Summary")

SHARDS = 32


def summarise_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], dict[Hashable, Summary]],
    merge: Callable[[Summary, Summary], Summary],
) -> dict[Hashable, Summary]:
    """Reduce a DataFrame to a few fixed-size summaries, such as one covariance matrix per fold.

    Each task merges its own batches, a second stage merges the task outputs into at most ``SHARDS`` results, and
    the driver fetches those one by one. Each step holds a few summaries per group in memory, regardless of input size.
    """

    def merge_partials(partials: Iterable[dict]) -> dict:
        merged = {}
        for partial in partials:
            for group, summary in partial.items():
                merged[group] = (
                    merge(merged[group], summary) if group in merged else summary
                )
        return merged

    def serialize(summaries: dict) -> pa.RecordBatch:
        return pa.record_batch(
            {"summaries": pa.array([pickle.dumps(summaries)], pa.binary())}
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(
            merge_partials(summarise(batch) for batch in batches if batch.num_rows)
        )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(
            merge_partials(
                pickle.loads(blob.as_py())
                for batch in batches
                for blob in batch.column("summaries")
            )
        )

    partials_df = df.mapInArrow(summarise_partition, "summaries binary").withColumn(
        "task", F.spark_partition_id()
    )
    shards = partials_df.repartition(F.col("task") % SHARDS).sortWithinPartitions(
        "task"
    )
    results = shards.mapInArrow(merge_shard, "summaries binary").toLocalIterator(
        prefetchPartitions=True
    )
    return merge_partials(pickle.loads(row.summaries) for row in results)
