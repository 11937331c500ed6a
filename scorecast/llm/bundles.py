"""Pack small records into binary values so that Spark shuffles and stores many records per row."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from scorecast.llm.arrays import to_binary_array, to_bytes_and_offsets, run_bounds

BUNDLE_SCHEMA = "bucket long, records binary"
# Approximate number of records a task buffers in memory, on either side of the shuffle.
HELD_RECORDS = 1 << 19
# Buckets are hashed to partitions, so each partition needs several to avoid skew.
BUCKETS_PER_PARTITION = 8
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field, given in the dtype's field order."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the records between each pair of consecutive offsets into one binary value."""
    return to_binary_array(records.view(np.uint8), offsets * records.itemsize).cast(
        pa.binary()
    )


def deserialize_records(
    values: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets serialized by :func:`serialize_records`. A null value has no records."""
    data, offsets = to_bytes_and_offsets(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def choose_bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count large enough to use all shuffle partitions and to fit each bucket in memory."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        BUCKETS_PER_PARTITION * num_partitions, math.ceil(num_records / HELD_RECORDS)
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket."""
    return ((keys.view(np.uint64) * HASH_MULTIPLIER >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def bundle_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket`` with its serialized ``records``."""
    order = np.argsort(buckets, kind="stable")
    bounds = run_bounds(buckets[order])
    columns = [
        buckets[order[bounds[:-1]]].astype(np.int64),
        serialize_records(records.take(order), bounds),
    ]
    return pa.record_batch(columns, ["bucket", "records"])


def coalesce_record_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive record arrays until they reach ``HELD_RECORDS``, to produce fewer, larger bundles."""
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        if (count := count + len(records)) >= HELD_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
