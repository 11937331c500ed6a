"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a flat index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_range_coverage(ranges: np.ndarray, size: int) -> np.ndarray:
    """Count how many ``[start, stop)`` ranges cover each position below ``size``."""
    starts, stops = (
        np.bincount(endpoints, minlength=size)[:size] for endpoints in ranges.T
    )
    return np.cumsum(starts - stops)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distances_to_previous(values: np.ndarray) -> np.ndarray:
    """Return each value's distance to its previous occurrence, or 0 for the first occurrence."""
    order = np.argsort(values, kind="stable")
    distances = np.zeros(len(values), np.int32)
    distances[order[1:]] = np.diff(order) * (values[order[1:]] == values[order[:-1]])
    return distances


def batch_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_length``. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive bounds without copying them."""
    data, offsets = to_bytes_and_offsets(values)
    return to_binary_array(data, offsets[bounds])


def text_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes``, so that a task's working memory is independent of its batch size."""
    return batch_slices(to_bytes_and_offsets(texts)[1], target_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``min_rows`` rows, never splitting a key across tables."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        last_group_start = (
            int(run_bounds(batch[key].to_numpy())[-2]) if batch.num_rows else 0
        )
        if last_group_start and buffered_rows + last_group_start >= min_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
