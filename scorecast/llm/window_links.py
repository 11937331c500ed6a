"""Executor-side processing of compact windows after Spark has shuffled them by min-hash or by document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scorecast.llm.arrays import (
    count_range_coverage,
    lengths_to_offsets,
    batch_slices,
    run_bounds,
    rebatch_by_key,
)
from scorecast.llm.block_search import order_links_by_region, compute_region_ranges
from scorecast.llm.bundles import serialize_records, build_records, deserialize_records
from scorecast.llm.passage_match import PassageRule

# An extent packs a window's first start position and its count of additional starts into one integer.
EXTENT_BITS = 16
# The low bits of a window's key identify the hash function; the remaining bits hold the min-hash.
FUNCTION_MASK = 0xFF
WINDOWS_PER_BATCH = 1 << 15
WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("extent", "<i8"),
        ("followed", "?"),
        ("follower", "?"),
    ]
)
START_FIELDS = ["first", "last", "source_first", "source_last"]
LINKED_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("source_id", "<i8"),
        *[(name, "<i4") for name in START_FIELDS],
        ("common", "?"),
    ]
)
WINDOW_MATCH_SCHEMA = (
    "key long, doc_id long, extent long, followed boolean, follower boolean, "
    "source_id long, source_extent long, common boolean"
)
DOCUMENT_SCHEMA = (
    "doc_id long, windows binary, doubts array<struct<start int, stop int>>"
)
OVERLAP_SCHEMA = "signature long, doc_id long, first int, last int, apart boolean"
REGION_SCHEMA = "doc_id long, start int, stop int, source_id long, source_start int, source_stop int"


def meetings(bundles: pa.Table) -> pa.Table:
    """Link each window that shares its min-hash with another document to the earliest match in the bucket."""
    windows, _ = deserialize_records(bundles["records"], WINDOW_DTYPE)
    # A ``follower`` window is only in its key's bucket by chance, so invert its key to group it separately.
    keys = np.where(windows["follower"], ~windows["key"], windows["key"])
    order = np.argsort(keys)
    group_sizes = np.diff(run_bounds(keys[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes) | windows["followed"][order]]
    windows, bounds = windows.take(order), run_bounds(keys[order])

    def aggregate_over_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, bounds[:-1]), np.diff(bounds))

    doc_ids = windows["doc_id"]
    followed = windows["followed"]
    min_ids = aggregate_over_key(np.minimum, doc_ids)
    max_ids = aggregate_over_key(np.maximum, doc_ids)
    columns = {name: windows[name] for name in WINDOW_DTYPE.names} | {
        "source_id": min_ids,
        "source_extent": aggregate_over_key(
            np.minimum,
            np.where(doc_ids == min_ids, windows["extent"], np.iinfo(np.int64).max),
        ),
        "common": followed | (aggregate_over_key(np.add, 1 + followed) > 2),
    }
    return pa.table(columns).filter(followed | (min_ids != max_ids))


def by_document(
    hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate linked windows into one row per document. The input must be sorted by document.

    Each row holds the document's sorted ``windows`` and its ambiguous ranges (``doubts``).
    """
    for table in rebatch_by_key(batches, "doc_id", WINDOWS_PER_BATCH):
        doc_ids, keys, source_ids, common = (
            table[name].to_numpy() for name in ("doc_id", "key", "source_id", "common")
        )
        starts = [
            bound
            for name in ("extent", "source_extent")
            for bound in _unpack_extents(table[name].to_numpy())
        ]
        bounds = run_bounds(doc_ids)
        doc_offsets = _offsets_to_segment_ids(bounds) << 32
        windows = build_records(
            LINKED_WINDOW_DTYPE, keys, source_ids, *starts, common
        ).take(np.lexsort((keys, doc_offsets + starts[0])))
        is_repeat = (doc_ids != windows["source_id"]) | (
            windows["first"] != windows["source_first"]
        )
        ambiguous_ranges = _find_ambiguous_ranges(
            doc_offsets[:, None]
            + np.column_stack([windows["first"], windows["last"] + 1]),
            is_repeat,
            hashes,
        )
        list_offsets = np.searchsorted(
            ambiguous_ranges[:, 0] >> 32, np.arange(len(bounds))
        ).astype(np.int32)
        range_structs = pa.StructArray.from_arrays(
            list((ambiguous_ranges.T & 0xFFFFFFFF).astype(np.int32)), ["start", "stop"]
        )
        columns = [
            doc_ids[bounds[:-1]],
            serialize_records(windows, bounds),
            pa.ListArray.from_arrays(list_offsets, range_structs),
        ]
        yield pa.record_batch(columns, ["doc_id", "windows", "doubts"])


def overlaps_in(
    hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find where each of a document's ``windows`` overlaps the nearest preceding window of each hash function."""
    for docs in batches:
        for doc_slice in batch_slices(
            deserialize_records(docs["windows"], LINKED_WINDOW_DTYPE)[1],
            WINDOWS_PER_BATCH,
        ):
            windows, offsets = deserialize_records(
                docs["windows"][doc_slice], LINKED_WINDOW_DTYPE
            )
            keys, source_ids, first, last, source_first, source_last, common = (
                windows[name] for name in LINKED_WINDOW_DTYPE.names
            )
            row_ids = _offsets_to_segment_ids(offsets)
            window_indices = np.arange(len(windows))
            for hash_index in range(hashes):
                latest = np.maximum.accumulate(
                    np.where(keys & FUNCTION_MASK == hash_index, window_indices, -1)
                )[:-1]
                current = (
                    np.flatnonzero(
                        (latest >= offsets[row_ids[1:]]) & (last[latest] >= first[1:])
                    )
                    + 1
                )
                previous = latest[current - 1]
                sources_disjoint = (source_first[current] > source_last[previous]) | (
                    source_first[previous] > source_last[current]
                )
                sources_disjoint |= source_ids[current] != source_ids[previous]
                doc_ids = docs["doc_id"][doc_slice].take(row_ids[current])
                signatures = keys[current] ^ keys[previous]
                columns = [
                    signatures,
                    doc_ids,
                    first[current],
                    np.minimum(last[current], last[previous]),
                    sources_disjoint,
                ]
                overlaps = pa.record_batch(
                    columns, ["signature", "doc_id", "first", "last", "apart"]
                )
                yield overlaps.filter(
                    (signatures != 0)
                    & (sources_disjoint | common[current] | common[previous])
                )


def agreed_stretches(
    rule: PassageRule, agreeing: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge links into matching regions. The input must be sorted by document.

    A region is kept if it has a ``paired`` link, or at least ``agreeing`` links covering the same start position.
    """
    for table in rebatch_by_key(batches, "doc_id", 1):
        doc_ids, paired, source_ids, *starts = _extract_links(table)
        if not len(doc_ids):
            continue
        pair_keys = (
            _offsets_to_segment_ids(run_bounds(doc_ids)) << 32
            | np.unique(source_ids, return_inverse=True)[1]
        )
        links = np.vstack([*starts, pair_keys])
        order, region_offsets = order_links_by_region(rule, links)
        links = links[:, order]
        region_ids = _offsets_to_segment_ids(np.append(region_offsets, len(order)))
        first_starts, last_starts = np.sort(region_ids << 32 | links[:2])
        first_starts = first_starts[agreeing - 1 :]
        is_supported = paired[order] > 0
        is_supported[: len(first_starts)] |= (
            first_starts <= last_starts[: len(first_starts)]
        )
        ranges = compute_region_ranges(rule, links, region_offsets).T.astype(np.int32)
        first_links = order[region_offsets]
        columns = [
            doc_ids[first_links],
            *ranges[:2],
            source_ids[first_links],
            *ranges[2:],
        ]
        regions = pa.record_batch(
            columns,
            ["doc_id", "start", "stop", "source_id", "source_start", "source_stop"],
        )
        yield regions.filter(np.logical_or.reduceat(is_supported, region_offsets))


def _extract_links(table: pa.Table) -> np.ndarray:
    """Return the document ID, paired flag, source ID and starts of cross-document links, sorted by document."""
    link_rows = table.filter(table["source_id"].is_valid())
    names = ["doc_id", "paired", "source_id", *START_FIELDS]
    links = np.stack(
        [link_rows[name].cast(pa.int64()).fill_null(0).to_numpy() for name in names]
    )
    if "windows" in table.column_names:
        windows, offsets = deserialize_records(table["windows"], LINKED_WINDOW_DTYPE)
        doc_ids = np.repeat(table["doc_id"].to_numpy(), np.diff(offsets))
        links = np.hstack(
            [
                links,
                np.stack(
                    [
                        doc_ids,
                        np.zeros_like(doc_ids),
                        *[windows[name] for name in names[2:]],
                    ]
                ),
            ]
        )
    cross_doc_indices = np.flatnonzero(links[0] != links[2])
    return links.take(
        cross_doc_indices[np.argsort(links[0, cross_doc_indices], kind="stable")],
        axis=1,
    )


def _find_ambiguous_ranges(
    shared_ranges: np.ndarray, is_repeat: np.ndarray, hashes: int
) -> np.ndarray:
    """Return the ranges of start positions covered by a shared window of every hash function.

    At least one covering window must be a repeat, i.e. not the earliest occurrence of its min-hash.
    """
    endpoints, shared_ranges = np.unique(shared_ranges, return_inverse=True)
    shared_ranges = shared_ranges.reshape(-1, 2)
    is_ambiguous = (count_range_coverage(shared_ranges, len(endpoints)) >= hashes) & (
        count_range_coverage(shared_ranges[is_repeat], len(endpoints)) > 0
    )
    return endpoints[np.diff(is_ambiguous, prepend=False)].reshape(-1, 2)


def _unpack_extents(extents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = extents >> EXTENT_BITS
    return first, first + (extents & (1 << EXTENT_BITS) - 1)


def _offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
