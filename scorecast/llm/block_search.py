"""Search one block of source texts for duplicate passages not already covered by the query documents' cuts.

A query carries a text's unresolved signature spans and only the excerpts around them. Its links to the block's sources
stay within the task: a hash prefilter drops sources that cannot cut more words, and the rest are verified word by word.
"""

from collections.abc import Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from scorecast.llm.arrays import (
    count_range_coverage,
    expand_ranges,
    lengths_to_offsets,
    batch_slices,
    run_bounds,
)
from scorecast.llm.passage_match import CANDIDATE_WORDS, PassageRule
from scorecast.llm.shingles import shingle_hashes_of, word_starts, split_words

# Each query is processed in batches of links, which are split further into batches of shingle lookups.
LINKS_PER_BATCH = 1 << 19
PORTION_SHINGLES = 1 << 17
# The low 32 bits of an index entry hold the shingle's position, and the high 32 bits come from its hash.
POSITION_MASK = 0xFFFFFFFF
# An excerpt begins at word ``low`` and byte ``start`` of its text. ``cut`` is a mask with one byte per word.
EXCERPT_TYPE = pa.struct(
    {"low": pa.int32(), "start": pa.int32(), "text": pa.binary(), "cut": pa.binary()}
)
TEXT_KEY_FIELDS = {"doc_id": pa.int64(), "version": pa.int32()}
BLOCK_QUERY_SCHEMA = pa.schema(
    TEXT_KEY_FIELDS
    | {
        "block": pa.int64(),
        "places": pa.list_(pa.int64()),
        "pieces": pa.list_(EXCERPT_TYPE),
        "size": pa.int64(),
    }
)
LINK_ARROW_SCHEMA = pa.schema(
    TEXT_KEY_FIELDS
    | dict.fromkeys(("start", "stop", "low", "high"), pa.int32())
    | {"source_id": pa.int64()}
)


def visits_of(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one query per text for each block listed in the ``blocks`` of its ``wanted`` spans."""
    queries = (
        query
        for docs in batches
        for row in range(len(docs))
        for query in _build_block_queries(rule, docs, row)
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), BLOCK_QUERY_SCHEMA)
        for rows in batched(queries, 128)
    )


def search_block(rule: PassageRule, queries: pa.Table, sources: pa.Table) -> pa.Table:
    """Return the query passages that cut at least one more word, each with the source it duplicates."""
    matches = []
    if len(queries) and len(sources):
        block = SourceBlock(rule, sources)
        query_rows = queries.drop_columns("places").to_pylist()
        texts = [excerpt["text"] for query in query_rows for excerpt in query["pieces"]]
        hashes = iter(shingle_hashes_of(texts, rule.shingle_words))
        for query, spans in zip(query_rows, queries["places"]):
            excerpts = [
                excerpt | {"cut": bytearray(excerpt["cut"]), "hashes": next(hashes)}
                for excerpt in query["pieces"]
            ]
            for candidates in block.candidates(
                query["doc_id"], spans.values.to_numpy().reshape(-1, 3)
            ):
                excerpt_indices = (
                    np.searchsorted(
                        [excerpt["low"] for excerpt in excerpts],
                        candidates[:, 0],
                        "right",
                    )
                    - 1
                )
                for excerpt_idx in np.unique(excerpt_indices):
                    for link in block.passages(
                        excerpts[excerpt_idx],
                        candidates[excerpt_indices == excerpt_idx],
                    ):
                        matches.append(
                            dict(
                                zip(
                                    LINK_ARROW_SCHEMA.names,
                                    (query["doc_id"], query["version"], *link),
                                )
                            )
                        )
    return pa.Table.from_pylist(matches, LINK_ARROW_SCHEMA)


def order_links_by_region(
    rule: PassageRule, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the links by region, and the start of each region in that order.

    A region groups nearby links to the same source that have a similar offset between query and source positions.
    """
    query_start, _, source_start, _, groups = links
    for sort_key in (query_start - source_start, query_start):
        order = np.lexsort((sort_key, groups))
        is_boundary = (np.diff(groups[order]) != 0) | (
            np.diff(sort_key[order]) > 2 * rule.min_words
        )
        groups = np.empty_like(groups)
        groups[order] = lengths_to_offsets(is_boundary)
    return order, np.flatnonzero(
        np.append(
            True, is_boundary | (np.diff(query_start[order] // CANDIDATE_WORDS) != 0)
        )
    )


def compute_region_ranges(
    rule: PassageRule, links: np.ndarray, region_starts: np.ndarray
) -> np.ndarray:
    """Return the padded query and source word ranges for each region of the sorted links.

    The source range is aligned outward to multiples of a power of two between a quarter and half of its length.
    This leaves few distinct ranges per source, however many documents quote different parts of it.
    """
    start, source_start = (
        np.minimum.reduceat(links[0:4:2], region_starts, axis=1) - rule.min_words
    ).clip(0)
    stop, source_stop = (
        np.maximum.reduceat(links[1:4:2], region_starts, axis=1) + 2 * rule.min_words
    )
    step = 1 << np.frexp(source_stop - source_start)[1] - 2
    return np.column_stack(
        [start, stop, source_start // step * step, -(-source_stop // step) * step]
    )


class SourceBlock:
    """A block of source texts, indexed by signature (the ``held`` column) and by shingle hash."""

    def __init__(self, rule: PassageRule, sources: pa.Table):
        self.rule = rule
        self.ids = sources["doc_id"].to_numpy()
        self.texts = sources["text"].cast(pa.large_binary()).to_pylist()
        spans = sources["held"].combine_chunks()
        rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
        postings = np.column_stack([_places(spans.flatten()), rows])
        self.holders = postings[np.argsort(postings[:, 0])].T.copy()
        hashes = shingle_hashes_of(self.texts, rule.shingle_words)
        self.offsets = lengths_to_offsets(
            np.array([len(text_hashes) for text_hashes in hashes])
        )
        entries = np.sort(
            _high_32_bits(np.concatenate(hashes)) | np.arange(self.offsets[-1])
        )
        self.index = np.append(entries, [np.iinfo(np.int64).max] * 2)
        self.word_starts = cache(word_starts)

    def candidates(self, doc_id: int, spans: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (query word range, source word range, source row) for sources with a lower ``doc_id``."""
        low, high = (
            np.searchsorted(self.holders[0], spans[:, 0], side)
            for side in ("left", "right")
        )
        counts = high - low
        for batch_slice in batch_slices(lengths_to_offsets(counts), LINKS_PER_BATCH):
            postings = self.holders[
                1:, expand_ranges(low[batch_slice], counts[batch_slice])
            ]
            links = np.vstack(
                [
                    np.repeat(spans[batch_slice, 1:].T, counts[batch_slice], axis=1),
                    postings,
                ]
            )
            if (is_earlier := self.ids[postings[-1]] < doc_id).any():
                yield _build_candidate_regions(self.rule, links[:, is_earlier])

    def passages(
        self, excerpt: dict, candidates: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the byte range, word range and source id of each passage with uncut words, updating the ``cut`` mask."""
        rule = self.rule
        cut_mask = excerpt["cut"]
        rows = candidates[:, 4]
        word_ranges = candidates[:, :2] - excerpt["low"]
        shingle_trim = [0, rule.shingle_words - 1]
        query_ranges = np.maximum.accumulate(
            (word_ranges - shingle_trim).clip(0, len(excerpt["hashes"])), axis=1
        )
        source_ranges = np.minimum(
            candidates[:, 2:4] - shingle_trim + self.offsets[rows, None],
            self.offsets[rows + 1, None],
        )
        for batch_slice in batch_slices(
            lengths_to_offsets(query_ranges[:, 1] - query_ranges[:, 0]),
            PORTION_SHINGLES,
        ):
            bounds = self.reach(
                excerpt["hashes"], query_ranges[batch_slice], source_ranges[batch_slice]
            ) + [batch_slice.start, 0, 0]
            uncut_cumsum = lengths_to_offsets(~np.frombuffer(cut_mask, bool))
            last_verified = None
            for idx, start, stop in bounds[
                uncut_cumsum[bounds[:, 2]] > uncut_cumsum[bounds[:, 1]]
            ].tolist():
                if idx == last_verified or cut_mask.find(0, start, stop) < 0:
                    continue
                last_verified = idx
                source_words = self._words(self.texts[rows[idx]], candidates[idx, 2:4])
                for passage in rule.passages(
                    self._words(excerpt["text"], word_ranges[idx]), source_words
                ):
                    low, high = word_range = word_ranges[idx, 0] + passage
                    if cut_mask.find(0, low, high) >= 0:
                        cut_mask[low:high] = b"\1" * int(high - low)
                        byte_range = (
                            excerpt["start"]
                            + self.word_starts(excerpt["text"])[word_range]
                        )
                        yield *byte_range, *(excerpt["low"] + word_range), self.ids[
                            rows[idx]
                        ]

    def reach(
        self, hashes: np.ndarray, query_ranges: np.ndarray, source_ranges: np.ndarray
    ) -> np.ndarray:
        """Return (pair index, start, stop) rows for the words that each pair of shingle ranges might cut.

        There are no false negatives: if a shingle repeats in a source, a passage is assumed to start at its last
        occurrence and end at its first.
        """
        lengths = query_ranges[:, 1] - query_ranges[:, 0]
        threshold = self.rule.similarity
        pairs = np.repeat(np.arange(len(query_ranges)), lengths)
        positions = expand_ranges(query_ranges[:, 0], lengths)
        keys = _high_32_bits(hashes[positions])
        entries = np.searchsorted(self.index, keys + source_ranges[pairs, 0])
        limits = keys + source_ranges[pairs, 1]
        if not len(matches := np.flatnonzero(self.index[entries] < limits)):
            return np.empty((0, 3), np.int64)
        pairs = pairs[matches]
        positions = positions[matches]
        entries = entries[matches]
        limits = limits[matches]
        first_pos = self.index[entries] & POSITION_MASK
        is_repeated = self.index[entries + 1] < limits
        entries[is_repeated] = np.searchsorted(self.index, limits[is_repeated]) - 1
        last_pos = self.index[entries] & POSITION_MASK
        is_run_end = (
            (np.diff(pairs) != 0)
            | (np.diff(positions) != 1)
            | (np.diff(first_pos) != 1)
            | (np.diff(last_pos) != 1)
        )
        run_ends = np.append(np.flatnonzero(is_run_end), len(is_run_end))
        run_starts = np.append(0, run_ends[:-1] + 1)
        pairs = pairs[run_starts]
        starts = positions[run_starts]
        stops = positions[run_ends] + 1
        # The source passage is at least as long as both the shared shingle count and the distance between its ends.
        by_count = _find_last_balanced_runs(
            pairs, run_starts - threshold * starts, run_ends + 1 - threshold * stops
        )
        start_scores = (1 + threshold) * run_starts - threshold * (
            starts + last_pos[run_starts]
        )
        by_distance = _find_last_balanced_runs(
            pairs,
            start_scores,
            (1 + threshold) * (run_ends + 1)
            - threshold * (stops + first_pos[run_ends] + 1),
        )
        stops = stops[np.minimum(by_count, by_distance)]
        bounds = np.column_stack([pairs, starts, stops + self.rule.shingle_words - 1])
        return bounds[stops - starts >= self.rule.min_shingles]

    def _words(self, text: bytes, word_range: np.ndarray) -> list[bytes]:
        start, stop = self.word_starts(text).take(word_range, mode="clip")
        return split_words(text[start:stop])


def _build_block_queries(
    rule: PassageRule, docs: pa.RecordBatch, row: int
) -> Iterator[dict]:
    text = docs["text"][row].as_buffer().to_pybytes()
    requested_spans = docs["wanted"][row].values
    word_offsets = word_starts(text)
    block_lists = requested_spans.field("blocks")
    cut_mask = (
        count_range_coverage(
            np.array(docs["cuts"][row].as_py() or [], np.int64).reshape(-1, 2),
            len(word_offsets) - 1,
        )
        > 0
    )
    spans = np.repeat(
        _places(requested_spans), block_lists.value_lengths().to_numpy(), axis=0
    )
    blocks = block_lists.flatten().to_numpy()
    order = np.lexsort((spans[:, 1], blocks))
    text_key = {name: docs[name][row].as_py() for name in TEXT_KEY_FIELDS}
    for block_start, block_stop in pairwise(run_bounds(blocks[order])):
        block_spans, excerpts = spans[order[block_start:block_stop]], []
        lows = (block_spans[:, 1] - rule.min_words).clip(0)
        highs = np.maximum.accumulate(block_spans[:, 2]) + 2 * rule.min_words
        for run_start, run_stop in pairwise(
            [0, *(np.flatnonzero(lows[1:] > highs[:-1]) + 1), len(block_spans)]
        ):
            low, high = lows[run_start], highs[run_stop - 1]
            start, stop = word_offsets.take([low, high], mode="clip")
            excerpts.append(
                {
                    "low": low,
                    "start": start,
                    "text": text[start:stop],
                    "cut": cut_mask[low:high].tobytes(),
                }
            )
        size = block_spans.nbytes + sum(len(excerpt["text"]) for excerpt in excerpts)
        yield text_key | {
            "block": blocks[order[block_start]],
            "places": block_spans.ravel(),
            "pieces": excerpts,
            "size": size,
        }


def _build_candidate_regions(rule: PassageRule, links: np.ndarray) -> np.ndarray:
    order, region_starts = order_links_by_region(rule, links)
    links = links[:, order]
    return np.column_stack(
        [compute_region_ranges(rule, links, region_starts), links[4, region_starts]]
    )


def _find_last_balanced_runs(
    groups: np.ndarray, start_scores: np.ndarray, end_scores: np.ndarray
) -> np.ndarray:
    """For each run, find the last run in its group whose end score is at least this run's start score."""
    group_offsets = groups * (abs(end_scores.max() - start_scores.min()) + 1)
    neg_suffix_max = -np.maximum.accumulate((end_scores - group_offsets)[::-1])[::-1]
    return (
        np.searchsorted(neg_suffix_max, 0.01 + group_offsets - start_scores, "right")
        - 1
    )


def _places(spans: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [spans.field(name).to_numpy() for name in ("signature", "first", "last")]
    )


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ~POSITION_MASK
