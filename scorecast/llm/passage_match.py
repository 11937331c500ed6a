"""Verify near-duplicate passages between two excerpts by comparing their actual words."""

import re
from array import array
from bisect import bisect_right
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from scorecast.llm.arrays import count_range_coverage
from scorecast.llm.shingles import iter_shingles

# Longer candidates are verified in overlapping chunks to bound task memory.
CANDIDATE_WORDS = 100_000
# Matching runs are extended this many shingles at a time, then one at a time near the end.
STRIDE = 16
MARKED_RUN_PATTERN = re.compile(b"\1+")


class SharedRun(NamedTuple):
    """A run of consecutive shingles common to both excerpts, with its position in each."""

    start: int
    stop: int
    source_start: int
    source_stop: int


@dataclass(frozen=True)
class PassageRule:
    """Criteria for matching a repeated passage to its source.

    The passage must have at least ``min_words`` words, and begin and end with shingles from the source passage. The
    two passages' sets of ``shingle_words``-word shingles must have a Jaccard similarity of at least ``similarity``.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8

    @property
    def min_shingles(self) -> int:
        """The minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    def passages(
        self, words: Sequence[bytes], source_words: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield the ranges of ``words`` that repeat a passage of ``source_words``, covering every exact duplicate."""
        if words == source_words:
            yield from [(0, len(words))] * (len(words) >= self.min_words)
            return
        shingles, source = (
            list(iter_shingles(excerpt, self.shingle_words))
            for excerpt in (words, source_words)
        )
        yield from self.passages_by_shingles(shingles, source)

    def passages_by_shingles(
        self, shingles: list[Hashable], source: list[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the same word ranges as :meth:`passages`, given the excerpts' shingles or shingle ids."""
        first_positions = dict(zip(reversed(source), range(len(source) - 1, -1, -1)))
        unmatched = bytearray(map(first_positions.__contains__, shingles))
        shared_mask = bytes(unmatched)
        unverified = bytearray(unmatched)
        for start, stop in self._aligned(
            shingles,
            source,
            _find_shared_runs(shingles, source, first_positions, shared_mask),
        ):
            unmatched[start:stop] = bytes(stop - start)
            unverified[start : stop - self.min_shingles + 1] = bytes(
                stop - self.min_shingles + 1 - start
            )
            yield start, stop + self.shingle_words - 1
        # Duplicate shingles in the source can cause misalignment, so fall back to exact window matching in that case.
        if len(first_positions) == len(source) or len(source) < self.min_shingles:
            return
        start_ranges = [
            unverified_run.span()
            for shared_run in MARKED_RUN_PATTERN.finditer(shared_mask)
            if shared_run.end() - shared_run.start() >= self.min_shingles
            and unmatched.find(1, *shared_run.span()) >= 0
            for unverified_run in MARKED_RUN_PATTERN.finditer(
                unverified, shared_run.start(), shared_run.end() - self.min_shingles + 1
            )
        ]

        def iter_windows(excerpt: list[Hashable]) -> Iterator[bytes]:
            encoded = array("q", map(first_positions.get, excerpt)).tobytes()
            window_bytes = 8 * self.min_shingles
            return (
                encoded[offset : offset + window_bytes]
                for offset in range(0, len(encoded) - window_bytes + 1, 8)
            )

        source_windows = set(iter_windows(source)) if start_ranges else set()
        for range_start, range_stop in start_ranges:
            match_mask = bytes(
                map(
                    source_windows.__contains__,
                    iter_windows(
                        shingles[range_start : range_stop + self.min_shingles - 1]
                    ),
                )
            )
            for matched_run in MARKED_RUN_PATTERN.finditer(match_mask):
                yield range_start + matched_run.start(), range_start + matched_run.end() + self.min_words - 1

    def possible_ranges(self, seen: np.ndarray) -> np.ndarray:
        """Return the longest candidate passage starting at each shingle, assuming only ``seen`` ones have a source."""
        positions = np.flatnonzero(seen)
        start_scores = np.arange(len(positions)) - self.similarity * positions
        neg_suffix_max = -np.maximum.accumulate(
            start_scores[::-1] + 1 - self.similarity
        )[::-1]
        stops = (
            positions[np.searchsorted(neg_suffix_max, 1e-6 - start_scores, "right") - 1]
            + 1
        )
        return np.stack([positions, stops], axis=1)[
            stops - positions >= self.min_shingles
        ]

    def possible_as_sets(
        self, seen: np.ndarray, prev_distances: np.ndarray
    ) -> np.ndarray:
        """Flag shingles in any passage-length range where enough of the distinct shingles could be ``seen``.

        ``prev_distances`` is the distance to each shingle's previous occurrence. The minimum-length window at each
        start is counted exactly. Beyond it, a seen shingle counts unless it occurred within the last window, and an
        unseen one counts only at its first occurrence. This is an upper bound, so there are no false negatives.
        """
        window = self.min_shingles
        positions = np.arange(len(seen))
        starts = positions[: max(0, len(seen) - window + 1)]
        capped_distances = np.where(
            prev_distances == 0, window, prev_distances.clip(max=window)
        )
        start_ranges = np.stack(
            [(positions - capped_distances + 1).clip(0), positions + 1], axis=1
        )
        window_scores = count_range_coverage(
            start_ranges[seen], len(starts)
        ) - self.similarity * count_range_coverage(start_ranges, len(starts))
        score_deltas = np.where(
            seen,
            (1 - self.similarity) * (capped_distances == window),
            -self.similarity * (prev_distances == 0),
        )
        prefix_scores = np.concatenate([[0], np.cumsum(score_deltas)])
        neg_suffix_max = -np.maximum.accumulate(prefix_scores[::-1])[::-1]
        stops = (
            np.searchsorted(
                neg_suffix_max,
                1e-6 + window_scores - prefix_scores[starts + window],
                "right",
            )
            - 1
        )
        return (
            count_range_coverage(
                np.stack([starts, stops], axis=1)[
                    seen[starts] & (stops - starts >= window)
                ],
                len(seen),
            )
            > 0
        )

    def _aligned(
        self, shingles: list, source: list, runs: Iterator[SharedRun]
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest shingle ranges that meet the similarity threshold against their aligned source range."""
        for chain in self._chains(runs):
            if not chain or chain[-1].stop - chain[0].start < self.min_shingles:
                continue
            covered_until = 0
            for run, farthest_run in zip(chain, self._reaches(chain)):
                for end_run in (farthest_run, run):
                    if (
                        run.start < covered_until
                        or end_run.stop - run.start < self.min_shingles
                    ):
                        break
                    if self._similar(
                        shingles[run.start : end_run.stop],
                        source[run.source_start : end_run.source_stop],
                    ):
                        covered_until = end_run.stop
                        yield run.start, end_run.stop

    def _similar(self, shingles: list, source: list) -> bool:
        if shingles == source:
            return True
        shingle_set = set(shingles)
        source_set = set(source)
        return (overlap := len(shingle_set & source_set)) >= self.similarity * (
            len(shingle_set) + len(source_set) - overlap
        )

    def _chains(self, runs: Iterator[SharedRun]) -> Iterator[list[SharedRun]]:
        """Chain runs that appear in order in both excerpts, with gaps shorter than ``min_words``."""
        chain: list[SharedRun] = []
        for run in runs:
            if chain and (
                run.source_start < chain[-1].source_stop
                or run.start - chain[-1].stop >= self.min_words
            ):
                yield chain
                chain = []
            chain.append(run)
        yield chain

    def _reaches(self, chain: list[SharedRun]) -> list[SharedRun]:
        """For each run, return the farthest run it can extend to with enough shared shingles to meet the threshold.

        ``shared / (combined length - shared) >= s`` is equivalent to ``(1 + s) * shared - s * combined length >= 0``.
        This score is additive along the chain, so the farthest end is found by binary search over its suffix maxima.
        """
        threshold = self.similarity
        overlap_scores = [
            (1 + threshold) * total
            for total in accumulate((run.stop - run.start for run in chain), initial=0)
        ]
        start_scores = [
            score - threshold * (run.start + run.source_start)
            for score, run in zip(overlap_scores, chain)
        ]
        stop_scores = [
            score - threshold * (run.stop + run.source_stop)
            for score, run in zip(overlap_scores[1:], chain)
        ]
        neg_suffix_max = [-score for score in accumulate(reversed(stop_scores), max)][
            ::-1
        ]
        return [
            chain[bisect_right(neg_suffix_max, 1e-6 - start_score) - 1]
            for start_score in start_scores
        ]


def _find_shared_runs(
    shingles: list, source: list, first_positions: dict, shared_mask: bytes
) -> Iterator[SharedRun]:
    """Yield shared runs in a single pass.

    Each run keeps the previous run's alignment if possible, and otherwise aligns to the first occurrence in the source.
    """
    pos = shift = 0
    while (pos := shared_mask.find(1, pos)) >= 0:
        if pos + shift >= len(source) or source[pos + shift] != shingles[pos]:
            shift = first_positions[shingles[pos]] - pos
        start = pos
        limit = min(len(shingles), len(source) - shift)
        while (
            pos + STRIDE <= limit
            and shingles[pos : pos + STRIDE]
            == source[pos + shift : pos + shift + STRIDE]
        ):
            pos += STRIDE
        while pos < limit and shingles[pos] == source[pos + shift]:
            pos += 1
        yield SharedRun(start, pos, start + shift, pos + shift)
