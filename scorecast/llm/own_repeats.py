"""Find exact and near duplicates of earlier, non-overlapping passages within a single document."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import compress

import numpy as np
import xxhash

from scorecast.llm.arrays import count_range_coverage, lengths_to_offsets
from scorecast.llm.passage_match import PassageRule
from scorecast.llm.shingles import (
    BLOCK_BYTES,
    BYTE_NORMALIZATION_TABLE,
    shingle_hashes,
    word_starts,
    split_words,
)

# Lookahead for each near-duplicate comparison, as a multiple of the minimum passage length.
REACH = 3
HASH_MULTIPLIER = 0x9E3779B1


def screen_for_repeats(
    rule: PassageRule, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the indices of texts that may contain repeats, with no false negatives.

    Words are fingerprinted by their length and three of their bytes, so collisions can only add false positives.
    Texts longer than ``BLOCK_BYTES`` skip hashing and count every word as a possible repeat.
    """
    screened_texts = [text if len(text) <= BLOCK_BYTES else b"" for text in texts]
    data = np.frombuffer(
        b" ".join([b"", *screened_texts, b""]).translate(BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    space_positions, word_ends = np.flatnonzero(np.diff(data == 0x20)).reshape(-1, 2).T
    word_counts = np.diff(
        np.searchsorted(
            space_positions,
            lengths_to_offsets(np.array([len(text) + 1 for text in screened_texts])),
        )
    )
    fingerprints = (word_ends - space_positions).astype(np.uint32)
    for byte_positions in (
        space_positions + 1,
        space_positions + 1 + word_ends >> 1,
        word_ends,
    ):
        fingerprints = fingerprints << 8 | data[byte_positions]
    shingles = fingerprints.copy()
    for offset in range(1, rule.shingle_words):
        shingles = (shingles ^ shingles >> 15) * HASH_MULTIPLIER
        shingles[:-offset] += fingerprints[offset:]
    keys = np.sort(np.repeat(np.arange(len(texts)) << 32, word_counts) | shingles)
    repeat_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)
    )
    for row in np.flatnonzero([len(text) > BLOCK_BYTES for text in texts]):
        word_counts[row] = repeat_counts[row] = len(word_starts(texts[row])) - 1
    return word_counts, np.flatnonzero(
        repeat_counts >= rule.similarity * rule.min_shingles
    )


def find_self_repeats(
    rule: PassageRule, text: bytes, hashes: np.ndarray | None = None
) -> np.ndarray:
    """Return the disjoint word ranges ``[start, stop)`` that repeat an earlier passage of the text.

    Pass ``hashes`` to reuse precomputed shingle hashes.
    """
    hashes = shingle_hashes(text, rule.shingle_words) if hashes is None else hashes
    if (
        np.count_nonzero(np.diff(np.sort(hashes)) == 0)
        < rule.similarity * rule.min_shingles
    ):
        return np.empty((0, 2), np.int64)
    bounds = word_starts(text)
    num_words = len(bounds) - 1

    def get_words(start: int, stop: int) -> list[bytes]:
        return split_words(text[bounds[max(start, 0)] : bounds[min(stop, num_words)]])

    _, first_positions, shingle_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    exact_starts = _find_exact_repeat_starts(rule, hashes, counts[shingle_ids] > 1)
    removed = bytearray(
        count_range_coverage(exact_starts[:, None] + [0, rule.min_words], num_words) > 0
    )
    _cut_near_repeats(rule, shingle_ids, first_positions, get_words, removed)
    return np.flatnonzero(
        np.diff(np.frombuffer(removed, bool), prepend=False, append=False)
    ).reshape(-1, 2)


def _find_exact_repeat_starts(
    rule: PassageRule, hashes: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Return the starts of ``min_words``-word windows that repeat after their first occurrence has ended.

    Only windows made up entirely of repeated shingles can qualify.
    """
    window = rule.min_shingles
    prefix_sums = lengths_to_offsets(is_repeated)
    starts = np.flatnonzero(prefix_sums[window:] - prefix_sums[:-window] == window)
    digests = np.fromiter(
        (
            xxhash.xxh3_128_digest(hashes[pos : pos + window])
            for pos in map(int, starts)
        ),
        "S16",
    )
    _, first_indices, digest_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    return starts[starts[first_indices[digest_ids]] + rule.min_words <= starts]


def _cut_near_repeats(
    rule: PassageRule,
    shingle_ids: np.ndarray,
    first_positions: np.ndarray,
    get_words: Callable,
    removed: bytearray,
) -> None:
    """Mark near-duplicate passages in the ``removed`` word mask, in place.

    Wherever words are still retained, try each earlier position that starts a matching shingle run until one verifies.
    Equal shingles share an id in ``shingle_ids``, and ``first_positions`` maps each id to its first occurrence.
    """
    positions_by_id = np.argsort(shingle_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(shingle_ids))
    positions = np.arange(len(shingle_ids))
    lookahead = REACH * rule.min_words
    seen = first_positions[shingle_ids] < positions
    candidate_mask = count_range_coverage(rule.possible_ranges(seen), len(seen)) > 0
    retained_positions = np.flatnonzero(~np.frombuffer(removed, bool))
    near_retained = (
        count_range_coverage(
            (retained_positions[:, None] + [1 - rule.min_words, 2]).clip(0), len(seen)
        )
        > 0
    )
    min_source_words = (
        math.floor(rule.similarity * rule.min_shingles) + rule.shingle_words - 1
    )
    first_stops = first_positions[shingle_ids] + rule.shingle_words

    def has_enough_overlap(window: int) -> np.ndarray:
        """Flag split points where the preceding text contains enough of the next ``window`` shingles."""
        split_ranges = np.column_stack(
            [np.maximum(first_stops, positions + 1 - window), positions + 1]
        )
        min_overlap = max(1, math.floor(rule.similarity * rule.min_shingles))
        return (
            count_range_coverage(split_ranges[first_stops <= positions], len(positions))
            >= min_overlap
        )

    def can_remove_more(split: int, stop: int) -> bool:
        """Check whether the shingles also found before ``split`` span a long enough range with a retained word."""
        in_prefix = (first_stops[split:stop] <= split).tobytes()
        low = split + in_prefix.find(1)
        high = split + in_prefix.rfind(1) + rule.shingle_words
        return high - low >= rule.min_words and 0 in removed[low:high]

    source_fits = first_positions[shingle_ids] + min_source_words <= positions
    viable_at = has_enough_overlap(lookahead)
    viable_before = has_enough_overlap(lookahead + rule.min_words)[
        (positions - rule.min_words).clip(0)
    ]
    for pos in np.flatnonzero(
        seen
        & candidate_mask
        & near_retained
        & source_fits
        & (viable_at | viable_before)
    ).tolist():
        if 0 not in removed[pos - 1 : pos + rule.min_words]:
            continue
        splits = (pos, max(0, pos - rule.min_words))
        viable_splits = [
            split
            for split in compress(splits, (viable_at[pos], viable_before[pos]))
            if can_remove_more(split, pos + lookahead)
        ]
        if not viable_splits:
            continue
        source_positions = positions_by_id[
            offsets[shingle_ids[pos]] : offsets[shingle_ids[pos] + 1]
        ]
        source_positions = source_positions[
            : source_positions.searchsorted(pos - min_source_words, "right")
        ]
        source_positions = source_positions[
            (source_positions == 0)
            | (shingle_ids[source_positions - 1] != shingle_ids[pos - 1])
        ].tolist()
        for source_pos in source_positions:
            # A match that removes nothing new still ends the search, which only matters while more sources remain.
            splits_to_try = (
                viable_splits if source_pos == source_positions[-1] else splits
            )
            passages = list(
                _find_passages_around(
                    rule, shingle_ids, get_words, pos, source_pos, splits_to_try
                )
            )
            for low, high in passages:
                removed[low:high] = b"\1" * (high - low)
            if any(low <= pos < high for low, high in passages):
                break


def _find_passages_around(
    rule: PassageRule,
    shingle_ids: np.ndarray,
    get_words: Callable,
    pos: int,
    source_pos: int,
    splits: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield passages near ``pos`` that repeat one near ``source_pos``. Splitting the text prevents them overlapping."""
    lookahead = REACH * rule.min_words
    min_overlap = rule.similarity * rule.min_shingles

    def get_shingle_ids(start: int, stop: int) -> list[int]:
        return shingle_ids[start : max(start, stop - rule.shingle_words + 1)].tolist()

    for split in splits:
        start, stop = max(0, source_pos - (pos - split)), min(
            source_pos + lookahead, split
        )
        if (
            stop - start < min_overlap
            or _multiset_intersection_size(
                shingle_ids[start:stop], shingle_ids[split : pos + lookahead]
            )
            < min_overlap
        ):
            continue
        # Most candidates do not match, so run the cheaper check on shingle ids before comparing words.
        if any(
            rule.passages_by_shingles(
                get_shingle_ids(split, pos + lookahead), get_shingle_ids(start, stop)
            )
        ):
            passages = rule.passages(
                get_words(split, pos + lookahead), get_words(start, stop)
            )
            yield from ((split + low, split + high) for low, high in passages)


def _multiset_intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to both arrays, using the lower multiplicity of each."""
    left, right = np.sort(left), np.sort(right)
    match_counts = right.searchsorted(left, "right") - right.searchsorted(left)
    return np.count_nonzero(
        np.arange(len(left)) - left.searchsorted(left) < match_counts
    )
