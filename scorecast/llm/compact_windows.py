"""Compact windows (Peng, Wang and Deng, 2023): all long subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, a node at ``centre`` spans the tokens in ``[left, right)``,
and every subsequence of that span that includes the centre has the centre's hash as its minimum.
Only about ``2n / (t + 1)`` of ``n`` nodes span ``t`` tokens or more, and only those are ever built.
"""

from collections.abc import Iterator

import numpy as np
import xxhash

from scorecast.llm.arrays import expand_ranges

LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 32)


def permute_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Permute the token hashes with the independent hash function selected by ``seed``."""
    return hashes * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the windows of the texts delimited by ``offsets`` as arrays of text index, min-hash, ``first`` and ``last``.

    All subsequences of ``length`` tokens that start in ``[first, last]`` of a text share that window's min-hash.
    Every start position belongs to exactly one window.
    """
    levels = [
        np.empty((4, 0), np.int64),
        *map(np.stack, _iter_tree_levels(hashes, offsets, length)),
    ]
    text_indices, left, centre, right = np.concatenate(levels, axis=1)
    first = np.maximum(left, centre - length + 1)
    last = np.minimum(centre, right - length)
    return (
        text_indices,
        hashes[centre],
        first - offsets[text_indices],
        last - offsets[text_indices],
    )


def _iter_tree_levels(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the nodes spanning at least ``min_length`` tokens, level by level from the roots, for all texts at once."""
    text_indices = np.arange(len(offsets) - 1)
    left = offsets[:-1]
    right = offsets[1:]
    positions = expand_ranges(np.zeros_like(left), right - left).astype(np.uint64)
    # A key's low 32 bits encode its position, to locate the minimum. A sentinel lets a span reach the array's end.
    keys = np.append(
        hashes & ~LOW_32_MASK | positions * HASH_MULTIPLIER & LOW_32_MASK, np.uint64(0)
    )
    while (is_long_enough := right - left >= min_length).any():
        text_indices = text_indices[is_long_enough]
        left = left[is_long_enough]
        right = right[is_long_enough]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], _interleave(left, right))[
            ::2
        ]
        centre = offsets[text_indices] + (
            min_keys * HASH_MULTIPLIER_INVERSE & LOW_32_MASK
        ).astype(np.int64)
        yield text_indices, left, centre, right
        text_indices = np.repeat(text_indices, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
