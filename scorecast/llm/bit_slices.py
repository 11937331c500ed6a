"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from scorecast.llm.arrays import expand_ranges, lengths_to_offsets, batch_slices

BITS = LANES = 64
ALL_LANES = ~np.uint64(0)
BLOCKS_PER_BATCH = 1 << 14
# Number of bit planes between pruning checks, which drop blocks whose lanes all exceed the radius.
PLANES_PER_TEST = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each group of 64 bits along the last axis into a word."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``.

    Fingerprints are transposed into bit planes: word ``k`` of plane ``b`` holds bit ``b`` of the 64 rows in block ``k``.
    """
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )
    next_rows = np.arange(1, len(fingerprints) + 1)
    first_blocks = next_rows // LANES
    block_counts = np.where(ends > next_rows, (ends - 1) // LANES - first_blocks + 1, 0)
    for batch_slice in batch_slices(lengths_to_offsets(block_counts), BLOCKS_PER_BATCH):
        rows = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), block_counts[batch_slice]
        )
        blocks = expand_ranges(first_blocks[batch_slice], block_counts[batch_slice])
        candidate_lanes = _low_lane_mask(ends[rows] - LANES * blocks) & ~_low_lane_mask(
            rows + 1 - LANES * blocks
        )
        query_indices, matched_lanes = _filter_within_radius(
            planes, fingerprints[rows], blocks, candidate_lanes, radius
        )
        matches, lanes = np.nonzero(unpack_bits(matched_lanes))
        yield rows[query_indices[matches]], LANES * blocks[
            query_indices[matches]
        ] + lanes


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the query indices and lane masks of matches within the radius.

    One word holds binary digit ``d`` of all 64 distances. The counters are biased to overflow past the radius.
    """
    num_digits = max(1, radius.bit_length())
    bias = (1 << num_digits) - 1 - radius
    counters = np.zeros((num_digits, len(queries)), np.uint64)
    counters[[digit for digit in range(num_digits) if bias >> digit & 1]] = ALL_LANES
    indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ (queries >> i & 1) * ALL_LANES for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, so only one carry has to propagate.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in counters[1:]:
            carry, digit[:] = carry & digit, carry ^ digit
        active_lanes = active_lanes & ~carry
        if (bit + 2) % PLANES_PER_TEST == 0:
            keep = np.flatnonzero(active_lanes)
            indices, queries, blocks, active_lanes = (
                indices[keep],
                queries[keep],
                blocks[keep],
                active_lanes[keep],
            )
            counters = counters[:, keep]
    return indices, active_lanes


def _low_lane_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= LANES,
        ALL_LANES,
        ~(ALL_LANES << counts.clip(0, LANES - 1).astype(np.uint64)),
    )
