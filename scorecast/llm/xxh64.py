"""Vectorized XXH64 for short byte ranges. Equal-length ranges take the same steps, so they are hashed as a matrix."""

from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from scorecast.llm.arrays import run_bounds

P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5
# Scalar hashing is faster for ranges of at least LONG_INPUT_BYTES, and when fewer than
# VECTORIZE_THRESHOLD ranges have the same length.
LONG_INPUT_BYTES = 255
VECTORIZE_THRESHOLD = 256


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each half-open byte range ``[start, stop)``."""
    lengths = (stops - starts).clip(max=LONG_INPUT_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    padded = data.tobytes() + bytes(8)
    for low, high in pairwise(run_bounds(lengths[order]).tolist()):
        indices = order[low:high]
        length = int(lengths[order[low]])
        if len(indices) < VECTORIZE_THRESHOLD or length == LONG_INPUT_BYTES:
            ranges = zip(starts[indices].tolist(), stops[indices].tolist())
            hashes[indices] = [
                xxhash.xxh64_intdigest(padded[start:stop], seed)
                for start, stop in ranges
            ]
        else:
            rows = sliding_window_view(
                np.frombuffer(padded, np.uint8), length // 8 * 8 + 8
            )[starts[indices]]
            hashes[indices] = _hash_rows(rows, length, seed)
    return hashes


def _hash_rows(rows: np.ndarray, length: int, seed: int) -> np.ndarray:
    lanes = rows.view("<u8").T
    stripe_lane_count = length // 32 * 4
    if stripe_lane_count:
        accumulators = [(seed + offset) % (1 << 64) for offset in (P1 + P2, P2, 0, -P1)]
        for i in range(stripe_lane_count):
            accumulators[i % 4] = _mix_lane(accumulators[i % 4], lanes[i])
        hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            hashes = (hashes ^ _mix_lane(0, acc)) * P1 + P4
    else:
        hashes = np.full(len(rows), (seed + P5) % (1 << 64), np.uint64)
    hashes += length
    for lane in lanes[stripe_lane_count : length // 8]:
        hashes = _rotate_left(hashes ^ _mix_lane(0, lane), 27) * P1 + P4
    if length & 4:
        hashes = (
            _rotate_left(hashes ^ (lanes[length // 8] & 0xFFFFFFFF) * P1, 23) * P2 + P3
        )
    for i in range(length & ~3, length):
        hashes = _rotate_left(hashes ^ rows[:, i].astype(np.uint64) * P5, 11) * P1
    hashes = (hashes ^ hashes >> 33) * P2
    hashes = (hashes ^ hashes >> 29) * P3
    return hashes ^ hashes >> 32


def _mix_lane(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(lane * P2 + acc, 31) * P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
