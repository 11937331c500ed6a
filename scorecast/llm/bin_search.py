"""Bin packing for one shard: best-fit decreasing, then local search with swaps between underfull bins."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import combinations_with_replacement

# Stop the local search after this many consecutive sweeps that do not empty a bin.
MAX_STALLED_SWEEPS = 4

ItemGroup = tuple[int, ...]


class SizeIndex:
    """Entries indexed by size. Sizes in use are tracked in an integer bitset for fast range queries."""

    def __init__(self):
        self._entries: dict[int, dict] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, entry: Hashable) -> None:
        """Add an entry to the index."""
        self._entries[size][entry] = None
        self._sizes |= 1 << size

    def remove(self, size: int, entry: Hashable) -> None:
        """Remove an entry from the index."""
        del self._entries[size][entry]
        if not self._entries[size]:
            self._sizes ^= 1 << size

    def largest(self, limit: int) -> int:
        """Return the largest indexed size that is at most ``limit``, or -1 if there is none."""
        return (self._sizes & ((2 << limit) - 1)).bit_length() - 1

    def latest(self, size: int) -> Hashable:
        """Return the most recently added entry of the given size."""
        return next(reversed(self._entries[size]))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_load = SizeIndex()
    for length in sorted(lengths, reverse=True):
        load = bins_by_load.largest(capacity - length)
        if load < 0:
            load, bin_idx = 0, len(bins)
            bins.append([])
        else:
            bin_idx = bins_by_load.latest(load)
            bins_by_load.remove(load, bin_idx)
        bins[bin_idx].append(length)
        bins_by_load.add(load + length, bin_idx)
    return bins


def consolidate_bins(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Reduce the bin count by moving load from lighter to fuller bins, and return the remaining bins.

    Every move increases the sum of squared loads, so the search cannot cycle. It stops when no move is left,
    when the total free capacity is less than one bin, or after ``MAX_STALLED_SWEEPS`` consecutive stalled sweeps.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    stalled_sweeps = 0
    while len(bins) > min_bins and stalled_sweeps < MAX_STALLED_SWEEPS:
        underfull = sorted(
            (items for items in bins if sum(items) < capacity), key=sum, reverse=True
        )
        if not _sweep(underfull, capacity):
            break
        stalled_sweeps = stalled_sweeps + 1 if all(underfull) else 0
        bins = [items for items in bins if items]
    return bins


def _sweep(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins after it. Return whether any items were moved."""
    donor_index = _DonorIndex()
    for bin_idx, items in enumerate(bins):
        donor_index.publish(bin_idx, items)
    changed = False
    for bin_idx, items in enumerate(bins):
        donor_index.withdraw(bin_idx, items)
        while items and (swap := donor_index.best_for(items, capacity - sum(items))):
            outgoing, donor, incoming = swap
            if sum(items) + sum(incoming) - sum(outgoing) <= sum(bins[donor]):
                # After donating to earlier bins, this bin is the lighter of the two and is more useful as a donor.
                donor_index.publish(bin_idx, items)
                break
            donor_index.withdraw(donor, bins[donor])
            _move_items(outgoing, items, bins[donor])
            _move_items(incoming, bins[donor], items)
            donor_index.publish(donor, bins[donor])
            changed = True
    return changed


class _DonorIndex:
    """Single items and item pairs available from donor bins, indexed by total length."""

    def __init__(self):
        self._by_count = {1: SizeIndex(), 2: SizeIndex()}

    def publish(self, donor: int, items: Sequence[int]) -> None:
        for group in _iter_item_groups(items):
            self._by_count[len(group)].add(sum(group), (donor, group))

    def withdraw(self, donor: int, items: Sequence[int]) -> None:
        for group in _iter_item_groups(items):
            self._by_count[len(group)].remove(sum(group), (donor, group))

    def best_for(
        self, items: Sequence[int], free_capacity: int
    ) -> tuple[ItemGroup, int, ItemGroup] | None:
        """Return (outgoing, donor, incoming) for the move, 1-for-1 or 2-for-1 swap that adds the most load, if any."""
        best_swap, best_gain = None, 0
        for outgoing in [(), *_iter_item_groups(items)]:
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                size = self._by_count[count].largest(sum(outgoing) + free_capacity)
                if size - sum(outgoing) > best_gain:
                    best_swap = (outgoing, *self._by_count[count].latest(size))
                    best_gain = size - sum(outgoing)
        return best_swap


def _iter_item_groups(items: Sequence[int]) -> Iterator[ItemGroup]:
    """Yield the distinct single lengths and pairs of lengths in a bin."""
    counts = Counter(items)
    yield from ((length,) for length in counts)
    yield from (
        (a, b)
        for a, b in combinations_with_replacement(sorted(counts), 2)
        if a != b or counts[a] > 1
    )


def _move_items(group: ItemGroup, source: list[int], target: list[int]) -> None:
    for length in group:
        source.remove(length)
        target.append(length)
