"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

A *layout* is a tuple of lengths, applied to as many sequences at once as the counts allow.
Runtime, memory and the number of layouts therefore depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Layout = tuple[int, ...]


class PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable with one, two or three lengths.

    `ways[k][s]` is the number of ordered k-tuples of available lengths that sum to s.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = Counter(histogram)
        singles = np.zeros(capacity + 1, dtype=np.int64)
        singles[list(+self.counts)] = 1
        pairs = np.convolve(singles, singles)
        self.ways = {1: singles, 2: pairs, 3: np.convolve(pairs, singles)}

    def times(self, layout: Layout) -> int:
        """Return how many sequences with this layout can be built from the remaining pieces."""
        return min(
            self.counts[length] // per_sequence
            for length, per_sequence in Counter(layout).items()
        )

    def take(self, layout: Layout, n_sequences: int) -> None:
        for length, per_sequence in Counter(layout).items():
            self.counts[length] -= per_sequence * n_sequences
            if not self.counts[length]:
                self._unlist(length)

    def lengths_up_to(self, limit: int) -> list[int]:
        """Return the available lengths up to and including `limit`, in descending order."""
        return np.flatnonzero(self.ways[1][: limit + 1])[::-1].tolist()

    def complements(self, gap: int, n_pieces: int) -> Iterator[Layout]:
        """Yield tuples of `n_pieces` lengths that sum to `gap`, starting with those that avoid short pieces."""
        if not self.ways[n_pieces][gap]:
            return
        if n_pieces == 1:
            yield (gap,)
            return
        min_lengths = np.flatnonzero(self.ways[1][: gap // n_pieces + 1])[::-1]
        for length in min_lengths[
            self.ways[n_pieces - 1][gap - min_lengths] > 0
        ].tolist():
            yield from (
                (*rest, length) for rest in self.complements(gap - length, n_pieces - 1)
            )

    def _unlist(self, length: int) -> None:
        singles, pairs, triples = self.ways.values()
        singles[length] = 0
        pairs[length : length + len(singles)] -= 2 * singles
        pairs[2 * length] -= 1
        triples[length : length + len(pairs)] -= 3 * pairs
        triples[2 * length : 2 * length + len(singles)] -= 3 * singles
        triples[3 * length] -= 1


def choose_layouts(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Layout, int]]:
    """Return (layout, sequence count) pairs that cover exactly the pieces in `histogram`.

    Lengths are processed in descending order, filling sequences exactly while the inventory allows.
    Pieces with no exact fit are then packed using best-fit decreasing.
    """
    inventory = PieceInventory(histogram, capacity)
    exact_layouts = []
    residuals = {}
    for length in inventory.lengths_up_to(capacity):
        while n_remaining := inventory.counts[length]:
            if layout := _fill_exactly(inventory, (length,), capacity - length):
                exact_layouts.append((layout, inventory.times(layout)))
                inventory.take(*exact_layouts[-1])
            else:
                residuals[length] = n_remaining
                inventory.take((length,), n_remaining)
    return exact_layouts + best_fit(residuals, capacity)


def _fill_exactly(inventory: PieceInventory, layout: Layout, gap: int) -> Layout | None:
    """Fill `gap` with up to three pieces, greedily adding others first if needed. Return None on failure."""
    while gap:
        for n_pieces in inventory.ways:
            for complement in inventory.complements(gap, n_pieces):
                if inventory.times(layout + complement):
                    return layout + complement
        longest_fit = next(
            (
                length
                for length in inventory.lengths_up_to(gap)
                if inventory.times((*layout, length))
            ),
            None,
        )
        if longest_fit is None:
            return None
        layout, gap = (*layout, longest_fit), gap - longest_fit
    return layout


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[tuple[Layout, int]]:
    """Pack using best-fit decreasing: assign each piece, longest first, to the sequence it fits most tightly."""
    bins: list[tuple[int, Layout, int]] = [(capacity, (), sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space, layout, n_sequences = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    layout + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, layout, n_sequences - n_filled))
            n_remaining -= per_sequence * n_filled
    return [(layout, n_sequences) for _, layout, n_sequences in bins if layout]
