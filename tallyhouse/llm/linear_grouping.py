"""Plan sequence packing as bin packing with linear grouping (de la Vega and Lueker, 1981).

The input is a histogram of item lengths, and the output is the number of sequences for each
combination of lengths. The size of both is bounded by sequence capacity, regardless of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

# Stop optimising when the best configuration would save less than this fraction of a sequence.
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Layout:
    """Identically packed sequences: their count, free capacity and ordered (length, copies) pairs."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def part(self, n_sequences: int, length: int = 0, copies: int = 0) -> Layout:
        """Return a layout for ``n_sequences``, each with ``copies`` more items of ``length``."""
        added = ((length, copies),) if copies else ()
        return Layout(n_sequences, self.room - length * copies, self.contents + added)


def plan_layouts(
    counts: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Layout]:
    """Plan layouts holding exactly ``counts[length]`` items of each length from 1 to ``capacity``.

    Items longer than ``large_share`` of the capacity are split into ``groups`` equal-count groups
    and rounded up to their group's maximum. The few rounded sizes are packed near-optimally and
    replaced by the actual items, and the rest are packed by best-fit decreasing. Rounding leaves
    many sequences underfilled, so those are repacked if that reduces the sequence count.
    """
    large_counts = {
        size: n
        for size, n in counts.items()
        if large_share * capacity < size < capacity
    }
    queues = split_into_equal_groups(large_counts, groups)
    sizes = np.array([max(queue) for queue in queues], np.int64)
    demand = np.array([queue.total() for queue in queues], np.float64)
    layouts = [
        layout
        for indices, n_sequences in solve_configuration_lp(sizes, demand, capacity)
        for layout in _fill_from_queues(
            Layout(n_sequences, capacity), [queues[i] for i in indices]
        )
    ]
    other_counts = Counter(
        {size: n for size, n in counts.items() if size not in large_counts}
    )
    packed = pack_best_fit_decreasing(layouts, sum(queues, other_counts), capacity)
    return min(packed, _repack_underfilled(packed, capacity), key=sequences_of)


def sequences_of(layouts: list[Layout]) -> int:
    """Return the total number of sequences across the layouts."""
    return sum(layout.sequences for layout in layouts)


def _repack_underfilled(layouts: list[Layout], capacity: int) -> list[Layout]:
    counts: Counter[int] = Counter()
    for layout in layouts:
        for length, copies in layout.contents if layout.room else ():
            counts[length] += copies * layout.sequences
    return pack_best_fit_decreasing(
        [layout for layout in layouts if not layout.room], counts, capacity
    )


def split_into_equal_groups(
    counts: Mapping[int, int], groups: int
) -> list[Counter[int]]:
    """Split the items, longest first, into at most ``groups`` equal-count groups."""
    remaining, result = Counter(counts), []
    group_size = -(-remaining.total() // groups)
    while remaining:
        result.append(Counter(dict(_take_longest(remaining, group_size))))
    return result


def _take_longest(counts: Counter[int], limit: int) -> Iterator[tuple[int, int]]:
    """Remove up to ``limit`` items, longest first, yielding (length, number removed) pairs."""
    for length in sorted(counts, reverse=True):
        n_taken = min(counts[length], limit)
        if not n_taken:
            return
        limit -= n_taken
        counts[length] -= n_taken
        if not counts[length]:
            del counts[length]
        yield length, n_taken


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations, as indices into ``sizes``, with an integer sequence count for each.

    Solves the linear program over all configurations by column generation (Gilmore and Gomory,
    1961) and rounds down, which leaves less than one sequence per size unassigned.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: equal values cause ties, which can make the simplex method cycle.
    demand = demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    while True:
        dual_prices, solution = inverse.sum(axis=0), np.maximum(
            (inverse * demand).sum(axis=1), 0
        )
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering < 1 + _MIN_GAIN:
            configs = (
                np.repeat(np.arange(len(sizes)), column).tolist() for column in basis.T
            )
            return [
                (config, int(n))
                for config, n in zip(configs, solution, strict=True)
                if n >= 1
            ]
        direction = (inverse * entering).sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        basis[:, leaving], pivot_row = entering, inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the item counts per size that maximise a sequence's price (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    has_value = prices > 0
    for size, price in zip(
        sizes[has_value].tolist(), prices[has_value].tolist(), strict=True
    ):
        for _ in range(capacity // size):
            np.maximum(best[size:], best[:-size] + price, out=best[size:])
    counts = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while len(candidates := np.flatnonzero(has_value & (sizes <= free_capacity))):
        index = candidates[
            np.argmax(best[free_capacity - sizes[candidates]] + prices[candidates])
        ]
        counts[index] += 1
        free_capacity -= sizes[index]
    return counts


def _fill_from_queues(empty_layout: Layout, queues: list[Counter[int]]) -> list[Layout]:
    """Assign each sequence one item from each queue, until that queue is exhausted."""
    layouts = [empty_layout]
    for queue in queues:
        filled = []
        for layout in layouts:
            taken = dict(_take_longest(queue, layout.sequences))
            filled += [layout.part(n, length, 1) for length, n in taken.items()]
            filled.append(layout.part(layout.sequences - sum(taken.values())))
        layouts = [layout for layout in filled if layout.sequences]
    return [layout for layout in layouts if layout.contents]


def pack_best_fit_decreasing(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack each item, longest first, into the fullest sequence that can hold it."""
    get_free_capacity = attrgetter("room")
    layouts = sorted(layouts, key=get_free_capacity)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=get_free_capacity)
            is_new = index == len(layouts)
            best_fit = Layout(remaining, capacity) if is_new else layouts.pop(index)
            copies = min(best_fit.room // length, remaining)
            n_used = min(best_fit.sequences, remaining // copies)
            insort(
                layouts, best_fit.part(n_used, length, copies), key=get_free_capacity
            )
            if n_used < best_fit.sequences and not is_new:
                insort(
                    layouts,
                    best_fit.part(best_fit.sequences - n_used),
                    key=get_free_capacity,
                )
            remaining -= n_used * copies
    return layouts
