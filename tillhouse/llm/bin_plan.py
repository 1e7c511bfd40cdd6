"""Bin packing on a histogram of lengths, using dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so they are placed in bulk. Plan size and running time depend on
the capacity rather than the number of items. The reduction is from Martello and Toth, "Lower bounds and reduction
procedures for the bin packing problem" (1990).
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of equal-length items to ``sequences`` consecutive sequences, starting at ``first_sequence``.

    Every sequence receives ``each`` items of ``length``, starting at ``first_offset``.
    """

    length: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` items of each length to sequences numbered from 0."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    fixed_bins, remaining_counts = reduce_instance(counts, capacity)
    plan, start = [], 0
    for lengths, count in fixed_bins:
        plan += [
            Placement(length, start, count, 1, pos)
            for length, pos in zip(lengths, accumulate(lengths, initial=0))
        ]
        start += count
    return [*plan, *best_fit(remaining_counts, capacity, start)]


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[list[int], int]], dict[int, int]]:
    """Return bin patterns that belong to some optimal packing, with their counts, and the remaining item counts."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_bins = []
    for length in sorted(counts, reverse=True):
        while (
            remaining[length]
            and (partners := _dominating_partners(remaining, length, capacity - length))
            is not None
        ):
            pattern = [length, *partners.tolist()]
            # Removing items only removes alternatives, so the pattern stays dominant as long as it can be formed.
            num_bins = min(
                int(remaining[size]) // count
                for size, count in Counter(pattern).items()
            )
            np.subtract.at(remaining, pattern, num_bins)
            fixed_bins.append((pattern, num_bins))
    return fixed_bins, {
        length: int(remaining[length]) for length in counts if remaining[length]
    }


def _dominating_partners(
    remaining: np.ndarray, length: int, residual: int
) -> np.ndarray | None:
    """Return at most two items that dominate all other ways to fill a bin holding an item of ``length``, or None."""
    sizes = np.arange(residual + 1)
    feasible = np.repeat(
        sizes, np.minimum(remaining[: residual + 1] - (sizes == length), 3)
    )
    max_items = np.count_nonzero(np.cumsum(feasible[:3]) <= residual)
    if max_items <= 1 or feasible[-1] == residual:
        return feasible[-1:]
    if max_items > 2:
        return None

    partner_idx = (
        np.minimum(
            np.searchsorted(feasible, residual - feasible, side="right"),
            np.arange(len(feasible)),
        )
        - 1
    )
    larger = feasible[partner_idx >= 0]
    smaller = feasible[partner_idx[partner_idx >= 0]]
    if (larger + smaller).max() <= feasible[-1]:
        return feasible[-1:]
    if partner_idx[-1] >= 0 and smaller[-1] == smaller.max():
        return feasible[[-1, partner_idx[-1]]]
    return None


def best_fit(
    counts: Mapping[int, int], capacity: int, first_sequence: int = 0
) -> Iterator[Placement]:
    """Place each item, longest first, in the fullest sequence with enough residual capacity."""
    open_bins = [(capacity, first_sequence, math.inf)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            residual, start, available_bins = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            items_per_bin = min(residual // length, remaining)
            num_bins = min(available_bins, remaining // items_per_bin)
            yield Placement(length, start, num_bins, items_per_bin, capacity - residual)
            remaining -= num_bins * items_per_bin
            insort(open_bins, (residual - items_per_bin * length, start, num_bins))
            if num_bins < available_bins:
                insort(
                    open_bins, (residual, start + num_bins, available_bins - num_bins)
                )
