"""Best-two-fit bin packing (Friesen and Langston, 1991), applied to a length histogram instead of individual items.

Each bin is filled greedily with the longest item that still fits. If space remains, its smallest item is swapped for
the pair of unpacked items that best fills the resulting gap. The pattern is then repeated while enough items of its
lengths remain, so the running time and plan size depend on the bin capacity rather than on the number of items.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The item ``lengths`` in a bin, in descending order, and the number of ``bins`` that use this pattern."""

    lengths: tuple[int, ...]
    bins: int


def best_two_fit(counts: np.ndarray) -> Iterator[PackingPattern]:
    """Pack ``counts[n]`` items of each length ``n >= 1`` into bins of capacity ``len(counts) - 1``."""
    unpacked = np.append(0, counts[1:])
    while unpacked.any():
        lengths, required = _fill_one_bin(unpacked.copy())
        bin_counts = Counter(lengths)
        num_bins = 1 + min(
            (int(unpacked[length]) - required[length]) // count
            for length, count in bin_counts.items()
        )
        for length, count in bin_counts.items():
            unpacked[length] -= count * num_bins
        yield PackingPattern(tuple(lengths), num_bins)


def _fill_one_bin(unpacked: np.ndarray) -> tuple[list[int], Counter[int]]:
    """Return one bin's item lengths and the count of each length required to build it, including swapped-out items."""
    lengths, gap = [], len(unpacked) - 1
    while len(candidates := np.flatnonzero(unpacked[: gap + 1])):
        longest = int(candidates[-1])
        count = min(int(unpacked[longest]), gap // longest)
        lengths += [longest] * count
        unpacked[longest] -= count
        gap -= longest * count

    required = Counter(lengths)
    # Never swap out a bin's only item, since it would be alone in any later bin too.
    while (
        gap
        and len(lengths) > 1
        and sum(pair := _find_best_fit_pair(unpacked, lengths[-1] + gap)) > lengths[-1]
    ):
        required |= Counter(lengths + pair)
        gap += lengths[-1] - sum(pair)
        np.subtract.at(unpacked, pair, 1)
        unpacked[lengths.pop()] += 1
        lengths = sorted(lengths + pair, reverse=True)
    return lengths, required


def _find_best_fit_pair(unpacked: np.ndarray, capacity: int) -> list[int]:
    """Return the two item lengths with the largest sum within ``capacity``, or an empty list if no pair fits.

    Ties are broken so that short items are saved to fill later gaps.
    """
    lengths = np.flatnonzero(unpacked[:capacity])
    shorter = lengths[lengths <= capacity // 2][::-1]
    longer = lengths[np.searchsorted(lengths, capacity - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    return (
        [int(longer[sums.argmax()]), int(shorter[sums.argmax()])] if sums.any() else []
    )
