"""Bin-pack groups of rows into shards of exact sizes, using only a histogram of group sizes.

Groups are first distributed evenly, largest first, so that all shards get a similar mix. Only if some do not fit are
the shards filled one at a time by subset sum instead. Groups that still do not fit are split. Optimal bin packing is
NP-hard, so several seeded attempts are made and the plan that splits off the fewest rows is used.
"""

import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The last rows of a shard, up to this many, are chosen by subset sum.
_EXACT_ROWS = 1 << 14
# Approximate limit on the number of shards filled across all attempts.
_MAX_CANDIDATE_SHARDS = 4096


class ShardAllocation(NamedTuple):
    """Assigns to ``shard`` the next ``rows`` rows from the groups of a given ``size``, taken in group order."""

    size: int
    shard: int
    rows: int


def plan_shards(
    group_counts: Mapping[int, int], capacities: Sequence[int]
) -> list[ShardAllocation]:
    """Allocate ``group_counts[size]`` groups of each size to shards, returning allocations by descending size.

    The total row count must equal the total capacity. A split group's first allocation is its largest, and the
    attempt with the fewest rows outside those first allocations is chosen.
    """
    sizes = sorted(filter(group_counts.get, group_counts), reverse=True)
    rng = random.Random(0)
    best = _Plan(group_counts, capacities).spread(sizes)
    lower_bound = sum(
        max(size - max(capacities), 0) * group_counts[size] for size in sizes
    )
    for attempt in range(_MAX_CANDIDATE_SHARDS // len(capacities) + 1):
        if best.stray_rows == lower_bound:
            break
        size_order = rng.sample(sizes, len(sizes)) if attempt % 2 else sizes
        overflows = [
            rng.randrange(4) * (rng.random() * len(capacities) < attempt % 3)
            for _ in capacities
        ]
        best = min(
            best,
            _Plan(group_counts, capacities).fill(size_order, overflows),
            key=lambda plan: plan.stray_rows,
        )
    return sorted(best.shares, key=lambda allocation: -allocation.size)


class _Plan:
    """A candidate packing. Each group too large for any shard is first allocated a whole shard."""

    def __init__(self, group_counts: Mapping[int, int], capacities: Sequence[int]):
        self.shares: list[ShardAllocation] = []
        self.stray_rows = 0
        self._waiting = +Counter(group_counts)
        self._room = np.array(capacities)
        self._begun = []
        self._begin([size for size in self._waiting if size > max(capacities)])

    def spread(self, descending_sizes: Sequence[int]) -> "_Plan":
        """Assign each group to the shard with the most free capacity (worst-fit decreasing), batched by size."""
        self._finish()
        for size in descending_sizes:
            count = min(self._waiting[size], (self._room // size).sum())
            low, high = 0, int(self._room.max()) + 1
            while high - low > 1:
                mid = (low + high) // 2
                fits = (np.maximum(self._room - mid, 0) // size).sum() >= count
                low, high = (mid, high) if fits else (low, mid)
            assigned = np.maximum(self._room - high, 0) // size
            assigned[
                np.argsort(assigned * size - self._room, kind="stable")[
                    : count - assigned.sum()
                ]
            ] += 1
            for shard in np.flatnonzero(assigned).tolist():
                self._place(size, shard, int(assigned[shard]))
        self._begin(list(self._waiting))
        return self._finish()

    def fill(self, preferred_sizes: Sequence[int], overflows: Sequence[int]) -> "_Plan":
        """Fill each shard in turn with whole groups up to its capacity plus overflow, then split off the overflow."""
        for shard, overflow in enumerate(overflows):
            limit = int(self._room[shard]) + overflow
            available = {
                size: self._waiting[size]
                for size in preferred_sizes
                if self._waiting[size] and size <= limit
            }
            for size, count in sorted(_solve_subset_sum(available, limit)):
                self._place(
                    size, shard, num_whole := min(count, int(self._room[shard]) // size)
                )
                if num_whole < count and self._room[shard]:
                    self._waiting[size] -= 1
                    self._begun.append(self._pour(size, size, shard))
        self._begin(list(self._waiting))
        return self._finish()

    def _place(self, size: int, shard: int, count: int) -> None:
        if count:
            self.shares.append(ShardAllocation(size, shard, size * count))
            self._waiting[size] -= count
            self._room[shard] -= size * count

    def _begin(self, sizes: list[int]) -> None:
        for size in sorted(sizes, reverse=True):
            self._begun += [
                self._pour(size, size) for _ in range(self._waiting.pop(size))
            ]

    def _finish(self) -> "_Plan":
        for first_allocation in self._begun:
            self.shares.append(first_allocation)
            self.stray_rows += (
                remaining_rows := first_allocation.size - first_allocation.rows
            )
            while remaining_rows:
                self.shares.append(self._pour(first_allocation.size, remaining_rows))
                remaining_rows -= self.shares[-1].rows
        self._begun = []
        return self

    def _pour(
        self, size: int, num_rows: int, shard: int | None = None
    ) -> ShardAllocation:
        """Allocate up to ``num_rows`` of a group to a shard, by default the one with the most free capacity."""
        shard = int(self._room.argmax()) if shard is None else shard
        allocation = ShardAllocation(size, shard, min(num_rows, int(self._room[shard])))
        self._room[allocation.shard] -= allocation.rows
        return allocation


def _solve_subset_sum(
    available: dict[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(size, count)`` pairs that fill ``capacity`` as closely as possible, preferring earlier sizes."""
    for size in available:
        count = min(
            available[size],
            max(capacity - _EXACT_ROWS * (size < _EXACT_ROWS), 0) // size,
        )
        available[size] -= count
        capacity -= size * count
        yield size, count

    # One bitset per suffix of the sizes: bit n is set if groups from that suffix can sum to n.
    capacity = min(capacity, 2 * _EXACT_ROWS)
    reachable = [1]
    for size in reversed(available):
        sums = reachable[-1]
        remaining = min(available[size], capacity // size)
        step = 1
        while remaining > 0:
            sums |= sums << size * min(step, remaining) & (2 << capacity) - 1
            remaining, step = remaining - step, 2 * step
        reachable.append(sums)
    target = reachable.pop().bit_length() - 1
    for size in available:
        bitset = reachable.pop()
        count = next(
            n
            for n in range(min(available[size], target // size), -1, -1)
            if bitset >> target - n * size & 1
        )
        target -= size * count
        yield size, count
