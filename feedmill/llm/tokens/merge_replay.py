"""Apply byte-level BPE merges in rank order, vectorized over a batch of words."""

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from feedmill.llm.support.arrays import positions_in_runs, run_offsets

_NONE = -1
_POSITIONS_PER_BATCH = 1 << 18


class MergeTable:
    """Lookup table from adjacent token pairs to merged tokens. A token's id is its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ids = zip(*merges, (np.iinfo(np.int64).max, _NONE))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def replay_merges(
    merge_table: MergeTable, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize non-empty words, given as concatenated bytes. Return the token ids and their starting byte offsets.

    Each word is a doubly linked list of tokens. An inverted index maps each mergeable pair to its positions, so a merge
    visits only its own occurrences and reindexes only the two pairs adjacent to each one.
    """
    tokens = merge_table.byte_ids[data]
    next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NONE
    pair_index = _PairIndex(len(data))

    def index_pairs(positions: np.ndarray) -> None:
        positions = positions[next_pos[positions] != _NONE]
        pair_index.file(
            positions,
            merge_table.merged(tokens[positions], tokens[next_pos[positions]]),
        )

    for start in range(0, len(data), _POSITIONS_PER_BATCH):
        index_pairs(
            np.arange(
                start, min(start + _POSITIONS_PER_BATCH, len(data)), dtype=np.int32
            )
        )

    for token, occurrences in pair_index.in_rank_order():
        left = _drop_overlaps(occurrences, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right] = token, _NONE
        pair_index.withdraw(left)
        pair_index.withdraw(right)
        next_pos[left] = successors = next_pos[right]
        prev_pos[successors[successors != _NONE]] = left[successors != _NONE]
        predecessors = prev_pos[left]
        predecessors[1:][predecessors[1:] == left[:-1]] = _NONE
        index_pairs(np.concatenate([predecessors[predecessors != _NONE], left]))

    starts = np.flatnonzero(tokens != _NONE)
    return tokens[starts], starts


class _PairIndex:
    """Inverted index from a pair's merged token id to the positions of its left token, with lazy deletion."""

    def __init__(self, positions: int):
        self._current = np.full(positions, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

    def file(self, positions: np.ndarray, merged_ids: np.ndarray) -> None:
        self._current[positions] = merged_ids
        mergeable = np.flatnonzero(merged_ids != _NONE)
        order = mergeable[merged_ids[mergeable].argsort()]
        positions = positions[order]
        merged_ids = merged_ids[order]
        offsets = run_offsets(merged_ids)
        for token, (start, end) in zip(
            merged_ids[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if token not in self._postings:
                self._postings[token] = []
                heapq.heappush(self._pending, token)
            self._postings[token].append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        self._current[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest-ranked merge with its sorted positions until the index is empty."""
        while self._pending:
            token = heapq.heappop(self._pending)
            positions = np.concatenate(self._postings.pop(token))
            positions = positions[self._current[positions] == token]
            if len(positions):
                yield token, np.sort(positions)


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping occurrences, such as ``aa`` in ``aaaaa``, by keeping every other one from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    run_boundaries = np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
    return positions[positions_in_runs(np.diff(run_boundaries)) % 2 == 0]
