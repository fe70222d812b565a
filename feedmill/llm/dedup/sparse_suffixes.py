"""In-memory steps of repeated passage detection: selecting anchors and matching the suffixes that start at them."""

from collections.abc import Iterator

import numpy as np

from feedmill.llm.support.arrays import positions_in_runs, run_offsets
from feedmill.llm.support.words import ngram_hashes

NO_WORD = -1


def find_minimisers(
    hashes: np.ndarray, offsets: np.ndarray, window_words: int, anchor_words: int
) -> dict[str, np.ndarray]:
    """Select anchors from the word hashes of texts: the leftmost n-gram with the minimum hash in each window.

    Equal windows always have their anchor at the same relative position. For each anchor, return its ``text`` index,
    ``gram`` hash and ``word`` position, and the start positions of the ``first`` and ``last`` windows that selected it.
    """
    ngrams = ngram_hashes(hashes, offsets, anchor_words)
    position_mask = np.uint64(0xFFFFFFFF)
    minima = ngrams & ~position_mask | np.arange(len(ngrams), dtype=np.uint64)
    ngrams_per_window = window_words - anchor_words + 1
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    window_counts = np.maximum(np.diff(offsets) - window_words + 1, 0)
    window_starts = np.repeat(offsets[:-1], window_counts) + positions_in_runs(
        window_counts
    )
    window_anchors = (minima[window_starts] & position_mask).astype(np.int64)
    runs = run_offsets(window_anchors)
    anchors = window_anchors[runs[:-1]]
    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    positions = {
        "word": anchors,
        "first": window_starts[runs[:-1]],
        "last": window_starts[runs[1:] - 1],
    }
    relative_positions = {
        name: (values - offsets[text_indices]).astype(np.int32)
        for name, values in positions.items()
    }
    return {
        "text": text_indices,
        "gram": ngrams[anchors].view(np.int64),
        **relative_positions,
    }


class SortedSuffixes:
    """Lexicographic ranks and longest common prefix (LCP) array for suffixes given as rows of word ids."""

    def __init__(self, suffixes: np.ndarray):
        as_bytes = (
            np.ascontiguousarray(suffixes)
            .view(f"V{suffixes.shape[1] * suffixes.itemsize}")
            .ravel()
        )
        order = as_bytes.argsort()
        mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
        self._shared = np.concatenate(
            [
                [0],
                np.where(
                    mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
                ),
            ]
        )
        self._places = order.argsort()

    def classes(self, prefix_length: int, rows: np.ndarray) -> np.ndarray:
        """Return an equivalence class id per row. Ids match exactly when the first ``prefix_length`` words do."""
        return np.cumsum(self._shared < prefix_length)[self._places[rows]]


def group_equal_windows(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    window_words: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group windows by content across contexts. Context ``i`` has its anchor at word ``anchor_offsets[i]``.

    The suffixes at the anchors are sorted, as are the reversed word sequences to their left. Two windows that start
    ``left_length`` words before their anchors are equal when they match for that many words to the left and for the
    rest of the window to the right. Yield each ``left_length``, the indices of the contexts that have such a window,
    grouped by window content, and the group offsets.
    """
    anchors = offsets[:-1] + anchor_offsets
    steps = np.arange(window_words)
    right_lengths = offsets[1:] - anchors

    def sort_suffixes(positions: np.ndarray, lengths: np.ndarray) -> SortedSuffixes:
        return SortedSuffixes(
            np.where(
                steps < lengths[:, None], word_ids.take(positions, mode="clip"), NO_WORD
            )
        )

    right_suffixes = sort_suffixes(anchors[:, None] + steps, right_lengths)
    left_suffixes = sort_suffixes(anchors[:, None] - 1 - steps, anchor_offsets)
    for left_length in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (anchor_offsets >= left_length)
            & (right_lengths >= window_words - left_length)
        )
        if len(rows):
            window_keys = left_suffixes.classes(
                left_length, rows
            ) << 32 | right_suffixes.classes(window_words - left_length, rows)
            order = window_keys.argsort()
            yield left_length, rows[order], run_offsets(window_keys[order])
