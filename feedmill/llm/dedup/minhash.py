"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022).

The whole signature comes from two permutations of the 32-bit integers. The first permutes the input set, and
coordinate ``k`` is the minimum of the second, circularly shifted by ``k``, over the permuted set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.support.arrays import lengths_to_offsets
from feedmill.llm.support.words import ngram_hashes, mix64, word_hashes

_SHINGLE_BATCH_SIZE = 1 << 15


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, along with the set offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words gives one shingle, and a text with no
    words gives none.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    ngrams = ngram_hashes(hashes, offsets, shingle_words)
    word_counts = np.diff(offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    shingles = np.concatenate(
        [
            ngrams[:0],
            *(
                np.sort(ngrams[start : start + n])
                for start, n in zip(offsets, shingle_counts)
            ),
        ]
    )
    shingle_offsets = lengths_to_offsets(shingle_counts)
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[shingle_offsets] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, shingle_offsets
    )


class Permutation:
    """A seeded permutation of the 32-bit integers: an offset, then two odd multipliers with an xorshift in between."""

    def __init__(self, rng: np.random.Generator):
        self._offset, self._first, self._second = rng.integers(
            1 << 32, size=3, dtype=np.uint32
        ) | np.uint32(1)

    def __call__(self, values: np.ndarray, shift: int = 0) -> np.ndarray:
        """Apply the permutation to ``values - shift``."""
        values = values + np.uint32((int(self._offset) - shift) % (1 << 32))
        values *= self._first
        values ^= values >> np.uint32(16)
        values *= self._second
        return values


class CirculantMinHash:
    """Compute MinHash signatures of ``bands * rows`` coordinates and one LSH bucket per band."""

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter = Permutation(rng)
        self.circulant = Permutation(rng)
        self._bands, self._rows = bands, rows

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signature matrix, with one column per shingle set. All sets must be non-empty."""
        signatures = np.full(
            (self._bands * self._rows, len(offsets) - 1),
            np.iinfo(np.uint32).max,
            np.uint32,
        )
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self.scatter(
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            )
            first, last = np.searchsorted(
                offsets, [start, start + len(permuted) - 1], "right"
            )
            batch_offsets = np.maximum(offsets[first - 1 : last] - start, 0)
            for shift, min_hashes in enumerate(signatures[:, first - 1 : last]):
                np.minimum(
                    min_hashes,
                    np.minimum.reduceat(self.circulant(permuted, shift), batch_offsets),
                    out=min_hashes,
                )
        return signatures

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket ids per set, each a hash of a band's index and coordinates."""
        banded = self.signatures(shingles, offsets).reshape(
            self._bands, self._rows, len(offsets) - 1
        )
        buckets = np.arange(self._bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in range(self._rows):
            buckets = mix64(buckets ^ banded[:, row])
        return np.ascontiguousarray(buckets.T).view(np.int64)
