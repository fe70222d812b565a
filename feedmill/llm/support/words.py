"""Vectorized word splitting and n-gram hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.support.arrays import flatten_bytes, positions_in_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in concatenated texts, and the per-text word offsets."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return (
        starts,
        np.flatnonzero(is_boundary & in_word[:-1]),
        np.searchsorted(starts, offsets),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word, and the per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = word_bounds(data, offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each chunk of up to eight bytes together with its distance from the end of the word."""
        return mix64(
            mix64(
                uint64_windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            + remaining.view(np.uint64) * _GOLDEN
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    chunk_offsets = 8 * (positions_in_runs(extra_chunk_counts) + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, word_offsets


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams are truncated at the end of their text."""
    ngrams = hashes.copy()
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(hashes))
    for step in range(1, min(ngram_size, len(hashes))):
        np.copyto(
            ngrams[:-step],
            ngrams[:-step] * _GOLDEN + hashes[step:],
            where=remaining[:-step] > step,
        )
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))
