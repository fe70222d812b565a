"""Encode a corpus by deduplicating its text fragments and tokenizing only the distinct ones.

Byte-level BPE never merges across matches of :data:`SPLIT_PATTERN`. A fragment is one or more complete matches, split
only where the adjacent ASCII bytes guarantee a match boundary. A text's token ids are therefore the concatenation of
its fragments' token ids.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from feedmill.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    batch_by_size,
    list_array,
    slice_texts,
)

# Pre-tokenization pattern used by GPT-2 style tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size of a text block whose uncached fragments are tokenized together.
BLOCK_BYTES = 32 << 20
# Size limit of the per-task cache, which holds the first fragments seen. Others are tokenized once per block.
MEMORY_BYTES = 16 << 20


def encode_by_fragment(
    batches: Iterable[pa.Array],
    encode_distinct: Callable[[pa.Array], pa.Array],
    block_bytes: int = BLOCK_BYTES,
    cache_bytes: int = MEMORY_BYTES,
) -> Iterator[pa.Array]:
    """Yield token ids for a stream of texts, in order. ``encode_distinct`` maps fragments to lists of 32-bit ids."""
    cached_fragments = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    fragment_batches = (
        _split_fragments(texts[chunk])
        for texts in batches
        for chunk in slice_texts(texts)
    )
    for block in batch_by_size(
        fragment_batches, lambda batch: batch[0].nbytes + batch[1].nbytes, block_bytes
    ):
        # Dictionary indices are assigned in order of first appearance, so cached fragments keep their indices.
        dict_encoded = pa.chunked_array(
            [cached_fragments, *(fragments for fragments, _ in block)]
        ).dictionary_encode()
        vocabulary = (
            dict_encoded.chunks[-1].dictionary
            if dict_encoded.num_chunks
            else cached_fragments
        )
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )[len(cached_fragments) :]
        pa.default_memory_pool().release_unused()
        new_fragments = vocabulary[len(cached_fragments) :]
        vocabulary_ids = (
            pa.concat_arrays([cached_ids, encode_distinct(new_fragments)])
            if len(new_fragments)
            else cached_ids
        )
        for fragments, text_offsets in block:
            ids = vocabulary_ids.take(indices[: len(fragments)].combine_chunks())
            indices = indices[len(fragments) :]
            yield list_array(ids.values, ids.offsets.to_numpy()[text_offsets])
        if vocabulary.nbytes <= cache_bytes:
            cached_fragments = vocabulary
            cached_ids = vocabulary_ids


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments, and return it with each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space, is_newline = data == 0x20, data == 0x0A

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | is_newline)[1:]
        | is_letter[:-1] & (is_visible & ~is_letter)[1:]
    )
    # The last space before a visible character starts that character's fragment; a lone newline is its own fragment.
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
