"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Each task applies the merges to the distinct words in its partition. There is no shuffle, and the vocabulary is the only
data sent to the tasks.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from feedmill.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    slice_texts,
    release_memory_after,
)
from feedmill.llm.support.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    text_or_empty,
)
from feedmill.llm.tokens.fragments import SPLIT_PATTERN, encode_by_fragment
from feedmill.llm.tokens.merge_replay import MergeTable, replay_merges

# Approximate bytes of distinct words per merge replay. A replay needs about 30 times this much memory.
_REPLAY_BYTES = 1 << 20
# Size of a text block whose uncached words are encoded together, and of the cache a task fills from its first blocks.
_BLOCK_BYTES, _MEMORY_BYTES = 8 << 20, 3 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file on the driver."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    packed: bool = False,
    decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column that encodes ``text`` without truncation or special tokens.

    ``packed`` returns the ids as little-endian uint32 bytes, which are cheaper to transfer than an array. ``decoded``
    also adds the output of :func:`decode`, avoiding a second Python worker per task. Null or empty text yields no ids.
    Rows are encoded independently and are not deduplicated. Other columns are preserved, and existing columns with an
    output column's name are overwritten.
    """
    merge_table = MergeTable(ranks)
    decode_table = _build_decode_table(ranks)
    output_types = {
        "token_ids": "binary" if packed else "array<int>",
        **({"decoded": "binary"} if decoded else {}),
    }

    def encode_distinct(fragments: pa.Array) -> pa.Array:
        chunks = slice_texts(fragments, _REPLAY_BYTES)
        return pa.concat_arrays(
            [_encode_fragments(merge_table, fragments[chunk]) for chunk in chunks]
        )

    @arrow_udf(", ".join(map(" ".join, output_types.items())))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in release_memory_after(
            encode_by_fragment(batches, encode_distinct, _BLOCK_BYTES, _MEMORY_BYTES)
        ):
            ids, offsets = flatten_values(id_lists)
            fields = [binary_array(ids.astype("<u4"), offsets) if packed else id_lists]
            if decoded:
                fields.append(_decode_tokens(decode_table, id_lists))
            yield pa.StructArray.from_arrays(fields, list(output_types))

    limit_arrow_batch_size(docs_df.sparkSession)
    result_col = unique_column_name(docs_df, "_encoded")
    # Mark the UDF nondeterministic so that Spark does not inline it into every expression that uses its result.
    encoded_df = docs_df.withColumn(
        result_col, encode_texts.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumns(
        {name: col(result_col)[name] for name in output_types}
    ).drop(result_col)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the ``token_ids`` array into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. A null array decodes to empty bytes, and a null
    or unknown id to U+FFFD. Other columns are preserved, and an existing ``decoded`` column is overwritten.
    """
    decode_table = _build_decode_table(ranks)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_tokens(decode_table, id_lists)

    limit_arrow_batch_size(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final entry for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [
            tokens_by_rank.get(rank, "\ufffd".encode())
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.large_binary(),
    )


def _decode_tokens(decode_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, token_offsets = flatten_bytes(
        decode_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _encode_fragments(merge_table: MergeTable, fragments: pa.Array) -> pa.Array:
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    word_lengths = np.fromiter(
        (
            len(word.encode())
            for text in fragments.to_pylist()
            for word in pre_tokenize(text)
        ),
        np.int64,
    )
    data, offsets = flatten_bytes(fragments)
    tokens, starts = replay_merges(merge_table, data, lengths_to_offsets(word_lengths))
    return list_array(tokens, np.searchsorted(starts, offsets))
