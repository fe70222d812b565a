"""Encode full documents inside Spark tasks using the Hugging Face ``tokenizers`` library."""

import math
import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from feedmill.llm.support.arrays import (
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    slice_texts,
    release_memory_after,
)
from feedmill.llm.support.frames import document_id, text_or_empty
from feedmill.llm.tokens.fragments import encode_by_fragment
from feedmill.session import get_shuffle_partitions
from feedmill.sources.filesystem import estimate_input_bytes

INPUT_BYTES_PER_TASK = 128 << 20

_BYTES_PER_CALL = 1 << 13


def select_texts_to_encode(docs_df: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that :func:`encode_documents` expects."""
    return docs_df.select(document_id(), make_valid_utf8(text_or_empty()).alias("text"))


def choose_encoding_task_count(docs_df: DataFrame) -> int:
    """Return a task count of at least one per core, favoring large tasks because each builds its own fragment cache."""
    spark = docs_df.sparkSession
    input_bytes = estimate_input_bytes(docs_df)
    num_tasks = (
        get_shuffle_partitions(spark)
        if input_bytes is None
        else math.ceil(input_bytes / INPUT_BYTES_PER_TASK)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of (document ids, flattened token ids, offsets), with ``eos_id`` appended to each document."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pending_doc_ids: deque[int | None] = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for id_lists in release_memory_after(encode_texts(iter_texts(), tokenizer)):
        ids, offsets = flatten_values(id_lists)
        doc_ids = pa.array(
            [pending_doc_ids.popleft() for _ in range(len(id_lists))], pa.int64()
        )
        yield doc_ids, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )


def encode_texts(
    batches: Iterable[pa.Array], tokenizer: Tokenizer
) -> Iterator[pa.Array]:
    """Yield token ids for a stream of texts, deduplicating fragments first for compatible byte-level tokenizers."""
    if not _supports_fragment_encoding(tokenizer):
        for texts in batches:
            for chunk in slice_texts(texts):
                encodings = tokenizer.encode_batch_fast(
                    texts[chunk].to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )
        return

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_distinct(fragments: pa.Array) -> pa.Array:
        input_batches = (
            [fragments[chunk].to_pylist()]
            for chunk in slice_texts(fragments, _BYTES_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in input_batches
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for (encoding,) in encoded]
        )
        return list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), flatten_bytes(fragments)[1]
            ),
        )

    yield from encode_by_fragment(batches, encode_distinct)


def _supports_fragment_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never span matches of the GPT-2 split pattern."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )
