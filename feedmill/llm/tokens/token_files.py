"""Tokenize a corpus into seekable files, and read back all or a subset of its documents.

The output directory contains ``frames/part-*.zst`` (see :mod:`feedmill.llm.tokens.seekable`) and a Parquet ``manifest``
with one row per file. Readers rely on the manifest, which is written last, so they never see a partial corpus.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from feedmill.llm.support.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from feedmill.llm.support.frames import limit_arrow_batch_size
from feedmill.llm.tokens.encoding import (
    encode_documents,
    choose_encoding_task_count,
    select_texts_to_encode,
)
from feedmill.llm.tokens.seekable import SeekableReader, SeekableWriter
from feedmill.session import get_shuffle_partitions
from feedmill.sources.filesystem import find, escape_glob, qualify_path
from feedmill.sources.parquet import store
from feedmill.sources.task_files import TaskFolder
from feedmill.sources.workspace import materialize, working_data

TOKENS_PER_FILE = 1 << 26
# Limits the size of the catalog and seek table that a writer or reader holds in memory.
_DOCUMENTS_PER_FILE = 1 << 18
_TOKENS_PER_BATCH = 1 << 20
_FILE_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    eos_id: int,
    *,
    tokens_per_file: int = TOKENS_PER_FILE,
    compression_level: int = 3,
) -> DataFrame:
    """Write each document's untruncated token ids plus ``eos_id`` in ascending ``doc_id`` order. Return the manifest.

    Null or empty text yields only ``eos_id``, and special token strings are encoded as ordinary text. Null ids sort
    first. Rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces an empty manifest. ``output_dir`` must be new or empty. The texts are range-partitioned by id in a single
    shuffle, and each task streams its files. Task retries are idempotent: they rewrite the same files.
    """
    spark = docs_df.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if find(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer_json = tokenizer.to_str()
    id_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _iter_encoded_documents(batches, tokenizer_json, eos_id)
        for file_index, first_doc in enumerate(documents):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
            )
            doc_ids, num_tokens = [], 0
            with TaskFolder(f"{output_dir}/frames").create(file_name) as stream:
                writer = SeekableWriter(stream, id_bytes, compression_level)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    doc_ids.append(doc_id)
                    num_tokens += len(token_ids)
                    if (
                        num_tokens >= tokens_per_file
                        or len(doc_ids) >= _DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            file_stats = [
                pa.array([value], pa.int64())
                for value in (doc_ids[0], doc_ids[-1], len(doc_ids), num_tokens)
            ]
            yield pa.record_batch(
                [[file_name], *file_stats],
                ["file", "first_id", "last_id", "n_docs", "n_tokens"],
            )

    limit_arrow_batch_size(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_texts_to_encode(docs_df)
        .repartitionByRange(choose_encoding_task_count(docs_df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with working_data(spark):
        files_df = materialize(
            sorted_df.mapInArrow(write_files, _FILE_SCHEMA), "token-files"
        )
        # The unpartitioned window is safe because there is only one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        return store(
            files_df.withColumn("start", start_offset), f"{output_dir}/manifest"
        )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids: Sequence[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``, verifying frame checksums.

    If ``doc_ids`` is given, files are pruned by id range and only the matching frames are decompressed.
    ``packed`` returns the ids as little-endian uint32 bytes, which are cheaper to transfer than an array.
    """
    input_dir = qualify_path(spark, input_dir)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with TaskFolder(f"{input_dir}/frames").open(entry["file"]) as file:
                    yield from _read_documents(
                        SeekableReader(file), entry["start"], requested_ids, packed
                    )

    manifest_df = spark.read.parquet(escape_glob(f"{input_dir}/manifest")).repartition(
        get_shuffle_partitions(spark)
    )
    ids_type = "binary" if packed else "array<int>"
    return manifest_df.mapInArrow(
        read_files,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
    )


def _iter_encoded_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_ids, ids, offsets in encode_documents(batches, tokenizer_json, eos_id):
        for doc_id, (start, end) in zip(
            doc_ids.to_pylist(), pairwise(offsets.tolist())
        ):
            yield doc_id, ids[start:end]


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    if entry["last_id"] is None:
        return False
    lower_bound = (
        0
        if entry["first_id"] is None
        else requested_ids.searchsorted(entry["first_id"])
    )
    return requested_ids.searchsorted(entry["last_id"], "right") > lower_bound


def _read_documents(
    reader: SeekableReader,
    start_offset: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.token_offsets)
    selected_indices = (
        np.arange(len(lengths))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    )
    for chunk in slice_by_size(lengths[selected_indices], _TOKENS_PER_BATCH):
        frame_indices = selected_indices[chunk]
        ids = np.concatenate(
            [reader.token_ids(frame_index) for frame_index in frame_indices.tolist()]
        ).astype("<i4")
        columns = {
            "doc_id": reader.doc_ids.take(frame_indices),
            "start": start_offset + reader.token_offsets[frame_indices],
            "n_tokens": lengths[frame_indices],
            "token_ids": (binary_array if packed else list_array)(
                ids, lengths_to_offsets(lengths[frame_indices])
            ),
        }
        yield pa.record_batch(columns)
