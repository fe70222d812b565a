"""Pack documents into training sequences without splitting any document that fits in one sequence.

::

    packed_pieces = pack_pieces(tokenize_into_pieces(docs, tokenizer, end_id))
    assemble_sequences(packed_pieces).write.parquet("sequences")

Bin packing is planned over the whole corpus, so the number of sequences is independent of partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from feedmill.llm.packing.best_two_fit import best_two_fit
from feedmill.llm.support.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    run_indices,
)
from feedmill.llm.support.frames import limit_arrow_batch_size, unpack_row
from feedmill.llm.support.ranking import with_sorted_rank
from feedmill.llm.tokens.encoding import (
    encode_documents,
    choose_encoding_task_count,
    select_texts_to_encode,
)
from feedmill.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "end_rank", "first_sequence", "each", "start"],
        pa.int64(),
    )
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    packed: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Special-token strings are
    tokenized as plain text. Only documents longer than ``capacity`` are split, and only the first piece may be shorter
    than ``capacity``. Rows with null or duplicate IDs are processed independently, other columns are ignored, and empty
    input yields no pieces. With ``packed``, token IDs are returned as little-endian uint32 bytes. No shuffle is required.
    """
    tokenizer_json = tokenizer.to_str()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_documents(
            batches, tokenizer_json, end_id
        ):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = run_indices(piece_counts)
            piece_indices = positions_in_runs(piece_counts)
            bounds = np.append(
                0,
                offsets[doc_indices + 1]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity,
            )
            pieces = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_indices],
                "length": np.diff(bounds),
                "token_ids": (binary_array if packed else list_array)(
                    token_ids.astype("<i4", copy=False), bounds
                ),
            }
            yield pa.record_batch(pieces)

    limit_arrow_batch_size(docs.sparkSession)
    schema = f"doc_id bigint, piece int, start bigint, length bigint, token_ids {'binary' if packed else 'array<int>'}"
    return (
        select_texts_to_encode(docs)
        .coalesce(choose_encoding_task_count(docs))
        .mapInArrow(tokenize_partition, schema)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises ``ValueError``.
    The packing plan is built from a histogram of lengths. Pieces of equal length are assigned to slots by a seeded
    hash, and duplicate rows are assigned separate positions. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, other columns pass through, and empty input yields an empty result.
    """
    spark = pieces.sparkSession
    length = col("length").cast("bigint")
    keyed_df = pieces.select(
        monotonically_increasing_id().alias("row"),
        length,
        xxhash64(lit(seed), "doc_id", "piece").alias("draw"),
        struct("*").alias("given"),
    )
    materialized_df = materialize(keyed_df, "pieces")
    length_counts = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        materialized_df.groupBy(when(length.between(1, capacity), length).otherwise(0))
        .count()
        .collect()
    ):
        length_counts[piece_length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} piece(s) do not have a length from 1 to {capacity}"
        )

    # Range partitioning spreads a skewed length, such as that of full pieces, across all tasks.
    ranked_df = with_sorted_rank(
        materialized_df.drop("given"), "rank", "length", "draw", "row"
    )
    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    slots, block_size = _explode_by_rank_block(_plan_slots(length_counts))
    blocked_df = ranked_df.withColumn(
        "block", call_function("div", rank, lit(block_size))
    )
    candidates_df = blocked_df.join(
        broadcast(spark.createDataFrame(slots)), ["length", "block"]
    )
    assignments_df = candidates_df.filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    ).select(
        "row",
        (col("first_sequence") + call_function("div", rank_in_slot, col("each"))).alias(
            "sequence_id"
        ),
        (col("start") + rank_in_slot % col("each") * length).alias("offset"),
    )
    return unpack_row(
        materialized_df.join(assignments_df, "row"),
        "given",
        {name: col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with concatenated ``token_ids`` and ordered ``pieces`` metadata.

    The input ``token_ids`` must be arrays. Each entry in ``pieces`` includes the ``doc_id``, ``offset`` and ``length``
    a trainer needs to mask cross-document attention. Group size is bounded by the sequence length.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["token_ids"]).alias("token_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _plan_slots(length_counts: np.ndarray) -> pa.Table:
    """Build the packing plan as slots, each covering a range of the pieces ranked by length.

    A slot places ``each`` consecutive pieces per sequence, beginning at offset ``start``. Every pattern nearly exhausts
    some length, so the row count is bounded in terms of the capacity, regardless of corpus size.
    """
    rows = []
    next_ranks = lengths_to_offsets(length_counts).tolist()
    sequence_id = 0
    for pattern in best_two_fit(length_counts):
        start = 0
        for length, pieces_per_bin in Counter(pattern.lengths).items():
            first_rank = next_ranks[length]
            next_ranks[length] += pieces_per_bin * pattern.bins
            rows.append(
                (
                    length,
                    first_rank,
                    next_ranks[length],
                    sequence_id,
                    pieces_per_bin,
                    start,
                )
            )
            start += pieces_per_bin * length
        sequence_id += pattern.bins
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SLOTS_SCHEMA)))


def _explode_by_rank_block(slots: pa.Table) -> tuple[pa.Table, int]:
    """Return one row per slot and overlapping rank ``block``, along with the block size, for a binned range join.

    A short length can appear in thousands of patterns. There are no more blocks than slots, so the table at most
    doubles and each piece is compared with at most three slots on average, regardless of the length distribution.
    """
    first_ranks, end_ranks = (
        slots[name].to_numpy() for name in ("first_rank", "end_rank")
    )
    block_size = int(end_ranks.max(initial=0)) // max(len(slots), 1) + 1
    block_counts = (end_ranks - 1) // block_size - first_ranks // block_size + 1
    slot_ids = run_indices(block_counts)
    return (
        slots.take(slot_ids).append_column(
            "block",
            pa.array(
                first_ranks[slot_ids] // block_size + positions_in_runs(block_counts)
            ),
        ),
        block_size,
    )
