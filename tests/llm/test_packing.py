import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map

from feedmill.llm.jobs import pack_documents
from feedmill.llm.packing import sequences as packing
from feedmill.llm.packing.best_two_fit import best_two_fit
from feedmill.llm.packing.sequences import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import documents, edge_case_rows, prose, with_clashing_columns
from tests.llm.test_token_files import reference_token_ids, load
from tests.support.tables import assert_same_rows, collect_rows


def reference_best_two_fit(lengths, capacity):
    """Pack a list of lengths with best-two-fit, using a brute-force search over all pairs."""
    unpacked = list(lengths)
    while unpacked:
        packed = []
        for length in sorted(unpacked, reverse=True):
            if sum(packed) + length <= capacity:
                packed.append(unpacked.pop(unpacked.index(length)))
        while len(packed) > 1:
            free_space = capacity - sum(packed[:-1])
            pairs = [
                pair
                for pair in combinations(unpacked, 2)
                if packed[-1] < sum(pair) <= free_space
            ]
            if not pairs:
                break
            unpacked.append(packed.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                packed.append(unpacked.pop(unpacked.index(length)))
            packed.sort(reverse=True)
        yield tuple(packed)


def pack_into_bins(lengths, capacity):
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [pattern.lengths for pattern in patterns for _ in range(pattern.bins)]


def expected_pieces(rows, capacity):
    for (doc_id, *_), ids in zip(
        rows, reference_token_ids(load(), (row[1] for row in rows), 0)
    ):
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, tuple(ids[start:end])


def sequence_lengths(packed_df, capacity):
    """Yield each sequence's piece lengths, asserting that the pieces are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(span)
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
        yield lengths


def test_histogram_packing_matches_brute_force_reference():
    rng = random.Random(0)
    for _ in range(400):
        capacity = rng.choice([10, 24, 100])
        choices = [
            rng.randint(1, capacity // rng.choice([1, 2, 3]))
            for _ in range(rng.choice([3, 8, 40]))
        ]
        lengths = rng.choices(choices, k=rng.randint(1, 50))
        assert pack_into_bins(lengths, capacity) == list(
            reference_best_two_fit(lengths, capacity)
        )


def test_swapping_smallest_item_for_pair_uses_fewer_bins_than_greedy():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [(5, 3, 2), (4, 4, 2)]


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.append(
        0, np.random.default_rng(0).lognormal(22, 1, 2048) / np.arange(1, 2049)
    ).astype(np.int64)
    patterns = list(best_two_fit(counts))
    assert sum(len(set(pattern.lengths)) for pattern in patterns) < 20 * 2048
    assert (
        sum(pattern.bins for pattern in patterns)
        < 1.001 * (counts @ np.arange(2049)) / 2048
    )


@pytest.mark.parametrize("hot_length", [1, 20, 2048])
def test_slot_join_fanout_is_bounded_for_skewed_lengths(hot_length):
    counts = np.bincount(
        np.random.default_rng(0).lognormal(7.3, 0.3, 200_000).astype(int) % 2048 + 1,
        minlength=2049,
    )
    counts[hot_length] += 100_000
    slots, width = packing._explode_by_rank_block(packing._plan_slots(counts))
    starts, ends, blocks = (
        slots[name].to_numpy() for name in ("first_rank", "end_rank", "block")
    )
    matched_ranks = map(
        np.arange,
        np.maximum(starts, blocks * width),
        np.minimum(ends, (blocks + 1) * width),
    )
    assert np.array_equal(
        np.sort(np.concatenate(list(matched_ranks))), np.arange(counts.sum())
    )
    assert len(slots) * width <= 3 * counts.sum()


def test_job_packs_all_pieces_with_minimal_padding(spark, sample):
    packed_df = pack_documents(spark, sample.folder)
    pieces = list(
        expected_pieces(
            [(doc["doc_id"], doc["text"]) for doc in sample["documents"]], 2048
        )
    )
    expected = [(*piece, zlib.crc32(np.array(ids, "<u4"))) for *piece, ids in pieces]
    assert_same_rows(collect_rows(packed_df.drop("sequence_id", "offset")), expected)
    assert (
        len(list(sequence_lengths(packed_df, 2048)))
        <= sum(piece[3] for piece in pieces) // 2048 + 2
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *edge_case_rows(),
        *((i, " ".join("a" * count)) for i, count in enumerate([62, 63, 64, 127, 128])),
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows), "piece"), load(), 0, capacity=64
    )
    input_df = with_clashing_columns(pieces_df, "offset", "rank").withColumn(
        "tags", create_map("piece", "start")
    )
    packed_df = pack_pieces(input_df, capacity=64)
    assert packed_df.columns == [*input_df.columns, "sequence_id"] and list(
        sequence_lengths(packed_df, 64)
    )
    actual = [
        (
            piece["doc_id"],
            piece["piece"],
            tuple(ids[piece["offset"] :][: piece["length"]]),
        )
        for _, ids, pieces in collect_rows(assemble_sequences(packed_df))
        for piece in pieces
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, piece, ids)
            for doc_id, piece, _, _, ids in expected_pieces(rows, 64)
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packing_skewed_lengths_matches_reference_regardless_of_partitioning(spark):
    rows = [(i, "same words" if i % 3 == 0 else prose(i, i % 13)) for i in range(240)]
    single_df, multi_df = (
        pack_pieces(tokenize_into_pieces(documents(spark, rows, n), load(), 0, 50), 50)
        for n in (1, 7)
    )
    assert_same_rows(
        collect_rows(single_df.drop("token_ids")),
        collect_rows(multi_df.drop("token_ids")),
    )
    assert list(sequence_lengths(multi_df, 50)) == list(
        reference_best_two_fit([row[3] for row in expected_pieces(rows, 50)], 50)
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, []), load(), 0))
    ).isEmpty()
    invalid_df = spark.createDataFrame(
        [(1, 0, size) for size in (None, 0, 4, 5)], "doc_id long, piece int, length int"
    )
    with pytest.raises(ValueError, match="3 piece"):
        pack_pieces(invalid_df, capacity=4)
