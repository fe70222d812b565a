from collections import defaultdict

import pytest

from feedmill.llm.packing.layout import build_packing_report, training_rows
from feedmill.llm.packing.sequences import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    explain_plan,
    with_clashing_columns,
)
from tests.llm.test_packing import expected_pieces
from tests.llm.test_token_files import load
from tests.support.tables import collect_rows

SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids array<int>, pieces array<struct<length: bigint>>"
)


def test_each_piece_becomes_one_segment_with_positions_starting_at_zero(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, edge_case_rows()), load(), 0, capacity=64
        ),
        capacity=64,
    )
    sequences_df = with_clashing_columns(assemble_sequences(packed_df), "input_ids")
    segments, padding = defaultdict(list), []
    for sequence_id, ids, positions, segment_ids in collect_rows(
        training_rows(sequences_df, pad_id=-1, capacity=64)
    ):
        assert len(ids) == 64
        for token, position, segment_id in zip(
            ids, positions, segment_ids, strict=True
        ):
            assert position == (
                len(segments[sequence_id, segment_id]) if segment_id else 0
            )
            (segments[sequence_id, segment_id] if segment_id else padding).append(token)
    expected = sorted(ids for *_, ids in expected_pieces(edge_case_rows(), 64))
    assert sorted(map(tuple, segments.values())) == expected and set(padding) == {-1}
    counts = (
        len(expected),
        sum(map(len, expected)),
        len({sequence_id for sequence_id, _ in segments}),
        len(padding),
    )
    assert build_packing_report(packed_df, capacity=64).first()[:4] == counts


def test_accepts_null_and_full_sequences_and_rejects_oversized(spark):
    sequences_df = spark.createDataFrame(
        [(None, None, None), (1, [7, 8, 9], [(2,), (1,)])], SEQUENCE_SCHEMA
    )
    training_df = training_rows(sequences_df, pad_id=5, capacity=3)
    assert training_df.collect() == [
        (None, [5] * 3, [0] * 3, [0] * 3),
        (1, [7, 8, 9], [0, 1, 0], [1, 1, 2]),
    ]
    assert (
        "Exchange" not in explain_plan(training_df)
        and training_rows(sequences_df.limit(0), pad_id=5).isEmpty()
    )
    with pytest.raises(Exception, match="sequence 1 has more than 2 tokens"):
        training_rows(sequences_df, pad_id=5, capacity=2).collect()


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([], (0, 0, 0, 0, 0)),
        ([6, 6, 6], (3, 18, 3, 12, 3)),
        ([4] * 5, (5, 20, 3, 10, 2)),
    ],
)
def test_report_includes_lower_bound_on_sequence_count(spark, lengths, expected):
    pieces_df = spark.createDataFrame(
        [(1, 0, length) for length in lengths], "doc_id long, piece int, length int"
    )
    assert collect_rows(
        build_packing_report(pack_pieces(pieces_df, capacity=10), capacity=10)
    ) == [expected]
