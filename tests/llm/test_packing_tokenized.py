import re

from feedmill.llm.packing.sequences import assemble_sequences, pack_pieces
from feedmill.llm.packing.tokenized import split_token_ids
from tests.llm.corpus import explain_plan, with_clashing_columns
from tests.support.tables import assert_same_rows, collect_rows

CAPACITY = 8
ROWS = [
    *(
        (length, list(range(length)))
        for length in (0, 1, 6, 7, 8, 9, 15, 16, 17, 50_001)
    ),
    *[(None, [4, 5]), (-1, None), (-2, [None, 3]), (-3, [7] * 9), (-3, [7] * 9)],
]


def make_tokenized_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), "piece"
    )


def reference_chunks_from_end(rows, suffix):
    for doc_id, raw_ids in rows:
        ids = [token for token in raw_ids or [] if token is not None] + suffix
        pieces = []
        while ids:
            pieces.append((max(len(ids) - CAPACITY, 0), ids[-CAPACITY:]))
            del ids[-CAPACITY:]
        for piece_index, (start, piece) in enumerate(reversed(pieces)):
            yield doc_id, piece_index, start, len(piece), tuple(piece)


def test_split_matches_reference_with_and_without_end_id(spark):
    for end_id, suffix in ((0, [0]), (None, [])):
        pieces_df = split_token_ids(make_tokenized_df(spark, ROWS), end_id, CAPACITY)
        assert_same_rows(
            [(*row[:4], tuple(row[4])) for row in pieces_df.collect()],
            list(reference_chunks_from_end(ROWS, suffix)),
        )
        assert not re.search("Exchange|EvalPython|Arrow", explain_plan(pieces_df))


def test_packing_preserves_all_tokens_and_empty_input_yields_no_pieces(spark):
    rows = [row for row in ROWS if len(row[1] or []) < 100]
    sequences_df = assemble_sequences(
        pack_pieces(
            split_token_ids(make_tokenized_df(spark, rows), 0, CAPACITY), CAPACITY
        )
    )
    packed = [ids for (ids,) in collect_rows(sequences_df.select("token_ids"))]
    assert max(map(len, packed)) == CAPACITY
    expected = [
        token for *_, piece in reference_chunks_from_end(rows, [0]) for token in piece
    ]
    assert sorted(token for ids in packed for token in ids) == sorted(expected)
    assert split_token_ids(make_tokenized_df(spark, []), 0).isEmpty()
