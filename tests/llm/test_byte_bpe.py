import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from feedmill.llm.jobs import encode_and_decode, tokenizer_path
from feedmill.llm.tokens.byte_bpe import decode, encode, read_ranks
from feedmill.llm.tokens.fragments import SPLIT_PATTERN, encode_by_fragment
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    explain_plan,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *"   \n\n\t\r'.,-_0189aAestlé漢\xa0\u0085\u3000\x1c\0\u0301²\U0001f600",
    "'ll",
    "the",
    "=====",
    "aaaaa",
]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def edge_case_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3_000)
    ]


def test_encode_and_decode_job_matches_tiktoken(spark, sample, ranks):
    def compute_fingerprint(text):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encoding = build_tiktoken_encoding(ranks)
    expected = [
        (doc["doc_id"], *compute_fingerprint(doc["text"]))
        for doc in sample["documents"]
    ]
    assert_same_rows(collect_rows(encode_and_decode(spark, sample.folder)), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(tokenizer_path(name))
    vocab_tokens = [token.decode(errors="ignore") for token in ranks]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*edge_case_texts(), "\n".join(vocab_tokens), "".join(vocab_tokens)]
        ),
    ]
    docs = with_clashing_columns(documents(spark, rows), "token_ids")
    decoded = decode(encode(docs, ranks), ranks)
    assert (
        decoded.columns == [*docs.columns, "decoded"]
        and explain_plan(decoded).count("encode_texts") == 1
    )
    encoding = build_tiktoken_encoding(ranks)
    actual = collect_rows(decoded.select("text", "token_ids", "decoded"))
    assert len(actual) == len(rows)
    for text, ids, decoded_bytes in actual:
        assert (ids, decoded_bytes.decode()) == (
            encoding.encode_ordinary(text or ""),
            text or "",
        )


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.integers(1, 200),
    st.integers(0, 200),
)
def test_fragment_boundaries_align_with_regex_matches_for_any_cache_size(
    texts, block_bytes, cache_bytes
):
    def get_match_lengths(strings):
        return [
            [len(match) for match in regex.findall(SPLIT_PATTERN, text)]
            for text in strings
        ]

    def encode_distinct(fragments):
        return pa.array(get_match_lengths(fragments.to_pylist()), pa.list_(pa.int32()))

    encoded = encode_by_fragment(
        (pa.array([text]) for text in texts), encode_distinct, block_bytes, cache_bytes
    )
    assert [ids for batch in encoded for ids in batch.to_pylist()] == get_match_lengths(
        texts
    )


def test_handles_unknown_token_ids_and_empty_input(spark, ranks):
    token_ids_df = spark.createDataFrame(
        [([ranks[b"a"], None, -1, 10**6],), (None,)], "token_ids array<int>"
    )
    assert collect_rows(decode(token_ids_df, ranks).select("decoded")) == [
        ("a���".encode(),),
        (b"",),
    ]
    assert decode(encode(documents(spark, []), ranks), ranks).isEmpty()
