from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.llm.test_near_dedup import expected_rows
from tests.support.tables import collect_rows


def run_pipeline_stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        yield (docs := spark.read.parquet(str(folder / name)))


def test_each_stage_produces_expected_rows_for_edge_cases(spark, tmp_path):
    clean_rows = [(i, prose(i, 100), "aa", f"s{i % 3}") for i in range(60)]
    injected_rows = [
        (70, "1 2 3", "aa", "s1"),
        (71, clean_rows[0][1].replace(" ", "\n")),
        (72, f"{clean_rows[1][1]} more", "aa"),
    ]
    injected_rows += [
        (73, prose(73, 80, "αβγδεζηθικλμ")),
        (74, prose(74, 80, "bcdfghjklmnpqrstvwxz")),
    ]
    injected_rows += [
        (i, prose(i, 100, "lmnopqrstu"), "bb", "s0") for i in range(80, 100)
    ]
    docs = documents(spark, [*clean_rows, *injected_rows, *edge_case_rows()])
    docs = with_clashing_columns(docs, "score", "size", "copies", "decoded")
    filtered_df, deduped_df, near_deduped_df, mixed_df, tokenized_df = (
        run_pipeline_stages(spark, docs, tmp_path)
    )

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))

    assert all(
        df.dtypes == docs.dtypes
        for df in (filtered_df, deduped_df, near_deduped_df, mixed_df)
    )
    assert count_ids(docs) - count_ids(filtered_df) == Counter(
        [70, 73, 74, None, -(2**63), 2**63 - 1, 901, 902]
    )
    assert count_ids(filtered_df) - count_ids(deduped_df) == Counter([71, 900])
    assert count_ids(deduped_df) - count_ids(near_deduped_df) == Counter([72])
    assert (
        count_ids(mixed_df).keys() <= count_ids(near_deduped_df).keys()
        and max(count_ids(mixed_df.filter("doc_id < 60")).values()) == 2
    )
    assert count_ids(
        tokenized_df.filter("round_trip AND n_tokens > 0 AND decoded = 'decoded'")
    ) == count_ids(mixed_df)


def test_tokenize_overwrites_only_its_output_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a b")]), "decoded", "token_ids", "n_tokens", "round_trip"
    )
    expected = docs.drop("text").first().asDict() | {
        "token_ids": [64, 275],
        "n_tokens": 2,
        "round_trip": True,
    }
    assert corpus_pipeline.tokenize(spark, docs, "").first().asDict() == expected


def test_rejects_unlabeled_corpus_unless_it_has_no_letters(spark):
    with pytest.raises(ValueError, match="label some"):
        corpus_pipeline.keep_known_languages(
            spark, documents(spark, [(1, "words"), (2, "3", "aa")]), ""
        )
    assert corpus_pipeline.keep_known_languages(
        spark, documents(spark, [(1, None), (2, "3")]), ""
    ).isEmpty()


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(spark, documents(spark, []), tmp_path)
    )


def test_run_returns_tokenized_mix_without_near_duplicates(spark, sample, ranks):
    texts = {doc["doc_id"]: doc["text"] for doc in sample["documents"]}
    rows = collect_rows(
        corpus_pipeline.run(spark, sample.folder).select("doc_id", "token_ids")
    )
    encoding = build_tiktoken_encoding(ranks)
    assert all(ids == encoding.encode_ordinary(texts[doc_id]) for doc_id, ids in rows)
    assert all(
        is_kept
        for *_, is_kept in expected_rows(
            [(doc_id, texts[doc_id]) for doc_id in dict(rows)], 5
        )
    )
    deduped_word_count = sum(
        len(words(texts[doc_id]))
        for doc_id, *_, is_kept in expected_rows(list(texts.items()), 5)
        if is_kept
    )
    assert sum(len(words(texts[doc_id])) for doc_id, _ in rows) == pytest.approx(
        1.5 * deduped_word_count, rel=0.01
    )
