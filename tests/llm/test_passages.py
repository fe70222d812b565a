import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from feedmill.llm.dedup.passages import find_repeated_passages, remove_repeated_passages
from feedmill.llm.jobs import find_shared_passages, read_documents
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, collect_rows


def expected_rows(docs, ngram_size):
    """Yield the spans shared between documents, found by indexing every word n-gram of every document."""
    rows = collect_rows(
        docs.select("doc_id", "text", xxhash64(coalesce("text", lit(""))))
    )
    words_by_doc = {
        (doc_id is None, doc_id or 0, text_hash): words(text)
        for doc_id, text, text_hash in rows
    }
    ngrams_by_doc = {
        key: [
            hash(tuple(doc_words[i : i + ngram_size]))
            for i in range(len(doc_words) - ngram_size + 1)
        ]
        for key, doc_words in words_by_doc.items()
    }
    docs_by_ngram = defaultdict(set)
    for key, ngrams in ngrams_by_doc.items():
        for ngram in ngrams:
            docs_by_ngram[ngram].add(key)
    for key, ngrams in ngrams_by_doc.items():
        spans = {False: [], True: []}
        for i, ngram in enumerate(ngrams):
            if len(docs_by_ngram[ngram]) > 1:
                target_spans = spans[key != min(docs_by_ngram[ngram])]
                start = (
                    target_spans.pop()[0]
                    if target_spans and target_spans[-1][1] >= i
                    else i
                )
                target_spans.append((start, i + ngram_size))
        yield from (
            (None if key[0] else key[1], *span, is_copy)
            for is_copy in spans
            for span in spans[is_copy]
        )


def test_job_matches_brute_force_ngram_lookup(spark, sample):
    expected = expected_rows(read_documents(spark, sample.folder), 50)
    assert_same_rows(collect_rows(find_shared_passages(spark, sample.folder)), expected)


@pytest.mark.parametrize(
    ("min_words", "suffixes_per_piece"), [(12, 1_000), (12, 3), (1, 50)]
)
def test_overlapping_repeats_are_exact_regardless_of_anchor_splitting(
    spark, settings, min_words, suffixes_per_piece
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += ["la " * 200, "la " * 30]
    texts += [
        f"{prose(i, i)} {prose('hot', 20)}\n{prose(-i - 0.5, 5)}" for i in range(80)
    ]
    docs = documents(
        spark,
        [
            *enumerate(texts),
            *edge_case_rows(),
            (905, prose("unnamed", 30)),
            (1, prose("long", 50_000)),
        ],
    )
    actual_df = find_repeated_passages(
        with_clashing_columns(docs, "id"), min_words, suffixes_per_piece
    )
    assert_same_rows(collect_rows(actual_df), expected_rows(docs, min_words))


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = prose("passage", 50, "aéb\U0001f600")
    too_short = prose("short", 49)
    double_spaced = passage.replace(" ", "  ")
    rows = [
        (1, f"first {passage} {too_short}"),
        (2, f" «\t{double_spaced}\n» {too_short} ."),
        (3, passage),
    ]
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows()), "spans")
    cleaned_df = remove_repeated_passages(docs)
    expected = [
        rows[0],
        (2, f" «\t» {too_short} ."),
        (3, ""),
        *(row[:2] for row in edge_case_rows()),
    ]
    assert cleaned_df.columns == docs.columns
    assert_same_rows(collect_rows(cleaned_df.select("doc_id", "text")), expected)


def test_handles_empty_input_and_documents_below_min_words(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert find_repeated_passages(
        documents(spark, [(1, None), (2, "few words"), (3, "few words")])
    ).isEmpty()
