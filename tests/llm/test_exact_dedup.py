import hashlib
import re
from collections import defaultdict
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql.functions import col, explode

from feedmill.llm.__main__ import main
from feedmill.llm.dedup.exact import drop_exact_duplicates, mark_exact_duplicates
from feedmill.llm.jobs import read_documents
from feedmill.llm.support.bloom import MAX_WORDS, BloomFilter
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    explain_plan,
    prose,
    capture_plans,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, collect_rows

ROWS = [
    *edge_case_rows(),
    *((i, prose(i, 3)) for i in range(200)),
    *((i, "a hot text") for i in range(200, 300)),
    *[
        (301, "ab"),
        (303, "a \n b"),
        (302, "a\t\tb\r"),
        (None, "a b  "),
        (304, "a\xa0b"),
        (305, "AB"),
    ],
]


def expected_rows(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(
            (files("feedmill.llm.dedup") / "exact_duplicates.sql").read_text()
        ).fetchall()


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    for key, members in groups.items():
        doc_ids, digest = [doc_id for *_, doc_id in sorted(members)], hashlib.sha256(
            key.encode()
        ).hexdigest()
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        )


def test_duplicate_groups_match_reference(spark, sample):
    rows = [
        *ROWS,
        *((doc["doc_id"] + 1_000, doc["text"]) for doc in sample["documents"]),
    ]
    assert_same_rows(
        collect_rows(mark_exact_duplicates(documents(spark, rows))),
        reference_dedup(rows),
    )


def test_cli_job_matches_reference_sql(spark, sample, tmp_path):
    main(["find_exact_duplicates", sample.folder, str(tmp_path / "out")])
    actual = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(actual), expected_rows(read_documents(spark, sample.folder))
    )


@pytest.mark.parametrize("max_filter_words", [1, 7, MAX_WORDS])
def test_edge_cases_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_filter_words
):
    docs = with_clashing_columns(documents(spark, ROWS), "preference", "kept")
    plans = capture_plans(monkeypatch, docs)
    expected = expected_rows(docs)
    marked = mark_exact_duplicates(docs, max_filter_words)
    deduped = drop_exact_duplicates(docs, max_filter_words)
    assert_same_rows(collect_rows(marked), expected)
    assert deduped.columns == docs.columns and set(collect_rows(deduped)) <= set(
        collect_rows(docs)
    )
    assert_same_rows(
        collect_rows(deduped.select("doc_id")), [row[:1] for row in expected if row[3]]
    )
    assert not re.search(
        "Python|InArrow|Pandas",
        "".join([*plans, explain_plan(marked), explain_plan(deduped)]),
    )


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    keys = spark.range(51_000).select((col("id") % 50_000).alias("key"))
    bloom_filter = BloomFilter.of_repeated_keys(keys, col("key"))
    candidates = bloom_filter.perhaps(keys, col("key"))
    assert (
        candidates.where("key < 1000").count() == 2_000 and candidates.count() < 2_500
    )
    unique_keys = bloom_filter.surely_not(keys, col("key"))
    assert (
        unique_keys.count() + candidates.count() == 51_000
        and "Exchange hash" not in explain_plan(unique_keys)
    )
    assert (
        BloomFilter.of_keys(keys, col("key"), max_words=96)
        .pages.select(explode("words"))
        .count()
        == 96
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
