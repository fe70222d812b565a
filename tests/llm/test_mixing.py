from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from feedmill.llm import mixing
from feedmill.llm.jobs import mix_to_weights, build_standard_mix
from feedmill.llm.mixing import with_capped_targets, fit_budget, mix_sources
from feedmill.llm.support.ranking import with_sorted_rank
from feedmill.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    explain_plan,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, collect_rows


def expected_targets(sizes):
    """Compute targets by capping one source at a time and redistributing the excess budget."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    budget, targets = 1.5 * sizes.total(), {}
    remaining_weight = sum(weights.values())
    while over_cap := [
        name
        for name in weights
        if budget * weights[name] / remaining_weight > 2 * sizes[name]
    ]:
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        budget -= targets[over_cap[0]]
        remaining_weight -= weights.pop(over_cap[0])
    return targets | {
        name: budget * weight / remaining_weight for name, weight in weights.items()
    }


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@hypothesis_settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 3_000), st.integers(1, 5), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_fit_budget_minimizes_absolute_error(histogram, fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    subset_sums = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        selected @ lengths - budget
    ) == abs(subset_sums - budget).min()


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = np.arange(1, 50_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget)
    assert selected @ lengths == budget and selected / counts == pytest.approx(
        1 / 3, abs=0.001
    )


def test_job_meets_all_source_targets(spark, sample):
    docs = {doc["doc_id"]: doc for doc in sample["documents"]}
    sizes = totals((doc["source"], len(words(doc["text"]))) for doc in docs.values())
    targets = expected_targets(sizes)
    rows = mix_to_weights(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for doc_id, size, source_size, target, sampled_size in rows:
        source = docs[doc_id]["source"]
        assert (size, source_size) == (len(words(docs[doc_id]["text"])), sizes[source])
        assert target == pytest.approx(targets[source]) and sampled_size in (
            0,
            size,
            2 * size,
        )
    assert totals(
        (docs[row.doc_id]["source"], row.taken) for row in rows
    ) == pytest.approx(targets, abs=0.51)


def test_mix_of_edge_case_and_skewed_rows_is_independent_of_query_plan(
    spark, monkeypatch
):
    rows = [
        *edge_case_rows(),
        *[(5, "the same row", "aa", "t")] * 9_000,
        (6, "", "aa", "wordless"),
    ]
    rows += [(i, prose(i, i % 7 * 20), "aa", "u") for i in range(900)]
    docs = with_clashing_columns(documents(spark, rows), "size", "weight")
    mixed = build_standard_mix(docs)
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    columns = ["doc_id", "source", "size", "target", "copies"]
    actual = collect_rows(mixed.select(*columns))
    targets = expected_targets(totals((row[3], len(words(row[1]))) for row in rows))
    assert len(actual) == len(rows) and {
        row[1]: row[3] for row in actual
    } == pytest.approx(targets)
    sampled_sizes = totals(
        (source, size * copies) for _, source, size, _, copies in actual
    )
    assert (
        abs(sampled_sizes["t"] - targets["t"]) <= 2
        and abs(sampled_sizes["u"] - targets["u"]) <= 10.5
    )

    monkeypatch.setattr(mixing, "MAX_BROADCAST_PLAN_ROWS", 0)
    assert_same_rows(
        collect_rows(
            build_standard_mix(documents(spark, rows[::-1], 7)).select(*columns)
        ),
        actual,
    )


def test_seed_breaks_length_ties_and_unweighted_sources_are_excluded(spark):
    docs = documents(spark, [(i, "two words", "aa", "ab"[i % 2]) for i in range(200)])
    weights = spark.createDataFrame([("a", 1.0), ("absent", 9.0)], ["source", "weight"])
    mixes = (
        mix_sources(docs, weights, budget_share=0.25, seed=seed) for seed in (0, 1)
    )
    ids_a, ids_b = (
        {row.doc_id for row in mix.filter("copies > 0").collect()} for mix in mixes
    )
    assert (
        ids_a != ids_b
        and len(ids_a) == len(ids_b) == 50
        and all(doc_id % 2 == 0 for doc_id in ids_a | ids_b)
    )


def test_sources_are_ranked_by_code_point_across_partitions(spark, as_on_a_cluster):
    names = sorted(
        f"{prefix}{i}" for prefix in "aZé\uffee\U0001f600" for i in range(400)
    )
    sources = spark.createDataFrame(
        [(name,) for name in [None, *names[::-1]]], "source string"
    )
    ranked = with_sorted_rank(sources, "rank", asc_nulls_last("source"))
    assert sorted(collect_rows(ranked.select("rank", "source"))) == list(
        enumerate([*names, None])
    )


def test_excess_budget_is_redistributed_without_shuffling_sources(spark):
    sizes = Counter({f"{i:04d}": 10**7 // (i + 1) * (i % 50 > 0) for i in range(1_500)})
    rows = [
        (*source, weight)
        for source, weight in zip(sizes.items(), cycle([5.0, 2.0, 1.0]))
    ]
    sources = materialize(
        spark.createDataFrame(rows, ["source", "source_size", "weight"]), "sources"
    )
    targets = with_capped_targets(sources, 1.5, 2).select("source", "target")
    assert dict(collect_rows(targets)) == pytest.approx(
        expected_targets(sizes)
    ) and "Exchange" not in explain_plan(targets)
    assert (
        with_capped_targets(sources.filter("source < '0005'"), 3, 2)
        .filter("target <> 2 * source_size")
        .isEmpty()
    )


def test_handles_empty_input(spark):
    assert build_standard_mix(documents(spark, [])).isEmpty()
