import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from feedmill.llm.dedup import prefixes, tiles
from feedmill.llm.dedup.minhash import CirculantMinHash, build_shingle_sets
from feedmill.llm.dedup.near import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from feedmill.llm.dedup.stars import find_connected_components
from feedmill.llm.jobs import find_near_duplicates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.plain import connected_groups
from tests.support.tables import assert_same_rows, collect_rows


def shingles(text, width):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def expected_rows(rows, width):
    """Yield the expected output using brute-force pairwise Jaccard similarity with a 0.8 threshold."""
    sets = [shingles(text, width) for _, text, *_ in rows]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    groups = connected_groups(
        (a, b)
        for a, b, overlap in pairs
        if overlap and 9 * overlap >= 4 * (len(sets[a]) + len(sets[b]))
    )
    for i, (doc_id, *_) in enumerate(rows):
        component_id = min(
            {rows[member][0] for member in groups.get(i, [i])} - {None}, default=None
        )
        yield doc_id, len(sets[i]), component_id, doc_id == component_id


def apply_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(3)}"
    return " ".join(tokens)


def near_duplicate_edge_cases():
    """Build a large near-threshold cluster, a chain, shared boilerplate, and pairs at and just below 80% similarity."""
    texts = [apply_edits(prose("group", 100), 1 + i % 4, i) for i in range(250)]
    chain = prose("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{prose('boilerplate', 60)} {prose(i, 2 + i % 25)}" for i in range(150)]
    texts += [
        prose("tie", 54),
        prose("tie", 44),
        prose("below", 54),
        prose("below", 43),
        "Two Words",
        "two\twords",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (905, apply_edits(prose("long", 60_000), 500, 0)),
        (906, prose("unnamed", 69)),
    ]


def test_job_matches_brute_force(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample["documents"]]
    assert_same_rows(
        collect_rows(find_near_duplicates(spark, sample.folder)), expected_rows(rows, 4)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_match_brute_force_with_small_tiles(spark):
    docs = with_clashing_columns(documents(spark, near_duplicate_edge_cases()), "kept")
    actual = mark_near_duplicates(docs, SimilarityConfig(block_shingles=20_000))
    assert_same_rows(
        collect_rows(actual), expected_rows(near_duplicate_edge_cases(), 5)
    )


def test_keeps_exactly_one_row_per_component(spark):
    docs = with_clashing_columns(documents(spark, near_duplicate_edge_cases()), "stays")
    deduped = drop_near_duplicates(docs)
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept in expected_rows(near_duplicate_edge_cases(), 5)
        if is_kept
    ]
    expected.remove((900,))
    assert deduped.columns == docs.columns
    assert_same_rows(collect_rows(deduped.select("doc_id")), expected)


@pytest.fixture
def tile_loads(monkeypatch):
    """Record the total number of features passed to each ``Tiling.links`` call."""
    original_links = tiles.Tiling.links
    feature_counts = []

    def spy_links(tiling, df):
        feature_counts.append(df.agg(F.sum(size("features"))).first()[0] or 0)
        return original_links(tiling, df)

    monkeypatch.setattr(tiles.Tiling, "links", spy_links)
    return feature_counts


def template_pages(values, words_between):
    """Return one templated page per row of field values, as (doc_id, text) tuples."""
    parts = [prose(field, words_between) for field in range(values.shape[1] + 1)]
    pages = (
        " ".join(
            f"{part} f{field}v{row[field]}" for field, part in enumerate(parts[:-1])
        )
        for row in values
    )
    return [(doc_id, f"{page} {parts[-1]}") for doc_id, page in enumerate(pages)]


def test_documents_sharing_only_boilerplate_are_pruned_before_tiling(spark, tile_loads):
    docs = documents(
        spark, [(i, f"{prose('boilerplate', 80)} {prose(i, 12)}") for i in range(3_000)]
    )
    assert mark_near_duplicates(docs).filter(
        "kept"
    ).count() == 3_000 and tile_loads == [0]


def test_templated_pages_scale_linearly_without_missing_matches(spark, tile_loads):
    for count in (4_000, 16_000):
        values = np.random.default_rng(0).integers(50, size=(count, 12), dtype=np.uint8)
        actual = mark_near_duplicates(
            documents(spark, template_pages(values, 22), 8),
            SimilarityConfig(shingle_words=4),
        )
        # Each field affects four of the 295 shingles, so pages are near-duplicates if at least four fields match.
        matches = (
            (i, *np.flatnonzero((values == row).sum(axis=1) >= 4).tolist())
            for i, row in enumerate(values)
        )
        groups = {
            id(group): group for group in connected_groups(matches).values()
        }.values()
        expected = {
            doc_id: component_id
            for group in groups
            for component_id in [min(group)]
            for doc_id in group
        }
        assert dict(collect_rows(actual.select("doc_id", "component_id"))) == expected
    assert tile_loads[1] < 5 * tile_loads[0] and tile_loads[1] < 16_000 * 295


def test_recursively_split_groups_match_brute_force(spark, monkeypatch):
    original_parts, calls = prefixes._parts, []
    monkeypatch.setattr(
        prefixes, "_parts", lambda *args: calls.append(None) or original_parts(*args)
    )
    monkeypatch.setattr(tiles, "_SENDING_LOAD", 0)
    pages = template_pages(np.random.default_rng(1).integers(14, size=(1_200, 4)), 9)
    rows = [(doc_id, " ".join(text.split()[doc_id % 3 :])) for doc_id, text in pages]
    actual = mark_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4, block_shingles=800)
    )
    assert_same_rows(collect_rows(actual), expected_rows(rows, 4))
    assert len(calls) > 2 and 0 < actual.filter("NOT kept").count() < 1_000


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_signatures_match_circulant_definition_and_estimate_jaccard():
    common = prose(0, 30_000)
    hashes, offsets = build_shingle_sets(
        pa.array(
            [f"{common} {prose(1, 10_000)}", "one", f"{common} {prose(2, 10_000)}"]
        ),
        5,
    )
    minhash = CirculantMinHash(bands=100, rows=5, seed=3)
    signatures = minhash.signatures(hashes, offsets)
    for column, members in enumerate(
        np.split(minhash.scatter(hashes.astype(np.uint32)), offsets[1:-1])
    ):
        assert signatures[:, column].tolist() == [
            minhash.circulant(members - np.uint32(k)).min() for k in range(500)
        ]
    assert np.mean(signatures[:, 0] == signatures[:, 2]) == pytest.approx(0.6, abs=0.07)
    assert (
        len(np.unique(minhash.circulant(np.arange(1 << 20, dtype=np.uint32))))
        == 1 << 20
    )


def test_finds_connected_components_across_blocks(spark):
    path = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((node, 999) for node in range(200, 260)),
        (7_000, 7_001),
        (5, 5),
    ]
    components = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").orderBy(F.hash("a")),
        links_per_block=50,
    )
    members = defaultdict(set)
    for node, root in collect_rows(components):
        members[root] |= {node, root}
    assert members == {min(group): group for group in connected_groups(edges).values()}
