import math

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.jobs import find_nearest_neighbours
from feedmill.llm.search.hnsw import NO_NODE, Graph
from feedmill.llm.search.neighbours import ALL_CELLS, Index
from tests.llm.corpus import with_clashing_columns
from tests.support.tables import assert_same_rows, collect_rows


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbours(rows, query_ids, k):
    ids, vectors = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id][0]).sum(axis=1)
        nearest = [
            i for i in np.lexsort([ids, -scores])[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(nearest, 1)
        )


def recall(actual, expected):
    actual, expected = (
        {(query_id, vec_id): score for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_job_matches_brute_force(spark, sample):
    rows = [(row["vec_id"], row["embedding"]) for row in sample["embeddings"]]
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    assert_same_rows(
        collect_rows(find_nearest_neighbours(spark, sample.folder)), expected
    )


@pytest.mark.parametrize("spread", [100, 0.01])
def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=9_000)] + rng.normal(
        0, spread, (9_000, 24)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = Index.build(table(spark, rows), shard_rows=3_500)
    actual = collect_rows(
        index.search(table(spark, rows[::20]), 5, beam=48, queries_per_block=200)
    )
    assert (
        index.table.count() >= 3
        and recall(actual, brute_force_neighbours(rows, range(0, 9_000, 20), 5)) > 0.95
    )
    assert [row[2] for row in sorted(actual)[:5]] == [3, 6, 9, 12, 15]


def test_recall_inside_and_outside_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8_000, 64))
    vectors[::3] = vectors[0] + rng.normal(0, 1e-4, vectors[::3].shape)
    rows = list(enumerate(vectors.tolist()))
    actual = collect_rows(
        Index.build(table(spark, rows)).search(table(spark, rows[::50]), 5)
    )
    for query_ids in (range(0, 8_000, 150), range(50, 8_000, 150)):
        assert recall(actual, brute_force_neighbours(rows, query_ids, 5)) > 0.95


def test_beam_width_increases_for_high_dimensional_vectors(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(5_000, 384)).tolist()))
    index = Index.build(table(spark, rows), degree=8, beam=32)
    actual = collect_rows(index.search(table(spark, rows[::50]), 5))
    assert index.table.select("beam").first().beam > 256
    assert recall(actual, brute_force_neighbours(rows, range(0, 5_000, 50), 5)) > 0.95


def test_shards_probed_per_query_stay_bounded_as_clustered_data_grows(spark, tmp_path):
    rng = np.random.default_rng(4)
    for count in (2_000, 16_000):
        vectors = rng.normal(size=(count // 50, 32))[
            np.arange(count) // 50
        ] + rng.normal(0, 0.1, (count, 32))
        rows = list(enumerate(vectors.tolist()))
        path = str(tmp_path / f"[{count}]")
        Index.build(table(spark, rows), path, shard_rows=400)
        index, queries = Index.load(spark, path), table(spark, rows[::50])
        sizes = [size for (size,) in collect_rows(index.table.selectExpr("size(ids)"))]
        assert (
            sum(sizes) == count
            and max(sizes) <= 400
            and index.visits(queries).count() <= 2 * queries.count()
        )
        assert (
            recall(
                collect_rows(index.search(queries, 5)),
                brute_force_neighbours(rows, range(0, count, 50), 5),
            )
            > 0.95
        )
    assert index.visits(queries, ALL_CELLS).count() == len(sizes) * queries.count()


def test_collinear_vectors_are_split_into_bounded_shards(spark):
    index = Index.build(
        table(spark, [(i, [i, 0.0]) for i in range(1, 301)]), shard_rows=50
    )
    assert index.table.count() == 6
    assert sorted(collect_rows(index.search(table(spark, [(1, [1.0, 0.0])]), 2))) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
    ]


def test_hnsw_layer_structure_and_serialization_round_trip():
    vectors = np.random.default_rng(1).normal(size=(700, 8)).astype(np.float32)
    graph = Graph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 16),
        (87, 8),
        (10, 8),
        (1, 8),
    ]
    for layer, restored in zip(
        graph.layers, Graph.from_flat(graph.vectors, *graph.flat()).layers, strict=True
    ):
        adjacency = [
            [neighbour for neighbour in row if neighbour != NO_NODE]
            for row in layer.tolist()
        ]
        assert np.array_equal(layer, restored) and layer.max() < len(layer)
        assert all(
            len({node, *neighbours}) == len(neighbours) + 1
            for node, neighbours in enumerate(adjacency)
        )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [2.0, 2.0]), (4, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
        (5, [0.0, 1e300]),
    ]
    vectors = with_clashing_columns(table(spark, rows), "shard", "rank")
    expected = brute_force_neighbours([*valid_rows, (5, [0.0, 1.0])], range(1, 6), 9)
    assert_same_rows(collect_rows(Index.build(vectors).search(vectors, 9)), expected)


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert (
        Index.build(empty_df).search(single_row_df, 5).isEmpty()
        and Index.build(single_row_df).search(empty_df, 5).isEmpty()
    )
