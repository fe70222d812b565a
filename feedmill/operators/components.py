"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes by a freshly seeded hash, contracts every node into the lowest-ranked of itself and its
neighbours, and relabels the edges. The graph shrinks by a constant factor each time, so the number of iterations is
logarithmic regardless of graph diameter, and each iteration is cheaper than the last.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Nodes that have only self-loops are omitted.
    """
    mappings = []
    while not (edges := _simplify_edges(edges, seed=len(mappings))).isEmpty():
        mappings.append(_compute_contractions(edges, seed=len(mappings)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = materialize(
            _relabel_nodes(mappings.pop(), "component", "node", labels), "components"
        )
    return labels


def _rank(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _simplify_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Drop self-loops and duplicate edges, and compress paths within each batch, preserving connectivity."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    distinct_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    ranked_edges = distinct_edges.select(_rank("a", seed), "a", _rank("b", seed), "b")
    return materialize(
        ranked_edges.mapInArrow(_contract_to_stars, distinct_edges.schema.toNullable()),
        "edges",
    )


def _compute_contractions(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(_rank(end, seed).alias("rank"), col(end).alias("node"))
            for end in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component")),
        "moves",
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, other_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their contraction targets, leaving unmapped nodes unchanged."""
    joined = salted_lookup_join(
        df, mapping.toDF(node_col, "_target"), [node_col], spread_by=other_col
    )
    return joined.withColumn(node_col, coalesce("_target", node_col)).select(
        *df.columns
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the lowest-ranked node reachable in its batch, as a map-side union-find combiner."""
    for batch in batches:
        parents = {}
        for rank_a, a, rank_b, b in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            low_root, high_root = sorted(
                (_find_root(parents, (rank_a, a)), _find_root(parents, (rank_b, b)))
            )
            if low_root != high_root:
                parents[high_root] = low_root
        endpoints = {
            "a": [node for _, node in parents],
            "b": [_find_root(parents, ranked)[1] for ranked in parents],
        }
        yield pa.record_batch(
            {
                name: pa.array(nodes, batch["a"].type)
                for name, nodes in endpoints.items()
            }
        )


def _find_root(parents: dict, node: tuple) -> tuple:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
