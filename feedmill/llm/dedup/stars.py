"""Compute the connected components of the document graph as star graphs, each centred on its smallest node.

Each task contracts bounded blocks of edges in memory. Components that span blocks are merged by hooking each node to
its smallest neighbour and then pointer jumping, until every node points directly to a centre. Duplicate clusters have
a small diameter, so this converges in a few iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from feedmill.llm.support.arrays import batch_by_size
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize, materialize_with_metrics

LINKS_PER_BLOCK = 1 << 20


def find_connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return one ``(node, centre)`` row per non-centre node, given edges as two columns of 64-bit node ids."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batch_by_size(batches, len, links_per_block):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            )
            yield pa.record_batch(
                list(find_local_components(*endpoints)), ["node", "centre"]
            )

    while True:
        edges, metrics = materialize_with_metrics(edges, "links", links=count("*"))
        num_blocks = metrics["links"] // links_per_block + 1
        stars = materialize(
            edges.coalesce(num_blocks).mapInArrow(
                contract_partition, "node bigint, centre bigint"
            ),
            "stars",
        )
        if num_blocks == 1 or _are_disjoint(stars):
            return stars
        edges = _hook_stars(stars)


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the non-centre nodes and their centres."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    leaves = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[leaves], nodes[parents[leaves]]


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no node is a leaf of two stars, or a leaf of one and the centre of another."""
    roles = stars.select(posexplode(array("centre", "node")).alias("is_point", "node"))
    membership_counts = roles.groupBy("node").agg(
        (F.sum("is_point") + 1 - F.min("is_point")).alias("places")
    )
    return membership_counts.filter(col("places") > 1).count() == 0


def _hook_stars(stars: DataFrame) -> DataFrame:
    """Link each node and all its centres to its grandparent, where a node's parent is its smallest centre.

    The returned edges have the same connected components as the input.
    """
    parents = materialize(
        stars.groupBy("node").agg(F.min("centre").alias("best")), "best"
    )
    grandparents = salted_lookup_join(
        parents, parents.toDF("best", "beyond"), ["best"], spread_by="node"
    )
    targets = grandparents.select("node", coalesce("beyond", "best").alias("target"))
    joined = salted_lookup_join(
        stars, targets, ["node"], spread_by="centre", how="inner"
    )
    return joined.select(
        explode(array("node", "centre")).alias("node"), "target"
    ).distinct()
