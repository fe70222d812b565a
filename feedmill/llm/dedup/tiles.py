"""Compute exact pairwise similarity within groups, using bounded-size tiles that each emit only a spanning forest.

Each member row has a ``group``, a ``node``, a ``component``, ``n_shingles`` and a ``features`` array of length
``size``. A feature is a single shingle, or represents several if the member has ``tails``, the suffix sums of the
shingle counts per feature. All members of a group share ``matched`` additional shingles. A pair can be similar only if
``leads`` is true for at least one of its members.

Pairs within a group's largest component need no comparison, and neither do pairs of non-leading members. The larger of
these two sets is the group's major side. Only the blocks of the minor side are compared with all other blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.dedup.stars import find_local_components
from feedmill.llm.support.arrays import (
    flatten_values,
    positions_in_runs,
    run_indices,
    run_offsets,
)
from feedmill.llm.support.words import mix64

# Approximate number of features per block, and the fixed overhead added per member. A tile is a pair of blocks.
BLOCK_SHINGLES = 1 << 19
_MEMBER_SHINGLES = 256
# Shuffling a member to a task costs about as much as comparing it against members with this total load.
_SENDING_LOAD = 100 * _MEMBER_SHINGLES
_MATRIX_CELLS = 1 << 21


def is_oversized_group() -> Column:
    """Return whether a group's ``layout`` would replicate every member, by a factor that grows with the group's size."""
    return col("layout.minor_blocks") > 1


@dataclass(frozen=True)
class Tiling:
    """Tiled comparison, configured by the minimum similarity (in percent) for an edge and the target load per block."""

    min_percent: int
    block_shingles: int

    def layouts(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the tile ``layout`` and estimated ``cost`` of each group that still has pairs to compare."""
        load = col("size") + _MEMBER_SHINGLES
        components = members.groupBy(*extra_keys, "group", "component").agg(
            F.sum(load).alias("load"),
            F.sum(when(col("leads"), 0).otherwise(load)).alias("following"),
        )
        major_load = greatest(F.max("load"), F.sum("following"))
        minor_load = F.sum("load") - major_load
        layout = struct(
            when(F.max("load") == major_load, max_by("component", "load")).alias(
                "largest"
            ),
            ceil(minor_load / self.block_shingles).alias("minor_blocks"),
            floor(major_load / self.block_shingles).alias("major_blocks"),
        )
        cost = F.sum("load").cast("double") * (minor_load + _SENDING_LOAD)
        groups = components.groupBy(*extra_keys, "group").agg(
            layout.alias("layout"), cost.alias("cost")
        )
        return groups.filter(col("layout.minor_blocks") > 0)

    def tiled(self, members_with_layout: DataFrame) -> DataFrame:
        """Replicate each member to every tile ``(low, high)`` of its block. Major-side blocks are numbered last."""
        minor_blocks = col("layout.minor_blocks")
        major_blocks = col("layout.major_blocks")
        # A major side smaller than one block is distributed across the minor blocks.
        is_major = coalesce(
            col("component") == col("layout.largest"), ~col("leads")
        ) & (major_blocks > 0)
        node_hash = xxhash64("node")
        block = when(is_major, minor_blocks + pmod(node_hash, major_blocks)).otherwise(
            pmod(node_hash, minor_blocks)
        )
        partners = sequence(
            lit(0),
            when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1,
        )
        paired = members_with_layout.select(
            "*", block.alias("block"), explode(partners).alias("partner")
        )
        low = least("block", "partner").alias("low")
        high = greatest("block", "partner").alias("high")
        return paired.select(
            "group",
            low,
            high,
            "component",
            "n_shingles",
            "matched",
            "features",
            "tails",
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return ``(node, centre)`` edges that connect the components of all similar members within each tile."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            features, offsets = flatten_values(tile["features"].combine_chunks())
            tails = flatten_values(tile["tails"].combine_chunks())[0]
            # Every member's tails array ends in 0.
            weights = (
                np.maximum(-np.diff(tails, append=0), 0)
                if len(tails)
                else np.ones(len(features))
            )
            sizes = tile["n_shingles"].to_numpy()
            components = tile["component"].to_numpy()
            edges = []
            for start, intersections in compute_intersection_sizes(
                features, weights, offsets
            ):
                intersections += tile["matched"][0].as_py()
                size_sums = (
                    sizes[start : start + len(intersections), None] + sizes[start:]
                )
                rows, cols = np.nonzero(
                    (100 + self.min_percent) * intersections
                    >= self.min_percent * size_sums
                )
                edges.append(
                    find_local_components(
                        components[start + rows], components[start + cols]
                    )
                )
            return pa.table(
                list(find_local_components(*np.hstack(edges))), ["node", "centre"]
            )

        return tiles.groupBy("group", "low", "high").applyInArrow(
            compare_tile, "node bigint, centre bigint"
        )


def compute_intersection_sizes(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """Compute the weighted intersection size of each pair of distinct sets by multiplying incidence matrices.

    Yields ``(start, matrix)`` chunks. The rows cover a batch of sets beginning at index ``start``, and the columns
    cover all sets from ``start`` onwards.
    """
    num_sets = len(offsets) - 1
    order = features.argsort()
    set_ids = run_indices(np.diff(offsets))[order]
    runs = run_offsets(features[order])
    repeated = np.flatnonzero(np.diff(runs) > 1)
    # Merge features that occur in exactly the same sets, such as those of a shared passage, into one column.
    fingerprints = np.add.reduceat(
        mix64(set_ids.astype(np.uint64) + np.uint64(1)), runs[:-1]
    )[repeated]
    _, first_indices, inverse = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    column_weights = np.bincount(inverse, weights[order[runs[repeated]]])
    lengths = np.diff(runs)[repeated[first_indices]]
    columns = run_indices(lengths)
    rows = set_ids[runs[repeated[first_indices]][columns] + positions_in_runs(lengths)]

    step = max(_MATRIX_CELLS // num_sets, 1)
    for top in range(0, num_sets, step):
        intersections = np.zeros((min(step, num_sets - top), num_sets - top))
        for left in range(0, len(lengths), step):
            chunk = slice(*np.searchsorted(columns, [left, left + step]))
            incidence = np.zeros((num_sets, min(step, len(lengths) - left)))
            incidence[rows[chunk], columns[chunk] - left] = 1
            intersections += (
                incidence[top : top + step]
                * column_weights[left : left + step]
                @ incidence[top:].T
            )
        yield top, intersections
