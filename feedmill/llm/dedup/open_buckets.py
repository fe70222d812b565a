"""Resolve open MinHash buckets: those whose members still span multiple components after the pivot comparison.

Buckets are never capped or exploded into pairs. Overlapping buckets, such as those from different bands, are merged
into one group with deduplicated members, and each group is compared in tiles of bounded size. A group too large to
compare that way in linear time, such as pages sharing a template, is first partitioned by :mod:`.prefixes`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
)

from feedmill.llm.dedup.prefixes import partition_by_prefix
from feedmill.llm.dedup.stars import find_connected_components
from feedmill.llm.dedup.tiles import Tiling, is_oversized_group
from feedmill.llm.support.bloom import bloom_prefilter
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize, materialize_with_metrics


def find_remaining_links(
    members: DataFrame, shingle_sets: DataFrame, tiling: Tiling
) -> DataFrame | None:
    """Return ``(node, centre)`` links between the components of similar bucket members, or None if no bucket is open.

    ``members`` has ``bucket``, ``node``, ``n_shingles`` and ``component``; ``shingle_sets`` has each node's
    ``shingles``.
    """
    members = materialize(members, "members")
    is_open = (F.min("component") < F.max("component")).alias("open")
    open_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.min("node").alias("first"), is_open)
        .filter("open"),
        "open",
    )
    unresolved = salted_lookup_join(
        members, open_buckets, ["bucket"], spread_by="node", how="inner"
    )
    unresolved = unresolved.groupBy("node", "n_shingles", "component").agg(
        collect_set("first").alias("firsts")
    )
    unresolved, metrics = materialize_with_metrics(
        unresolved, "undecided", nodes=count("*")
    )
    if not metrics["nodes"]:
        return None

    group_members = unresolved.join(
        find_connected_components(unresolved.select("node", explode("firsts"))),
        "node",
        "left",
    )
    group_columns = {
        "group": coalesce("centre", "node"),
        "size": col("n_shingles"),
        "leads": lit(True),
    }
    group_members = materialize(
        group_members.withColumns(group_columns).drop("firsts", "centre"), "families"
    )
    with_layouts = salted_lookup_join(
        group_members,
        tiling.layouts(group_members),
        ["group"],
        spread_by="node",
        how="inner",
    )
    with_features = with_layouts.join(
        bloom_prefilter(shingle_sets, group_members, "node").toDF("node", "features"),
        "node",
    )
    with_features, metrics = materialize_with_metrics(
        with_features, "family-sets", crowded=count_if(is_oversized_group())
    )

    unweighted_columns = {"matched": lit(0), "tails": lit(None).cast("array<bigint>")}
    groups = [
        with_features.filter(~is_oversized_group()).withColumns(unweighted_columns)
    ]
    if metrics["crowded"]:
        groups += partition_by_prefix(
            with_features.filter(is_oversized_group()), tiling
        )
    return tiling.links(reduce(DataFrame.union, map(tiling.tiled, groups)))
