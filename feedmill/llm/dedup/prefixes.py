"""Partition oversized groups of sets by prefix filtering on the rarest shingles, without losing any similar pair.

With shingles in a global order, rarest first, two similar sets must share a shingle within a short prefix of each
(Xiao et al., 2008). Each set is therefore assigned to one subgroup per prefix shingle; template shingles sort last and
form no subgroups. A subgroup that is still oversized is split again on the next common shingle, as long as that at
least halves the comparison cost. Shingles that occur in exactly the same sets are collapsed into one weighted feature,
which reduces a templated page to little more than its list of fields.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.dedup.tiles import Tiling, is_oversized_group
from feedmill.llm.support.bloom import bloom_prefilter
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize, materialize_with_metrics

_MEMBER_COLUMNS = ("group", "node", "component", "n_shingles")


def partition_by_prefix(shingle_sets: DataFrame, tiling: Tiling) -> Iterator[DataFrame]:
    """Split oversized groups and yield DataFrames of group members with their tile layouts.

    Any similar pair from different components of an input group shares at least one output group.
    """
    members = materialize(
        _build_weighted_features(shingle_sets, tiling.min_percent), "weighted"
    )
    layouts = tiling.layouts(members)
    while True:
        layouts, metrics = materialize_with_metrics(
            layouts, "layouts", crowded=count_if(is_oversized_group())
        )
        if not metrics["crowded"]:
            yield _join_layouts(members, layouts)
            return
        subgroups = _parts(
            _join_layouts(members, layouts.filter(is_oversized_group())),
            tiling.min_percent,
        )
        candidate_layouts = materialize(tiling.layouts(subgroups, "parent"), "trials")
        split_costs = candidate_layouts.groupBy(col("parent").alias("group")).agg(
            F.sum("cost").alias("divided_cost")
        )
        should_split = is_oversized_group() & (
            2 * zeroifnull("divided_cost") <= col("cost")
        )
        split_plan = materialize(
            layouts.join(split_costs, "group", "left").withColumn(
                "divides", should_split
            ),
            "decided",
        )
        yield _join_layouts(members, split_plan.filter("NOT divides"))

        parents = split_plan.filter("divides").select(col("group").alias("parent"))
        layouts = materialize(
            salted_lookup_join(
                candidate_layouts,
                parents,
                ["parent"],
                spread_by="group",
                how="left_semi",
            ),
            "layouts",
        )
        members = materialize(bloom_prefilter(subgroups, layouts, "group"), "parts")


def _build_weighted_features(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Convert each set to weighted features, rarest first, ending with a zero-weight sentinel shared by all sets.

    Shingles found in only one component cannot contribute to a cross-component match, so they are dropped, as are
    sets with too many of them to reach the threshold.
    """
    postings = shingle_sets.select(*_MEMBER_COLUMNS, explode("features")).select(
        *_MEMBER_COLUMNS, xxhash64("group", "col").alias("feature")
    )
    shingle_stats = postings.groupBy("feature").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("fingerprint"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    equivalent_shingles = shingle_stats.filter("crosses").groupBy(
        "holders", "fingerprint"
    )
    features = materialize(
        equivalent_shingles.agg(
            F.min("feature").alias("feature"), count("*").alias("weight")
        ),
        "features",
    )
    node_features = materialize(bloom_prefilter(postings, features, "feature"), "held")
    node_features = salted_lookup_join(
        node_features,
        features.drop("fingerprint"),
        ["feature"],
        spread_by="node",
        how="inner",
    )

    tail_weight = F.sum("weight").over(
        Window.partitionBy(*_MEMBER_COLUMNS).orderBy(desc("holders"), "feature")
    )
    sorted_features = sort_array(collect_list(struct("tail", "feature")), asc=False)
    array_columns = (
        array_append(sorted_features[name], lit(0).cast("bigint")).alias(f"{name}s")
        for name in ("feature", "tail")
    )
    weighted_sets = (
        node_features.withColumn("tail", tail_weight)
        .groupBy(*_MEMBER_COLUMNS)
        .agg(*array_columns)
        .withColumn("matched", lit(0))
    )
    max_overlap = col("tails")[0]
    candidates = weighted_sets.filter(_can_be_similar(max_overlap, min_percent))
    return candidates.withColumns(
        {
            "size": size("features"),
            "leads": _can_match_as_smaller_set(max_overlap, min_percent),
        }
    )


def _parts(members: DataFrame, min_percent: int) -> DataFrame:
    """Explode each member into one subgroup per feature that could be the next it shares with a similar set.

    Each output row keeps only the features after that one.
    """
    prefix = F.filter(
        "tails",
        lambda tail_weight: _can_be_similar(col("matched") + tail_weight, min_percent),
    )
    position = col("at")
    max_overlap = col("matched") + col("tail")
    suffix_size = greatest(col("size") - position - 1, lit(1))
    return members.select("*", posexplode(prefix).alias("at", "tail")).select(
        col("group").alias("parent"),
        xxhash64("group", col("features")[position]).alias("group"),
        *_MEMBER_COLUMNS[1:],
        *(
            F.slice(name, -suffix_size, suffix_size).alias(name)
            for name in ("features", "tails")
        ),
        (max_overlap - element_at("tails", -suffix_size)).alias("matched"),
        suffix_size.alias("size"),
        _can_match_as_smaller_set(max_overlap, min_percent).alias("leads"),
    )


def _join_layouts(members: DataFrame, layouts: DataFrame) -> DataFrame:
    return salted_lookup_join(
        members,
        layouts.select("group", "layout"),
        ["group"],
        spread_by="node",
        how="inner",
    )


def _can_be_similar(max_overlap: Column, min_percent: int) -> Column:
    return 100 * max_overlap >= min_percent * col("n_shingles")


def _can_match_as_smaller_set(max_overlap: Column, min_percent: int) -> Column:
    return (100 + min_percent) * max_overlap >= 2 * min_percent * col("n_shingles")
