"""Shard linked documents by balanced label propagation, in SQL functions alone.

In each pass a join counts every linked document's neighbours per label, and those that would cut fewer links under
another label take it. The passes run twice, until the cut stops falling. At first any document may be a label, which
contracts each closely linked group to one weighted node. Those nodes are dealt into the shards whole where they fit.
Then the labels are the shards, and quotas admit as many moves, largest gain first, as keeps each within its capacity.
Documents without links take no part; they fill the room that is left, so that row counts end at most one apart.
"""

import math
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    stack,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.shard_plan import plan_shards
from feedmill.llm.support.frames import document_id, text_digest, text_or_empty
from feedmill.llm.support.ranking import NUM_BUCKETS, with_random_rank, with_sorted_rank
from feedmill.operators.counters import total
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    result_only,
)

# A pass is idle unless it lowers the cut by this share, and this many idle passes in a row end the propagation.
TOLERANCE = 0.001
_MAX_STALLED_PASSES = 2
# Bounds the broadcast tables: one row per shard, and one per pair of shards.
MAX_SHARDS = 2048
# What a stored record takes besides its text.
RECORD_OVERHEAD_BYTES = 8


def propagate_shards(
    nodes: DataFrame, links: DataFrame, shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add to each node its ``shard`` and a ``slot`` that runs from 0 within the shard.

    ``nodes`` has a unique, non-null ``node`` and a random 64-bit ``draw``, which settles all ties. ``links`` has two
    of the nodes per row, ``a`` and ``b``; a repeated link weighs more, and loops and unknown ends are ignored. So that
    neighbours do not just trade places, only one end of a link may follow the other in a pass: at first ``a``, and
    then the one that a draw picks. A group is split only if it is larger than a shard, or if no way is found to fill
    the shards exactly with whole groups.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    with result_only(nodes.sparkSession, "shards") as keep:
        each, one_more = divmod(nodes.count(), shards)
        capacities = [each + (shard < one_more) for shard in range(shards)]
        arcs = _to_directed_edges(links)
        linked = nodes.select("node", "draw", col("node").alias("label")).join(
            arcs.select("node").distinct(), "node"
        )
        groups = _propagate_labels(
            materialize(linked, "linked"),
            arcs,
            tolerance,
            admit=lambda wishes, labels: wishes,
        )

        def within_quotas(wishes: DataFrame, labels: DataFrame) -> DataFrame:
            return _admit_moves(wishes, _room(labels, capacities))

        labels = _propagate_labels(
            materialize(_assign_groups_to_shards(groups, capacities), "labels"),
            arcs,
            tolerance,
            admit=within_quotas,
        )
        return keep(
            with_random_rank(
                materialize(
                    _assign_remaining_nodes(nodes, labels, capacities), "placed"
                ),
                "slot",
                ["shard"],
            )
        )


def shard_by_text(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per input row: ``doc_id``, stored ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``.

    Each row is linked to one fixed row of those with the same text, null and empty being the same. Rows with null or
    repeated ids are placed like any other. Other columns are ignored, and an empty table gives an empty result.
    """
    content = text_or_empty().cast("binary")
    described = docs.select(
        monotonically_increasing_id().alias("node"),
        document_id(),
        (length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    nodes = materialize(
        described.withColumn("draw", xxhash64(lit(seed), "doc_id", "digest")), "nodes"
    )
    groups = nodes.groupBy("digest").agg(
        min_by("node", "draw").alias("b"), F.count("*").alias("copies")
    )
    hubs = materialize(groups.filter(col("copies") > 1), "hubs")
    links = salted_lookup_join(
        nodes.select("digest", col("node").alias("a")),
        hubs,
        ["digest"],
        spread_by="a",
        how="inner",
    )
    sharded = propagate_shards(
        nodes.drop("digest"), materialize(links.select("a", "b"), "links"), shards
    )
    return sharded.select("doc_id", "size", "text_crc32", "shard", "slot")


def _to_directed_edges(links: DataFrame) -> DataFrame:
    """Each link as seen from either end."""
    both_ways = stack(lit(2), "a", "b", lit(True), "b", "a", lit(False))
    return links.filter(col("a") != col("b")).select(
        both_ways.alias("node", "neighbour", "forward")
    )


def _propagate_labels(
    labels: DataFrame,
    arcs: DataFrame,
    tolerance: float,
    admit: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """The labels with the least cut that the passes reach. ``admit`` chooses the moves from wishes and labels."""
    best, least_cut, idle = labels, math.inf, 0
    for number in count():
        sums = {"cut": total("cut_arcs"), "can_gain": count_if("can_gain")}
        uneasy, found = materialize_with_metrics(
            _find_boundary_nodes(labels, arcs, number), "wishes", **sums
        )
        idle = 0 if found["cut"] < least_cut * (1 - tolerance) else idle + 1
        if found["cut"] < least_cut:
            best, least_cut = labels, found["cut"]
        if not found["can_gain"] or idle == _MAX_STALLED_PASSES:
            return best
        moves = admit(uneasy.filter(col("cut_change") < 0), labels).select(
            "node", "wanted"
        )
        moved = labels.join(moves, "node", "left").withColumn(
            "label", coalesce("wanted", "label")
        )
        labels = materialize(moved.drop("wanted"), "labels")


def _find_boundary_nodes(labels: DataFrame, arcs: DataFrame, number: int) -> DataFrame:
    """The nodes that have ``cut_arcs``, with the best label that this pass lets them take and its ``cut_change``."""
    luck = xxhash64("draw", lit(number))
    theirs = labels.select(
        col("node").alias("neighbour"),
        col("label").alias("wanted"),
        luck.alias("their_luck"),
    )
    seen = salted_lookup_join(
        arcs, theirs, ["neighbour"], spread_by="node", how="inner"
    )
    # Counted in each task first, so a node with millions of links arrives as at most one row per label and task.
    votes = seen.groupBy("node", "wanted").agg(
        F.count("*").alias("votes"),
        bool_or("forward").alias("forward"),
        F.max("their_luck").alias("their_luck"),
    )
    votes = salted_lookup_join(
        materialize(votes, "votes"), labels, ["node"], spread_by="wanted", how="inner"
    )
    may_follow = col("their_luck") > luck if number else col("forward")
    option = struct("votes", xxhash64("draw", "their_luck").alias("tie"), "wanted")
    best = F.max(when(may_follow, option))
    at_home = total(when(col("wanted") == col("label"), col("votes")))
    weighed = votes.groupBy("node", "draw", "label").agg(
        best["wanted"].alias("wanted"),
        (at_home - best["votes"]).alias("cut_change"),
        (F.sum("votes") - at_home).alias("cut_arcs"),
        (F.max("votes") > at_home).alias("can_gain"),
    )
    return weighed.filter(col("cut_arcs") > 0)


def _assign_groups_to_shards(groups: DataFrame, capacities: list[int]) -> DataFrame:
    """Replace each group's label by a shard. The plan sees one count per size: n rows have under √(2n) sizes."""
    sizes = materialize(
        groups.groupBy("label").agg(
            F.count("*").alias("size"), F.min("draw").alias("luck")
        ),
        "groups",
    )
    counts = Counter(dict(sizes.groupBy("size").count().collect()))
    counts[1] += sum(capacities) - sum(size * number for size, number in counts.items())
    shares = plan_shards(counts, capacities)
    members = salted_lookup_join(
        groups, sizes, ["label"], spread_by="node", how="inner"
    )
    # The node after which a group is named comes first, and so lies in its largest piece.
    order = desc("size"), "luck", "label", col("node") != col("label"), "draw", "node"
    ranked = with_sorted_rank(members, "rank", *order)
    dealt = _assign_shards_by_rank(
        ranked, [share.shard for share in shares], [share.rows for share in shares]
    )
    return dealt.select("node", "draw", col("shard").alias("label"))


def _room(labels: DataFrame, capacities: list[int]) -> list[int]:
    """How many more rows each shard can take."""
    taken = dict(labels.groupBy("label").count().collect())
    return [capacity - taken.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _admit_moves(wishes: DataFrame, room: list[int]) -> DataFrame:
    """The wishes that fit. Two shards may always swap equal numbers; beyond that, a shard's free room is shared out."""
    demand = wishes.groupBy("label", "wanted").count()
    both_ways = Window.partitionBy(
        least("label", "wanted"), greatest("label", "wanted")
    )
    swaps = least("count", F.sum("count").over(both_ways) - col("count"))
    surplus = col("count") - col("swaps")
    claimed = (
        F.sum(surplus).over(Window.partitionBy("wanted").orderBy("label")) - surplus
    )
    quota = col("swaps") + greatest(
        least(surplus, lit(room)[col("wanted")] - claimed), lit(0)
    )
    limits = broadcast(
        demand.withColumn("swaps", swaps).select(
            "label", "wanted", quota.alias("quota")
        )
    )
    queues = with_random_rank(
        wishes, "rank", ["label", "wanted"], first_by=["cut_change"]
    )
    return queues.join(limits, ["label", "wanted"]).filter(col("rank") < col("quota"))


def _assign_remaining_nodes(
    nodes: DataFrame, labels: DataFrame, capacities: list[int]
) -> DataFrame:
    """All nodes with a shard: the linked ones where they ended, and the others dealt into the remaining room."""
    labelled = materialize(
        nodes.join(labels.select("node", col("label").alias("shard")), "node", "left"),
        "labelled",
    )
    free = with_random_rank(labelled.filter(isnull("shard")).drop("shard"), "rank", [])
    filled = _assign_shards_by_rank(
        free, list(range(len(capacities))), _room(labels, capacities)
    )
    return labelled.filter(isnotnull("shard")).unionByName(filled)


def _assign_shards_by_rank(
    ranked: DataFrame, shards: list[int], lengths: list[int]
) -> DataFrame:
    """Replace ``rank`` by ``shard``: the first ``lengths[0]`` ranks go to ``shards[0]``, and so on.

    Ranks and intervals meet by blocks, of which there are so many that a rank meets two intervals on average.
    """
    ends = list(accumulate(lengths))
    width = ends[-1] // max(len(ends), NUM_BUCKETS) + 1 if ends else 1
    rank = col("rank")
    columns = {
        "shard": pa.array(shards, pa.int32()),
        "_length": pa.array(lengths, pa.int64()),
    }
    intervals = ranked.sparkSession.createDataFrame(
        pa.table(columns | {"_end": pa.array(ends, pa.int64())})
    )
    blocks = expr(f"explode(sequence((_end - _length) DIV {width}, _end DIV {width}))")
    in_blocks = ranked.withColumn("_block", expr(f"rank DIV {width}"))
    met = in_blocks.join(intervals.withColumn("_block", blocks), "_block")
    inside = met.filter((rank >= col("_end") - col("_length")) & (rank < col("_end")))
    return inside.select(*ranked.drop("rank").columns, "shard")
