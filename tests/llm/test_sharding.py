import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import col, xxhash64

from feedmill.llm.jobs import shard_documents
from feedmill.llm.shard_plan import plan_shards
from feedmill.llm.sharding import propagate_shards, shard_by_text
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    capture_plans,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def balanced_shard_capacities(sizes, num_shards):
    return tuple(
        (sum(sizes) + num_shards - 1 - shard) // num_shards
        for shard in range(num_shards)
    )


@cache
def least_cut(sizes, room):
    """Find the minimum total cut by brute force. A group's cut is the number of rows outside its largest part."""
    if not sizes:
        return 0
    splits = (
        split
        for split in product(*(range(min(free, sizes[0]) + 1) for free in room))
        if sum(split) == sizes[0]
    )
    candidates = (
        (split, tuple(sorted(free - used for free, used in zip(room, split))))
        for split in splits
    )
    return min(
        sizes[0] - max(split) + least_cut(sizes[1:], remaining)
        for split, remaining in candidates
    )


def cut_size(groups):
    return sum(
        len(shard_ids) - max(Counter(shard_ids).values()) for shard_ids in groups
    )


def planned_cut_size(sizes, num_shards):
    allocations = plan_shards(
        Counter(sizes), balanced_shard_capacities(sizes, num_shards)
    )
    shard_ids = [
        allocation.shard for allocation in allocations for _ in range(allocation.rows)
    ]
    assert tuple(map(shard_ids.count, range(num_shards))) == balanced_shard_capacities(
        sizes, num_shards
    )
    shard_iter = iter(shard_ids)
    return cut_size(
        [next(shard_iter) for _ in range(size)] for size in sorted(sizes, reverse=True)
    )


def test_planned_cut_matches_brute_force_minimum():
    rng = random.Random(0)
    for _ in range(500):
        sizes = tuple(rng.choices([1, 2, 2, 3, 3, 4, 5, 7, 12], k=rng.randint(1, 8)))
        num_shards = rng.randint(1, 4)
        assert planned_cut_size(sizes, num_shards) == least_cut(
            sizes, balanced_shard_capacities(sizes, num_shards)
        )


@pytest.mark.parametrize(("step", "most_cut"), [(2, 0), (3, 4)])
def test_planned_cut_is_bounded_when_exact_fit_exists(step, most_cut):
    """With step 3, each shard needs exactly one of the 24 sizes not divisible by 3, which the planner may miss."""
    rng = random.Random(1)
    for _ in range(20):
        boundaries = [
            sorted({0, 200, *rng.sample(range(2, 199, step), 12)}) for _ in range(24)
        ]
        assert (
            planned_cut_size(
                [end - start for row in boundaries for start, end in zip(row, row[1:])],
                24,
            )
            <= most_cut
        )


def test_plan_size_does_not_grow_with_group_count():
    assert (
        len(
            plan_shards(
                {1: 10**11, 2: 10**10, 3: 40},
                balanced_shard_capacities([12 * 10**10 + 120], 24),
            )
        )
        == 3 * 24
    )


@pytest.mark.parametrize(
    ("sizes", "shards", "cut"),
    [
        ([2] * 2_400, 24, 0),
        ([20] * 240, 24, 0),
        ([50] * 48 + [1] * 2_400, 24, 0),
        ([5, 4, 4, 3, 3], 3, None),
    ],
    ids=["pairs", "twenties", "fifties and singles", "no exact fit"],
)
def test_splits_groups_only_when_required_for_balance(spark, sizes, shards, cut):
    texts = [str(group) for group, size in enumerate(sizes) for _ in range(size)]
    sharded_df = shard_by_text(documents(spark, enumerate(texts)), shards)
    groups = defaultdict(list)
    assert_balanced_and_contiguous(sharded_df, shards)
    for doc_id, shard in collect_rows(sharded_df.select("doc_id", "shard")):
        groups[texts[doc_id]].append(shard)
    assert cut_size(groups.values()) == (
        least_cut(tuple(sizes), balanced_shard_capacities(sizes, shards))
        if cut is None
        else cut
    )


def test_job_balances_shards_without_splitting_groups(spark, sample):
    sharded_df = shard_documents(spark, sample.folder)
    assert_balanced_and_contiguous(sharded_df, 24)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample["documents"]}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(collect_rows(sharded_df.drop("shard", "slot")), expected)
    assert len({(texts[row.doc_id], row.shard) for row in sharded_df.collect()}) == len(
        set(texts.values())
    )


def test_handles_edge_case_rows_and_group_larger_than_shard(spark, monkeypatch):
    rows = edge_case_rows() + [
        (i, "hot" if i < 100 else f"pair {i // 2}" if i < 160 else str(i))
        for i in range(290)
    ]
    docs = with_clashing_columns(documents(spark, rows), "shard", "size")
    plans = capture_plans(monkeypatch, docs)
    sharded_df = shard_by_text(docs, shards=5)
    assert_balanced_and_contiguous(sharded_df, 5)
    assert_same_rows(
        collect_rows(sharded_df.select("doc_id")), [row[:1] for row in rows]
    )
    shard_by_doc = dict(collect_rows(sharded_df.select("doc_id", "shard")))
    hot_key_shards = [shard_by_doc[i] for i in range(100)]
    assert sorted(Counter(hot_key_shards).values()) == [39, 61]
    assert all(shard_by_doc[i] == shard_by_doc[i + 1] for i in range(100, 160, 2))
    assert plans and not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_colocates_communities_when_all_nodes_have_edges_and_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(5)
    ]
    nodes_df = spark.range(800).select(
        col("id").alias("node"), xxhash64("id").alias("draw")
    )
    edges_with_dangling_df = spark.createDataFrame(
        [*edges, (1, None), (2, 5_000)], "a long, b long"
    )
    sharded_df = propagate_shards(nodes_df, edges_with_dangling_df, shards=4)
    assert_balanced_and_contiguous(sharded_df, 4)
    shard_by_node = dict(collect_rows(sharded_df.select("node", "shard")))
    # Random shard assignment would cut about 71% of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.05 * len(
        edges
    )


@pytest.mark.parametrize("rows", [[], [(1, "only")]])
def test_fewer_rows_than_shards(spark, rows):
    sharded_df = shard_by_text(documents(spark, rows), 3)
    assert collect_rows(sharded_df.select("shard", "slot")) == [(0, 0)] * len(rows)
