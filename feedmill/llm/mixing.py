"""Mix sources to target weights by subset-sum budget fitting.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its documents are counted
by exact length, a bounded knapsack chooses how many of each length get an extra copy, and a seeded hash selects which
ones. Planning uses only counts, so it never collects a list of documents, regardless of source size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmill.llm.support.frames import unpack_row, text_or_empty
from feedmill.llm.support.ranking import bucket_offset, bucket_id
from feedmill.llm.support.words import WORD_PATTERN
from feedmill.sources.workspace import materialize, result_only

# A plan has one row per source and length. Plans up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_PLAN_ROWS = 1_000_000
# The knapsack's DP table has one entry per token of budget. It grows up to this size while searching for an exact fit.
_MAX_RESERVE = 1 << 22
_INITIAL_RESERVE = 1 << 10


def word_count() -> Column:
    """Return the number of words in a document's text, or 0 if the text is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def with_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one ``source_size`` and ``weight`` per source.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed by weight until no target exceeds its cap. Each iteration
    is a single aggregation that caps all sources currently over the limit, so this scales to as many sources as there
    are documents. ``sources`` should be materialized first.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    # Tokens per unit of weight. It increases monotonically and converges once an iteration caps no new source.
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(cap, weight * rate))
        rate = next_rate


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has one ``weight`` per ``source``. Null is treated as a regular source, and sources without a positive
    weight get no budget. ``size`` defaults to the word count, with null treated as 0. Within a source, ``copies``
    differs by at most one, and rows of size 0 are included only in full epochs. Sampling is deterministic given
    ``doc_id`` and ``seed``; rows with null or duplicate ids are counted individually and sampled by content hash.
    Existing columns with any of the four output names are overwritten, and all other columns are preserved. Empty
    input produces an empty result.
    """
    content_hash = xxhash64(struct("*").cast("string"))
    sample_hash = xxhash64(
        lit(seed), coalesce(col("doc_id").cast("bigint"), content_hash)
    )
    keyed = docs.select(
        struct("*").alias("row"),
        struct(col("source").cast("string").alias("name")).alias("source"),
        greatest((word_count() if size is None else size).cast("bigint"), lit(0)).alias(
            "size"
        ),
        sample_hash.alias("draw"),
        bucket_id(sample_hash).alias("slice"),
    )
    plan = _build_sampling_plan(keyed, weights, budget_share, max_epochs, seed)
    joined = keyed.join(
        broadcast(plan) if plan.count() <= MAX_BROADCAST_PLAN_ROWS else plan,
        ["source", "size"],
    )

    # A group's first hash buckets are selected in full. Only rows in a partially selected one are shuffled and ranked.
    in_partial_bucket = (col("slice") == col("whole_slices")) & (col("from_next") > 0)
    window = Window.partitionBy("source", "size").orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    ranked = joined.filter(in_partial_bucket).withColumn(
        "drawn", row_number().over(window) <= col("from_next")
    )
    unranked = joined.filter(~in_partial_bucket).withColumn(
        "drawn", col("slice") < col("whole_slices")
    )

    new_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        unranked.union(ranked),
        "row",
        {**new_cols, "copies": col("passes") + col("drawn").cast("int")},
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to get as close to ``budget`` tokens as possible.

    Most of the budget is allocated in proportion to the counts, to avoid length bias, and the knapsack solver fills
    the remaining reserve. If the fit is not exact, the reserve grows, up to the whole budget or a fixed limit.
    """
    gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // gcd
    budget = (budget + gcd // 2) // gcd
    reserve = _INITIAL_RESERVE
    while True:
        selected = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), np.random.default_rng(seed)
        )
        selected += _nearest_subset_sum(
            lengths, counts - selected, budget - int(selected @ lengths), seed
        )
        if selected @ lengths == budget or reserve >= min(budget, _MAX_RESERVE):
            return selected
        reserve *= 8


def _build_sampling_plan(
    keyed: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Build the sampling plan, with one row per source and length.

    ``passes`` is the number of full epochs, ``whole_slices`` the number of hash buckets to select in full for an extra
    copy, and ``from_next`` the number of rows to select from the following bucket.
    """

    def fit_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        total = int(lengths @ counts)
        epochs, remainder = divmod(round(histogram["target"][0].as_py()), max(total, 1))
        selected = np.zeros_like(counts)
        if remainder:
            selected[lengths > 0] = fit_budget(
                lengths[lengths > 0], counts[lengths > 0], remainder, seed
            )
        fitted = histogram.append_column(
            "passes", [np.full(len(selected), epochs, np.int32)]
        )
        return fitted.append_column("picks", [selected])

    with result_only(keyed.sparkSession, "mix-plan") as save_result:
        buckets = materialize(
            keyed.groupBy("source", "size", "slice").count(), "length-counts"
        )
        histogram = buckets.groupBy("source", "size").agg(
            F.sum("count").alias("documents")
        )
        sizes = buckets.groupBy("source").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
        source_key = struct(col("source").cast("string").alias("name")).alias("source")
        source_weights = weights.groupBy(source_key).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = sizes.join(source_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        targets = with_capped_targets(
            materialize(weighted, "sources"), budget_share, max_epochs
        )
        budgets = histogram.join(targets.drop("weight"), "source")

        # A source with n tokens has fewer than sqrt(2n) + 1 distinct lengths, which bounds the size of each group.
        fitted = budgets.groupBy("source").applyInArrow(
            fit_source, f"{budgets.schema.toDDL()}, passes int, picks long"
        )
        offsets = buckets.withColumn(
            "before", bucket_offset(["source", "size"], ["slice"])
        ).join(fitted, ["source", "size"])
        remaining = col("picks") - col("before")
        cutoffs = offsets.filter(
            ((remaining > 0) | (col("before") == 0)) & (remaining <= col("count"))
        )
        whole_slices = (col("slice") + (remaining == col("count")).cast("int")).alias(
            "whole_slices"
        )
        from_next = (remaining % col("count")).alias("from_next")
        return save_result(
            cutoffs.select(
                "source",
                "size",
                "source_size",
                "target",
                "passes",
                whole_slices,
                from_next,
            )
        )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select about the same fraction of each length within the budget, rounding counts up by weighted sampling."""
    expected = counts * min(budget / int(lengths @ counts), 1.0)
    selected = np.floor(expected).astype(np.int64)
    candidates = np.flatnonzero(expected > selected)
    fractions = (expected - selected)[candidates]
    uniforms = rng.random(len(candidates))
    order = candidates[
        np.argsort(uniforms / (1 - uniforms) * (1 - fractions) / fractions)
    ]
    selected[order[np.cumsum(lengths[order]) <= budget - selected @ lengths]] += 1
    return selected


def _nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve the bounded knapsack by dynamic programming over sums, splitting each count into bundles of 1, 2, 4, ..."""
    selected = np.zeros_like(counts)
    if budget <= 0:
        return selected
    # A sum above twice the budget is a worse fit than selecting nothing.
    table_size = budget + min(budget, int(lengths.max())) + 1
    reachable = np.zeros(table_size, bool)
    backpointers = np.zeros(table_size, np.int32)
    reachable[0] = True
    bundles = []
    for item in np.random.default_rng(seed).permutation(len(lengths)):
        remaining = min(counts[item], (table_size - 1) // lengths[item])
        copies = 1
        while remaining and not reachable[budget]:
            copies = min(copies, remaining)
            tokens = copies * lengths[item]
            new_sums = (
                np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((item, copies))
            remaining, copies = remaining - copies, copies * 2

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        item, copies = bundles[backpointers[total]]
        selected[item] += copies
        total -= copies * lengths[item]
    return selected
