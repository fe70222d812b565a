"""Approximate aggregates using fixed-size, mergeable sketches, where an exact result would shuffle every key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    posexplode_outer,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from feedmill.clubs.tables import read_table
from feedmill.functions.text import empty_to_null, or_empty
from feedmill.sources.parquet import store
from feedmill.sources.workspace import work_folder

# 2^14 hashes per sketch: exact up to that many ids, and a standard error of 0.8% beyond.
THETA_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# An id is a hot key if it accounts for at least 1 / HOT_KEY_ONE_IN of all rows.
HOT_KEY_ONE_IN = 1_000

# A frequent-items sketch overestimates by less than 3.5 * rows / sketch size, here about a sixth of the threshold.
_TRACKED_PER_HOT_ID = 20
_MERGE_GROUPS = 256


def build_coverage_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of club and player ids per provider and received month.

    A theta sketch retains the smallest hashes, so its estimate is unaffected by duplicates or row order.
    """
    month = trunc(col("received_at").cast("date"), "month").alias("month_start")
    players = posexplode_outer("players.player_id").alias("at", "player")
    exploded = records.select("provider", month, "club_id", players)
    is_first_row = coalesce("at", lit(0)) == 0
    return exploded.groupBy("provider", "month_start").agg(
        count_if(is_first_row).alias("row_count"),
        theta_sketch_agg(
            when(is_first_row, empty_to_null(col("club_id"))), THETA_LOG_SIZE
        ).alias("clubs"),
        theta_sketch_agg(empty_to_null(col("player")), THETA_LOG_SIZE).alias("players"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into distinct count estimates per provider and month, per provider, and overall."""
    grain = when(grouping("provider") == 1, "total").when(
        grouping("month_start") == 1, "provider"
    )
    estimates = {
        f"distinct_{name}": theta_sketch_estimate(theta_union_agg(name, THETA_LOG_SIZE))
        for name in ("clubs", "players")
    }
    merged = sketches.rollup("provider", "month_start").agg(
        grain.otherwise("month").alias("grain"),
        F.sum("row_count").alias("row_count"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    return merged.select("grain", "provider", "month_start", "row_count", *estimates)


def find_hot_club_ids(players: DataFrame, one_in_n: int = HOT_KEY_ONE_IN) -> DataFrame:
    """Return the club ids that account for at least ``1 / one_in_n`` of all rows, with their estimated counts.

    Null ids count as empty strings. Counts are never underestimated, so no hot key is missed. Per-task sketches are
    merged in two stages to bound the number that the final task reads.
    """
    max_items_tracked = one_in_n * _TRACKED_PER_HOT_ID
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ids = players.select(
        or_empty(col("club_id")).alias("club_id"), merge_group.alias("merge_group")
    )
    sketches = ids.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(club_id, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregation would fail merging zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in_n})"
        ).alias("frequent"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_ids = merged.select(
        inline("frequent").alias("club_id", "estimated_rows"), "total_rows"
    )
    return frequent_ids.filter(col("estimated_rows") * one_in_n >= col("total_rows"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of the typed records and estimate the distinct clubs and players per provider."""
    sketches = build_coverage_sketches(read_table(spark, data_dir, "club_records"))
    return estimate_coverage(store(sketches, work_folder(spark, "coverage")))


def approx_line_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line size percentiles in bytes per provider, to tune the size limit and spot oversized records."""
    size_bytes = octet_length("raw_line").cast("bigint")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        size_bytes, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    lines = read_table(spark, data_dir, "feed_lines").filter(
        col("raw_line").isNotNull()
    )
    return lines.groupBy("provider").agg(
        count("*").alias("line_count"),
        *(
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(size_bytes).alias("max_bytes"),
    )


def approx_hot_club_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot club ids in the stored player rows, which can indicate a stuck export or missing keys."""
    return find_hot_club_ids(read_table(spark, data_dir, "legacy_players"))
