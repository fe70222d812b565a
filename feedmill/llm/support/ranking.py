"""Distributed row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from feedmill.sources.workspace import materialize

# Number of buckets per group. Tasks sort the buckets independently.
NUM_BUCKETS = 4096


def bucket_id(random_key: Column) -> Column:
    """Map a random 64-bit key to its bucket."""
    return pmod(random_key, lit(NUM_BUCKETS))


def bucket_offset(group_cols: Sequence[str], order: Sequence[str]) -> Column:
    """Return the number of rows in a group's preceding buckets, given a table with one ``count`` per bucket."""
    return F.sum("count").over(Window.partitionBy(*group_cols).orderBy(*order)) - col(
        "count"
    )


def with_random_rank(
    df: DataFrame,
    rank_col: str,
    group_cols: Sequence[str],
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, in an order determined by the random column ``draw``.

    The optional low-cardinality ``first_by`` columns take precedence over the random order. Keys must not be null.
    Only a group's bucket counts go through a single task. The input is scanned twice, so it should be materialized.
    """
    bucket_cols = [*group_cols, *first_by, "_slice"]
    bucketed_df = df.withColumn("_slice", bucket_id(col("draw")))
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(
            *bucket_cols,
            bucket_offset(group_cols, [*first_by, "_slice"]).alias("_before")
        )
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy("draw", *df.columns))
        - 1
    )
    return bucketed_df.join(offsets_df, bucket_cols).select(
        *df.columns, (col("_before") + rank_in_bucket).alias(rank_col)
    )


def with_sorted_rank(df: DataFrame, rank_col: str, *order: Column | str) -> DataFrame:
    """Add zero-based row numbers by ``order``, which must have no ties. Only partition counts go through a single task."""
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols), "sorted")
    partition_stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("count"), F.min("_position").alias("first")
    )
    offsets_df = partition_stats_df.select(
        "_range", (bucket_offset([], ["_range"]) - col("first")).alias("_offset")
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (col("_position") + col("_offset")).alias(rank_col)
    )
