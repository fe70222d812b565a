"""Check that the lines of each delivery arrived exactly once, and measure their arrival delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from feedmill.clubs.tables import read_table
from feedmill.operators.split_window import SplitWindow

# The inclusive upper bound of each delay bucket.
DELAY_BUCKETS = {
    "within_hour": "1 HOUR",
    "within_day": "1 DAY",
    "within_week": "7 DAYS",
}


def find_delivery_gaps(lines: DataFrame) -> DataFrame:
    """Find each delivery's contiguous ranges of ``missing`` and ``repeated`` line numbers, from 1 to its maximum.

    Gaps are derived from adjacent line numbers and never enumerated, so an extreme line number adds no cost.
    """
    line_number = col("line_number")
    delivery_window = SplitWindow("delivery_id", ("line_number",))
    line_counts = delivery_window.split(
        lines.filter(line_number >= 1).groupBy("delivery_id", "line_number").count()
    )

    expected = coalesce("previous", lit(0)) + 1
    missing_ranges = (
        delivery_window.with_previous(line_counts, "previous", line_number)
        .filter(line_number > expected)
        .select(
            "delivery_id",
            expected.alias("first_line"),
            (line_number - 1).alias("last_line"),
        )
        .withColumns({"finding": lit("missing"), "row_count": lit(0)})
    )
    # Gaps and islands: line number minus rank is constant within a range of consecutive numbers.
    duplicate_ranges = (
        delivery_window.with_row_number(line_counts.filter(col("count") > 1), "rank")
        .groupBy("delivery_id", (line_number - col("rank")).alias("run"))
        .agg(
            F.min(line_number).alias("first_line"),
            F.max(line_number).alias("last_line"),
            F.sum("count").alias("row_count"),
        )
        .withColumn("finding", lit("repeated"))
    )
    return missing_ranges.unionByName(duplicate_ranges.drop("run"))


def count_lines_by_delay_bucket(lines: DataFrame) -> DataFrame:
    """Count lines per provider and delay bucket, with separate buckets for send times that are missing or after receipt."""
    delay = col("received_at") - col("sent_at")
    bucket = when(delay.isNull(), "undated").when(
        col("received_at") < col("sent_at"), "clock_ahead"
    )
    for name, upper_bound in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= expr(f"INTERVAL {upper_bound}"), name)
    bucket_names = ("undated", "clock_ahead", *DELAY_BUCKETS, "later")
    return (
        lines.withColumn("band", bucket.otherwise("later"))
        .groupBy("provider")
        .agg(
            count("*").alias("line_count"),
            *(count_if(col("band") == name).alias(name) for name in bucket_names),
        )
    )


def audit_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and duplicate line numbers of every delivery that was received line by line."""
    return find_delivery_gaps(read_table(spark, data_dir, "feed_lines"))


def measure_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and clock skew per provider, to show how long a day's data remains incomplete."""
    return count_lines_by_delay_bucket(read_table(spark, data_dir, "feed_lines"))
