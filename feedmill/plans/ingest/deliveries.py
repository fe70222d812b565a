"""Process many deliveries in one job while tracking results per file."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from feedmill.clubs.feed import CLUB_FEED, CLUBS, PLAYERS
from feedmill.clubs.tables import split_delivery_lines, read_table
from feedmill.operators.classify import BLANK, INVALID_STATUSES, has_status
from feedmill.operators.counters import run_counters
from feedmill.operators.evaluate import persisted
from feedmill.operators.feed import Feed, dead_letters, process_lines
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.mapping import explode_output
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder

MAX_INVALID_RATIO = Fraction(1, 5)

_LINE_KEY = ("file_id", "line_number")


def run_per_file(
    files: DataFrame, output_dir: str, feed: Feed = CLUB_FEED
) -> DataFrame:
    """Publish parent, child, dead-letter and report tables keyed by ``file_id``, and return the reports.

    The tables are sorted by file within each partition, so :func:`read_file_rows` can skip other files using Parquet
    statistics. Partitioning by file would prune just as well but create millions of small files.
    """
    processed_df = process_lines(split_delivery_lines(files, feed.max_line_bytes), feed)
    with Publication(files.sparkSession, output_dir).new_run() as run_dir, persisted(
        processed_df
    ):
        tables = {
            output.name: explode_output(processed_df, output, *_LINE_KEY)
            for output in feed.outputs
        }
        tables["dead_letters"] = dead_letters(processed_df, *_LINE_KEY)
        for name, df in tables.items():
            df.sortWithinPartitions(*_LINE_KEY).write.parquet(f"{run_dir}/{name}")
        counters = processed_df.groupBy("file_id").agg(
            *run_counters(feed.children.row_count())
        )
        reports = (
            files.select("file_id", "provider", "file_name")
            .join(counters, "file_id", "left")
            .fillna(0)
        )
        return store(reports, f"{run_dir}/reports")


def read_file_rows(
    spark: SparkSession, output_dir: str, table: str, file_id: int
) -> DataFrame:
    """Read one file's rows from a table published by :func:`run_per_file`."""
    return Publication(spark, output_dir).table(table).filter(col("file_id") == file_id)


def publish_files_within_threshold(
    files: DataFrame, output_dir: str, threshold: Fraction = MAX_INVALID_RATIO
) -> DataFrame:
    """Publish the clubs and players of files whose invalid line ratio is at most ``threshold``.

    Other files are withheld entirely. Each file's decision is stored with its line counts, and returned with its
    published row counts.
    """
    content_lines = col("content_lines")
    invalid_lines = col("invalid_lines")
    exceeds_threshold = (
        invalid_lines * threshold.denominator > content_lines * threshold.numerator
    )
    decision = (
        when(content_lines == 0, "empty")
        .when(exceeds_threshold, "held")
        .otherwise("published")
    )

    processed_df = process_lines(split_delivery_lines(files), CLUB_FEED).drop(
        "reason", "payload"
    )
    with Publication(files.sparkSession, output_dir).new_run() as run_dir, persisted(
        processed_df
    ):
        line_counts = processed_df.groupBy("file_id").agg(
            count_if(~has_status(BLANK)).alias("content_lines"),
            count_if(has_status(*INVALID_STATUSES)).alias("invalid_lines"),
        )
        all_files = (
            files.select("file_id").join(line_counts, "file_id", "left").fillna(0)
        )
        decisions = store(
            all_files.withColumn("decision", decision), f"{run_dir}/decisions"
        )
        held_files = decisions.filter(col("decision") == "held")
        publishable_df = salted_lookup_join(
            processed_df,
            held_files,
            ["file_id"],
            spread_by="line_number",
            how="left_anti",
        )
        for output in (CLUBS, PLAYERS):
            published_df = store(
                explode_output(publishable_df, output, *_LINE_KEY),
                f"{run_dir}/{output.name}",
            )
            row_counts = published_df.groupBy("file_id").agg(
                count("*").alias(f"published_{output.name}")
            )
            decisions = decisions.join(row_counts, "file_id", "left")
    return decisions.fillna(0)


def file_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all archived deliveries and return, for each, the report that a standalone run would produce."""
    reports = run_per_file(
        read_table(spark, data_dir, "feed_files"), work_folder(spark, "per-file")
    )
    return reports.drop("erros_processamento")


def gate_files_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived deliveries in which at most 20% of the non-blank lines are invalid."""
    return publish_files_within_threshold(
        read_table(spark, data_dir, "feed_files"), work_folder(spark, "gated")
    )
