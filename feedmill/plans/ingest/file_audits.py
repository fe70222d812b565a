"""Audit delivered files at the byte and line level, before any JSON is parsed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    inline,
    is_valid_utf8,
    lit,
    min_by,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from feedmill.clubs.tables import read_table, unpacked_deliveries
from feedmill.functions.text import UTF8_BOM
from feedmill.operators.classify import MAX_LINE_BYTES
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.archive import split_byte_lines, starts_with_bom, unpacked_id
from feedmill.sources.inventory import build_inventory
from feedmill.sources.lines import read_numbered_lines
from feedmill.sources.long_lines import long_lines
from feedmill.sources.parquet import spread
from feedmill.sources.workspace import materialize


def audit_encoding(files: DataFrame) -> DataFrame:
    """Report each file's byte-order marks, line endings and invalid UTF-8 line count, without a shuffle."""
    content = col("file_bytes")

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("lines", predicate)).cast("bigint")

    # A trailing CR at the end of the file is not followed by LF, so it does not count as CRLF.
    crlf_lines = count_lines(lambda line: _ends_with(line, b"\r")) - _ends_with(
        content, b"\r"
    ).cast("int")
    return evaluate_once(files, "lines", split_byte_lines(content)).select(
        "file_id",
        octet_length(content).cast("bigint").alias("byte_count"),
        starts_with_bom(content).alias("has_bom"),
        _ends_with(content, b"\n").alias("ends_with_lf"),
        size("lines").cast("bigint").alias("line_count"),
        crlf_lines.alias("crlf_lines"),
        count_lines(starts_with_bom).alias("stray_bom_lines"),
        count_lines(lambda line: ~is_valid_utf8(line.cast("string"))).alias(
            "invalid_utf8_lines"
        ),
    )


def oversize_lines(files: DataFrame, max_line_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Return the position of each line at or over the size limit. Files below the limit are skipped before splitting."""
    content = col("file_bytes")
    large_files = files.filter(octet_length(content) >= max_line_bytes)
    lengths = transform(
        split_byte_lines(content), lambda line: octet_length(line).cast("bigint")
    )
    lengths_df = evaluate_once(large_files, "lengths", lengths).select(
        "file_id",
        "provider",
        "lengths",
        when(starts_with_bom(content), len(UTF8_BOM))
        .otherwise(0)
        .cast("bigint")
        .alias("first_offset"),
    )

    def locate_line(length: Column, index: Column) -> Column:
        offset = aggregate(
            F.slice("lengths", 1, index), "first_offset", lambda acc, x: acc + x + 1
        )
        position_cols = (index + 1).cast("bigint").alias("line_number"), offset.alias(
            "byte_offset"
        )
        return when(
            length >= max_line_bytes,
            struct(*position_cols, length.alias("byte_length")),
        )

    oversize_df = lengths_df.select(
        "file_id", "provider", inline(array_compact(transform("lengths", locate_line)))
    )
    return oversize_df.select(
        "file_id", "line_number", "provider", "byte_offset", "byte_length"
    )


def match_files_by_hash(files: DataFrame) -> DataFrame:
    """Return, for each file, the earliest file with identical content and the number of copies.

    Contents are compared by SHA-256, so they are read once and never shuffled.
    """
    byte_count = octet_length("file_bytes").cast("bigint").alias("byte_count")
    sha = sha2("file_bytes", 256).alias("sha")
    digests = materialize(
        files.select("file_id", "arrived_at", byte_count, sha), "digests"
    )
    digest_stats = digests.groupBy("sha").agg(
        min_by("file_id", struct("arrived_at", "file_id")).alias("first_file_id"),
        count("*").alias("copies"),
    )
    is_duplicate = (col("file_id") != col("first_file_id")).alias("is_repeat")
    matched_df = salted_lookup_join(digests, digest_stats, ["sha"], spread_by="file_id")
    return matched_df.select(
        "file_id", "first_file_id", "copies", is_duplicate, "byte_count"
    )


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived deliveries as numbered, repaired text lines, omitting the text of oversize lines."""
    with unpacked_deliveries(spark, data_dir) as input_path:
        lines = read_numbered_lines(spark, input_path)
    return lines.select(
        unpacked_id(col("source_file")).alias("file_id"),
        "line_number",
        "byte_length",
        "line_text",
    )


def audit_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's encoding issues, which the job otherwise repairs silently."""
    return audit_encoding(spread(read_table(spark, data_dir, "feed_files")))


def find_oversize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate oversize lines, which the job drops without a dead letter, so that providers can resend them."""
    return oversize_lines(read_table(spark, data_dir, "feed_files"))


def probe_oversize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate oversize lines in delivered files before a run, reading a few kilobytes per 10 MiB of normal data."""
    with unpacked_deliveries(spark, data_dir) as input_path:
        oversize_df = materialize(
            long_lines(build_inventory(spark, input_path), MAX_LINE_BYTES), "long-lines"
        )
    return oversize_df.select(
        unpacked_id(col("relative_path")).alias("file_id"), "byte_offset", "byte_length"
    )


def find_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate deliveries regardless of file name, so that their rows are not loaded twice."""
    return match_files_by_hash(read_table(spark, data_dir, "feed_files"))


def _ends_with(content: Column, byte: bytes) -> Column:
    return substring(content, -1, 1) == lit(byte)
