"""Streaming jobs that normalize, quarantine and deduplicate individual lines delivered at least once, in any order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length, sha2

from feedmill.clubs.feed import CLUB_FEED, PLAYERS
from feedmill.clubs.tables import to_message_lines, read_table
from feedmill.functions.text import or_empty
from feedmill.operators.classify import classify_lines
from feedmill.operators.feed import Feed, dead_letters, process_lines
from feedmill.streaming.outputs import feed_outputs, select_output, build_outputs_table
from feedmill.streaming.table import StreamTable, replay

_LINE_DEDUP_KEY = ["provider", "delivery_id", "line_number", "line_sha256"]


def normalized_tables(
    messages: DataFrame, folder: str, feed: Feed = CLUB_FEED
) -> StreamTable:
    """Build a table of club and player rows from a message stream, committed atomically to avoid orphaned players."""
    return build_outputs_table(
        process_lines(to_message_lines(messages), feed),
        feed_outputs(feed),
        ["message_id"],
        folder,
    )


def quarantine_table(messages: DataFrame, folder: str) -> StreamTable:
    """Build the dead-letter table for a message stream. Only masked text is stored."""
    quarantined = dead_letters(
        classify_lines(to_message_lines(messages)),
        "message_id",
        "provider",
        "delivery_id",
    )
    return StreamTable(quarantined, folder)


def distinct_lines_table(messages: DataFrame, folder: str) -> StreamTable:
    """Build a table of deduplicated lines, dropping replays and retries no matter how late they arrive.

    The state store holds each line's digest, not its text. There is no watermark, as duplicates may arrive at any time.
    """
    fingerprint = {
        "line_sha256": or_empty(sha2("raw_line", 256)),
        "byte_length": coalesce(octet_length("raw_line"), lit(0)).cast("bigint"),
    }
    lines = messages.withColumns(fingerprint).select(
        *_LINE_DEDUP_KEY, "byte_length", "raw_line"
    )
    return StreamTable(
        lines.mapInArrow(_deduplicate_within_batch, lines.schema).dropDuplicates(
            _LINE_DEDUP_KEY
        ),
        folder,
    )


def stream_normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines into club and player tables, with one restart, and return the stored players."""
    table = replay(
        read_table(spark, data_dir, "feed_lines"), "message_id", normalized_tables
    )
    return select_output(table.read(), PLAYERS.name, ["message_id"]).withColumnRenamed(
        "child_index", "player_index"
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and return the quarantined rows."""
    return replay(
        read_table(spark, data_dir, "feed_lines"), "message_id", quarantine_table
    ).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and return the fingerprint of each distinct line stored."""
    return (
        replay(
            read_table(spark, data_dir, "feed_lines"),
            "message_id",
            distinct_lines_table,
        )
        .read()
        .drop("raw_line")
    )


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming dedup has no map-side step, so a retry storm would overload one task."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(_LINE_DEDUP_KEY)).append_column(
            "row", pa.arange(0, batch.num_rows)
        )
        first_rows = indexed_keys.group_by(
            _LINE_DEDUP_KEY, use_threads=False
        ).aggregate([("row", "min")])
        yield batch.take(first_rows["row_min"].combine_chunks())
