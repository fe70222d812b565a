"""Streaming provider monitors: run counters, hourly reject rates and upload sessions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    extract,
    lag,
    lit,
    make_dt_interval,
    minute,
    octet_length,
    zeroifnull,
)

from feedmill.clubs.feed import CLUB_FEED, PLAYERS_KEY, player_count
from feedmill.clubs.records import record_time
from feedmill.clubs.tables import to_message_lines, read_table
from feedmill.operators.classify import (
    ACCEPTED,
    INVALID_STATUSES,
    classify_lines,
    has_status,
)
from feedmill.operators.counters import line_counters
from feedmill.streaming.merging import MergingTable, AggregateMerge
from feedmill.streaming.table import replay

# Alert when an hour has at least this many lines and more than this fraction of them are invalid.
ALERT_MIN_LINES = 5
ALERT_SHARE = Fraction(1, 5)

# An inactivity gap longer than this starts a new session.
SESSION_GAP_MINUTES = 30

_SESSION_SUMS = ("line_count", "accepted_lines", "byte_count")


def counters_table(messages: DataFrame, folder: str) -> MergingTable:
    """Build a table of each provider's run counters and last received time, readable after every micro-batch."""
    increments = line_counters(player_count())
    del increments["erros_processamento"]
    agg_functions = dict.fromkeys(increments, "sum") | {"last_received_at": "max"}
    lines = classify_lines(to_message_lines(messages), CLUB_FEED.rules, [PLAYERS_KEY])
    metrics = lines.withColumns(
        increments | {"last_received_at": col("received_at")}
    ).select("provider", *agg_functions)
    return MergingTable(
        metrics, folder, merge=AggregateMerge(("provider",), agg_functions)
    )


def hourly_table(messages: DataFrame, folder: str) -> MergingTable:
    """Build a table of the invalid line rate and an alert flag per provider and event-time hour.

    There is no watermark: a late line updates the hour it was sent in, however old.
    """
    metrics = classify_lines(to_message_lines(messages)).select(
        "provider",
        _floor_to_time_slot(record_time(), 60).alias("window_start"),
        lit(1).cast("bigint").alias("line_count"),
        has_status(*INVALID_STATUSES).cast("bigint").alias("invalid_lines"),
    )
    line_count = col("line_count")
    invalid_count = col("invalid_lines")
    alert = (line_count >= ALERT_MIN_LINES) & (
        invalid_count * ALERT_SHARE.denominator > line_count * ALERT_SHARE.numerator
    )
    return MergingTable(
        metrics,
        folder,
        merge=AggregateMerge(
            ("provider", "window_start"), {"line_count": "sum", "invalid_lines": "sum"}
        ),
        present=lambda hourly: hourly.withColumns(
            {"invalid_share": invalid_count / line_count, "alert": alert}
        ),
    )


def sessions_table(messages: DataFrame, folder: str) -> MergingTable:
    """Build a table of provider activity in time slots as long as the session gap, for :func:`read_sessions` to merge.

    No gap within a slot can end a session, so each slot belongs to exactly one session. Writing Spark's built-in session
    windows to a table requires a watermark, which would drop late lines and withhold each provider's last session.
    """
    metrics = classify_lines(to_message_lines(messages), CLUB_FEED.rules).select(
        "provider",
        _floor_to_time_slot(col("received_at"), SESSION_GAP_MINUTES).alias("slot"),
        col("received_at").alias("first_at"),
        col("received_at").alias("last_at"),
        lit(1).cast("bigint").alias("line_count"),
        has_status(ACCEPTED).cast("bigint").alias("accepted_lines"),
        zeroifnull(octet_length("line_text")).cast("bigint").alias("byte_count"),
    )
    agg_functions = {"first_at": "min", "last_at": "max"} | dict.fromkeys(
        _SESSION_SUMS, "sum"
    )
    return MergingTable(
        metrics, folder, merge=AggregateMerge(("provider", "slot"), agg_functions)
    )


def read_sessions(table: MergingTable) -> DataFrame:
    """Return all sessions so far, including open ones. A late line may merge two sessions into one.

    The window runs over slots rather than lines: at most 48 rows per provider per day, regardless of volume.
    """
    provider_window = Window.partitionBy("provider").orderBy("slot")
    gap = make_dt_interval(mins=lit(SESSION_GAP_MINUTES))
    exceeds_gap = col("first_at") > lag("last_at").over(provider_window) + gap
    return (
        table.read()
        .withColumn("follows_pause", exceeds_gap)
        .withColumn("session", count_if("follows_pause").over(provider_window))
        .groupBy("provider", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            *(F.sum(name).alias(name) for name in _SESSION_SUMS),
        )
        .drop("session")
    )


def stream_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and return each provider's final counters."""
    return replay(
        read_table(spark, data_dir, "feed_lines"), "message_id", counters_table
    ).read()


def stream_hourly_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and return each provider's hourly invalid line rate."""
    return replay(
        read_table(spark, data_dir, "feed_lines"), "message_id", hourly_table
    ).read()


def stream_provider_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and return run-style metrics for each upload session."""
    return read_sessions(
        replay(read_table(spark, data_dir, "feed_lines"), "message_id", sessions_table)
    )


def _floor_to_time_slot(timestamp: Column, minutes: int) -> Column:
    """Floor a timezone-naive timestamp to a slot within its hour. ``date_trunc`` would apply the session time zone."""
    return timestamp - make_dt_interval(
        mins=minute(timestamp) % minutes, secs=extract(lit("second"), timestamp)
    )
