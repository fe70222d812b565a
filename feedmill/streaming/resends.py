"""Match rejected lines to later valid lines for the same club, so only unresolved rejects need follow-up.

A watermark cannot be used, because a resend may be arbitrarily late or even arrive before its reject. Instead, the
stream only logs a few columns per line, and the stored rejects table is updated after each run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from feedmill.clubs.feed import get_club_value
from feedmill.clubs.tables import to_message_lines, read_table
from feedmill.functions.json_values import string_value
from feedmill.functions.text import empty_to_null, is_non_empty
from feedmill.operators.classify import DEAD_LETTER_STATUSES, classify_lines, has_status
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.split_window import SplitWindow
from feedmill.sources.workspace import materialize, working_data
from feedmill.streaming.table import GENERATION, SnapshotTable, replay

UNIDENTIFIED = "unidentified"
OPEN = "open"
RESENT = "resent"

_CLUB_ID_PATTERN = r"""["']club_id["'] *+: *+["']([^"'\\]++)["']"""
_CLUB_KEY = ["provider", "club_id"]
_LINE_COLUMNS = ["message_id", *_CLUB_KEY, "received_at"]
# Valid lines sort first on timestamp ties, so the next valid line after a reject is strictly later.
_TIMELINE_WINDOW = SplitWindow("club", ("received_at", "is_reject", "message_id"))


@dataclass(frozen=True)
class RejectTable(SnapshotTable):
    """Stores one row per rejected message, with the ``club_id`` extracted from its masked text and its ``resolution``.

    The resolution is unidentified if there is no club id, resent if the provider has a strictly later valid line with
    that id, and open otherwise. The earliest such line supplies ``resend_message_id`` and ``resent_at``, with ties broken
    by lowest message id. The result is independent of batch boundaries, arrival order and duplicate messages.
    """

    def catch_up(self) -> None:
        """Process all new data since the last run, then publish the updated rejects."""
        super().catch_up()
        snapshots = self.snapshots()
        snapshot_generation = snapshots.current_number()
        if not (snapshot_generation and self.newer_than(snapshot_generation).isEmpty()):
            with working_data(self.stream.sparkSession):
                snapshots.replace_table(self._revised(snapshot_generation))

    def read(self) -> DataFrame:
        """Return the rejects as of the last completed :meth:`catch_up`."""
        return self.snapshots().table()

    def _revised(self, snapshot_generation: int) -> DataFrame:
        """Compute the updated rejects incrementally.

        Only clubs with a new reject need their historical valid lines; other clubs were already matched against theirs.
        """
        log = self.newer_than(0).withColumn(
            "is_new", col(GENERATION) > snapshot_generation
        )
        rejects = log.filter("is_reject AND is_new").select(*_LINE_COLUMNS, "is_new")
        if snapshot_generation:
            resend = when(
                col("resolution") == RESENT, struct("resent_at", "resend_message_id")
            ).alias("resend")
            previous = self.read().select(*_LINE_COLUMNS, resend)
            rejects = rejects.union(previous.select(*_LINE_COLUMNS, lit(False)))

        clubs = materialize(
            rejects.groupBy(*_CLUB_KEY).agg(F.max("is_new").alias("has_new_reject")),
            "clubs",
        )
        valid_lines = salted_lookup_join(
            log.filter("NOT is_reject"),
            clubs,
            _CLUB_KEY,
            spread_by="message_id",
            how="inner",
        )
        matched = _with_next_valid_line(
            rejects, valid_lines.filter("is_new OR has_new_reject")
        )
        earliest = (
            (matched.union(previous) if snapshot_generation else matched)
            .groupBy(*_LINE_COLUMNS)
            .agg(F.min("resend").alias("resend"))
        )
        resolution = (
            when(isnull("club_id"), UNIDENTIFIED)
            .when(isnull("resend"), OPEN)
            .otherwise(RESENT)
        )
        return earliest.select(
            *_LINE_COLUMNS,
            resolution.alias("resolution"),
            "resend.resend_message_id",
            "resend.resent_at"
        )


def rejects_table(messages: DataFrame, folder: str) -> RejectTable:
    """Build a table that tracks the malformed and non-object lines of a message stream without storing their text."""
    lines = classify_lines(to_message_lines(messages), keys=["club_id"])
    club_id = coalesce(
        empty_to_null(regexp_extract("payload", _CLUB_ID_PATTERN, 1)),
        string_value(get_club_value("club_id")),
    )
    log = lines.withColumn("club_id", club_id).select(
        *_LINE_COLUMNS, has_status(*DEAD_LETTER_STATUSES).alias("is_reject")
    )
    return RejectTable(
        log.filter(col("is_reject") | is_non_empty(col("club_id"))), folder
    )


def stream_resolve_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all received lines, with one restart, and report whether each rejected line's club was resent."""
    return (
        replay(read_table(spark, data_dir, "feed_lines"), "message_id", rejects_table)
        .read()
        .drop("received_at")
    )


def _with_next_valid_line(rejects: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Attach the club's next valid line to each reject, using one sorted timeline to avoid a many-to-many join."""
    lines = rejects.select(*_LINE_COLUMNS, lit(True).alias("is_reject")).union(
        valid_lines.select(*_LINE_COLUMNS, lit(False))
    )
    timeline = _TIMELINE_WINDOW.split(
        lines.distinct().withColumn("club", struct(*_CLUB_KEY))
    )
    resend = struct(
        col("received_at").alias("resent_at"),
        col("message_id").alias("resend_message_id"),
    )
    matched = _TIMELINE_WINDOW.with_next(
        timeline, "resend", when(~col("is_reject"), resend)
    )
    return matched.filter("is_reject").select(*_LINE_COLUMNS, "resend")
