"""Streams over typed club records: the table of current clubs, and clubs that were never seen before."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.clubs.feed import CLUBS, is_in_scope
from feedmill.clubs.records import (
    RECORD_ORDER,
    TYPED_CLUBS,
    accepted,
    project_records,
    with_record_time,
    filter_with_club_id,
)
from feedmill.clubs.tables import read_table
from feedmill.functions.text import is_non_empty
from feedmill.sources.publication import Publication
from feedmill.streaming.merging import OrderedMerge, MergingTable
from feedmill.streaming.table import replay


def current_clubs_table(records: DataFrame, folder: str) -> MergingTable:
    """Build a table that upserts each club's latest record with a championship, ignoring older and replayed records.

    An out-of-scope record is kept as a tombstone (``removed``), so a late-arriving older one cannot restore the club.
    """
    eligible = with_record_time(filter_with_club_id(records)).filter(
        is_non_empty(col("championship"))
    )
    clubs = project_records(eligible, TYPED_CLUBS, *RECORD_ORDER).select(
        *CLUBS.columns, "record_id", "as_of"
    )
    keep_latest = OrderedMerge(("club_id",), RECORD_ORDER, greatest=True)
    return MergingTable(
        clubs.withColumn("removed", ~is_in_scope(col("championship"))),
        folder,
        merge=keep_latest,
    )


def read_current_clubs(table: MergingTable) -> DataFrame:
    """Return the clubs that are in scope as of the last committed batch."""
    return table.read().filter(~col("removed")).drop("removed")


def new_clubs_table(
    records: DataFrame, folder: str, known_clubs: DataFrame
) -> MergingTable:
    """Build a table of the first in-scope record for each club that is not in the static ``known_clubs`` table.

    The distinct known IDs are written once, alongside the table. Each task deduplicates its records by club before
    the anti join against those IDs, so a hot key cannot skew the join.
    """
    known = Publication(records.sparkSession, f"{folder}/known")
    known_ids = (
        known.table()
        if known.current()
        else known.replace_table(known_clubs.select("club_id").distinct())
    )
    candidates = filter_with_club_id(accepted(records)).withColumnRenamed(
        "received_at", "first_received_at"
    )
    return MergingTable(
        candidates.select(
            "club_id", "record_id", "first_received_at", "provider", "club_name"
        ),
        folder,
        merge=OrderedMerge(
            ("club_id",), ("first_received_at", "record_id"), greatest=False
        ),
        admit=lambda clubs: clubs.join(known_ids, "club_id", "left_anti"),
    )


def stream_current_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all typed records, with one restart, and return the final table of in-scope clubs."""
    records = read_table(spark, data_dir, "club_records").drop("players")
    return read_current_clubs(replay(records, "record_id", current_clubs_table))


def stream_new_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all typed records, with one restart, and return the in-scope clubs that are not in ``legacy_clubs``."""
    records = read_table(spark, data_dir, "club_records").drop("players")
    table_factory = partial(
        new_clubs_table, known_clubs=read_table(spark, data_dir, "legacy_clubs")
    )
    return replay(records, "record_id", table_factory).read()
