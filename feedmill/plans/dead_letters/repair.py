"""Recover club records by repairing lines that are almost valid JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from feedmill.clubs.feed import CLUB_FEED, PLAYERS_KEY, get_club_value, player_count
from feedmill.clubs.tables import read_messages
from feedmill.functions.cells import text_cell
from feedmill.functions.json_repair import propose_repairs
from feedmill.operators.classify import (
    MALFORMED,
    NO_SIZE_LIMIT,
    classify_lines,
    has_status,
)


def salvage(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per club recovered from a malformed line, flagged as ``repaired`` and listing its ``repairs``.

    ``repaired_line`` is strictly valid JSON that can be reprocessed, and ``status`` indicates whether it would be
    accepted. A ``cut_off`` record is missing everything after the truncation point. Only malformed lines are sent to
    Python. A line truncated at the start may still contain player objects, which are not treated as clubs.
    """
    malformed = classify_lines(lines).filter(has_status(MALFORMED))
    proposals = posexplode(propose_repairs(col("line_text"))).alias(
        "record_index", "proposal"
    )
    repaired = malformed.select(*keep_cols, proposals).select(
        *keep_cols, "record_index", "proposal.*"
    )
    keys = ["club_id", "name", "championship", PLAYERS_KEY, "player_id"]
    has_value = {key: get_club_value(key).isNotNull() for key in keys}
    is_club = has_value["championship"] | (
        has_value["club_id"] & ~has_value["player_id"]
    )
    clubs = classify_lines(repaired, CLUB_FEED.rules, keys, NO_SIZE_LIMIT).filter(
        is_club
    )
    return clubs.select(
        *keep_cols,
        "record_index",
        lit(True).alias("repaired"),
        "repairs",
        "status",
        text_cell(get_club_value("club_id")).alias("club_id"),
        text_cell(get_club_value("name")).alias("club_name"),
        text_cell(get_club_value("championship")).alias("championship"),
        player_count().alias("player_count"),
        col("line_text").alias("repaired_line"),
    )


def repair_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover clubs from lines that are truncated, single-quoted, prefixed, concatenated or otherwise nearly valid."""
    return salvage(read_messages(spark, data_dir), "message_id", "provider")
