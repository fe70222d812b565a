"""Backfill stored tables with missing column values, additional championships and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from feedmill.clubs.feed import CHAMPIONSHIPS, build_club_feed, get_club_value
from feedmill.clubs.records import get_latest_records, record_time, squad_size
from feedmill.clubs.tables import split_delivery_lines, read_table
from feedmill.functions.dates import iso_date
from feedmill.functions.json_values import string_value
from feedmill.functions.text import is_non_empty, normalize_label, or_empty
from feedmill.operators.classify import ACCEPTED, has_status
from feedmill.operators.evaluate import evaluate_once, persisted
from feedmill.operators.feed import process_lines
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.mapping import explode_output
from feedmill.sources.parquet import append_new, store
from feedmill.sources.workspace import work_folder

ADDED_CHAMPIONSHIPS = ("SERIE C",)
SECOND_LOAD_FROM = "2025-03-01 00:00:00"


def fill_founding_dates(clubs: DataFrame, records: DataFrame) -> DataFrame:
    """Fill each empty founding date from the club's latest record with a valid date. Other values are unchanged.

    Adds ``outcome`` (kept, filled or unknown) and, for filled rows, ``source_record_id``.
    """
    dated_records = evaluate_once(
        records, "known_date", iso_date(col("founding_date"))
    ).filter(col("known_date") != "")
    joined = salted_lookup_join(
        clubs,
        get_latest_records(dated_records, ["known_date"]),
        ["club_id"],
        spread_by="row_id",
    )
    has_date = is_non_empty(col("founding_date"))
    updates = {
        "founding_date": when(has_date, col("founding_date")).otherwise(
            or_empty(col("known_date"))
        ),
        "outcome": when(has_date, "kept")
        .when(col("known_date").isNotNull(), "filled")
        .otherwise("unknown"),
        "source_record_id": when(~has_date, col("record_id")),
    }
    return joined.withColumns(updates).select(
        *clubs.columns, "outcome", "source_record_id"
    )


def load_leagues(
    files: DataFrame, leagues: Sequence[str], output_dir: str
) -> list[DataFrame]:
    """Append the given leagues to the clubs and players tables, partitioned by league, and return both tables.

    The load is idempotent: existing rows are skipped. Partitions of other leagues are neither read nor modified.
    """
    feed = build_club_feed(leagues)
    line_key = ["file_id", "line_number"]
    league = normalize_label(string_value(get_club_value("championship")))
    with persisted(
        process_lines(split_delivery_lines(files), feed, league=league).filter(
            has_status(ACCEPTED)
        )
    ) as accepted:
        return [
            append_new(
                explode_output(accepted, output, *line_key, "league"),
                f"{output_dir}/{output.name}",
                partition="league",
                identity=[*line_key, "child_index"] if output.per_child else line_key,
                touched=[normalize_label(lit(name)) for name in leagues],
            )
            for output in feed.outputs
        ]


def load_increment(records: DataFrame, load_number: int, path: str) -> DataFrame:
    """Append new records to their event-date partitions, however late they arrive, and return the full table."""
    batch = records.withColumns(
        {"record_day": record_time().cast("date"), "load_number": lit(load_number)}
    )
    return append_new(
        batch.dropDuplicates(["record_day", "record_id"]),
        path,
        "record_day",
        ["record_id"],
    )


def backfill_founding_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy clubs with the founding dates that their mapping missed, and return each row's outcome."""
    clubs, records = (
        read_table(spark, data_dir, name) for name in ("legacy_clubs", "club_records")
    )
    backfilled = store(
        fill_founding_dates(clubs, records), work_folder(spark, "repaired-clubs")
    )
    return backfilled.select(
        "row_id", "club_id", "founding_date", "outcome", "source_record_id"
    )


def backfill_widened_allowlist(
    spark: SparkSession,
    data_dir: str,
    added_leagues: Sequence[str] = ADDED_CHAMPIONSHIPS,
) -> DataFrame:
    """Load the archived deliveries, backfill the added leagues, retry the backfill, and count rows per league."""
    files = read_table(spark, data_dir, "feed_files")
    output_dir = work_folder(spark, "leagues")
    load_leagues(files, CHAMPIONSHIPS, output_dir)
    load_leagues(files, added_leagues, output_dir)
    clubs, players = load_leagues(files, added_leagues, output_dir)
    club_counts = clubs.groupBy("league").agg(count("*").alias("club_rows"))
    player_counts = players.groupBy("league").agg(count("*").alias("player_rows"))
    counts = club_counts.join(player_counts, "league", "left").fillna(0)
    return counts.withColumn("backfilled", col("league").isin(*added_leagues))


def load_late_records(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the typed records in two batches split by ``received_at``, retry the second, and count records per day."""
    records = read_table(spark, data_dir, "club_records")
    path = work_folder(spark, "records-by-day")
    is_second_load = col("received_at") >= lit(second_load_from).cast("timestamp_ntz")
    load_increment(records.filter(~is_second_load), 1, path)
    load_increment(records.filter(is_second_load), 2, path)
    table = load_increment(records.filter(is_second_load), 2, path)
    return table.groupBy("record_day").agg(
        count("*").alias("record_count"),
        count_if(col("load_number") == 2).alias("second_load_records"),
        F.sum(squad_size()).alias("player_count"),
    )
