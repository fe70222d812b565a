"""Primary key and referential integrity checks for stored outputs, since the job enforces no key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from feedmill.clubs.feed import CLUB_DETAIL_COLUMNS, CLUBS
from feedmill.clubs.records import fill_null_cells, filter_with_club_id
from feedmill.clubs.tables import read_table
from feedmill.functions.text import is_non_empty
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize

_RUN_CLUB_KEY = ["run_id", "club_id"]


def find_key_conflicts(clubs: DataFrame) -> DataFrame:
    """Find club IDs that are empty or duplicated within a run, and list the columns in which their rows differ."""
    variants = (
        clubs.select("run_id", *fill_null_cells(CLUBS.columns))
        .groupBy("run_id", *CLUBS.columns)
        .count()
    )
    differing_cols = [
        when(F.min(name) != F.max(name), name) for name in CLUB_DETAIL_COLUMNS
    ]
    key_stats = variants.groupBy(*_RUN_CLUB_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("variant_count"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    is_missing_id = col("club_id") == ""
    finding = (
        when(is_missing_id, "missing_id")
        .when(col("variant_count") == 1, "repeated")
        .otherwise("conflict")
    )
    return key_stats.filter(is_missing_id | (col("row_count") > 1)).withColumn(
        "finding", finding
    )


def classify_orphan_players(players: DataFrame, clubs: DataFrame) -> DataFrame:
    """Classify players with no matching club in the same run as ``missing_id``, ``other_run`` or ``unknown_club``."""
    columns = ["row_id", "run_id", "club_id", "player_id"]
    club_keys = filter_with_club_id(clubs).select(*_RUN_CLUB_KEY).distinct()
    unmatched = salted_lookup_join(
        players.select(*columns),
        club_keys,
        _RUN_CLUB_KEY,
        spread_by="row_id",
        how="left_anti",
    )
    known_clubs = club_keys.select("club_id").distinct().withColumn("known", lit(True))
    orphans = salted_lookup_join(
        materialize(unmatched, "orphans"), known_clubs, ["club_id"], spread_by="row_id"
    )
    finding = when(~is_non_empty(col("club_id")), "missing_id").when(
        col("known"), "other_run"
    )
    return orphans.select(*columns, finding.otherwise("unknown_club").alias("finding"))


def find_club_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting rows in each run's stored clubs."""
    return find_key_conflicts(read_table(spark, data_dir, "legacy_clubs"))


def find_orphan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the stored players and clubs."""
    return classify_orphan_players(
        read_table(spark, data_dir, "legacy_players"),
        read_table(spark, data_dir, "legacy_clubs"),
    )
