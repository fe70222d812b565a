"""Join the stored players back to their clubs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from feedmill.clubs.records import get_latest_stored_clubs, filter_with_club_id
from feedmill.clubs.tables import read_table
from feedmill.functions.text import is_non_empty, parse_small_integer
from feedmill.operators.as_of import as_of_join
from feedmill.operators.newest import get_latest_per_key

_RUN_CLUB_KEY = ["run_id", "club_id"]


def join_players_to_clubs(players: DataFrame, clubs: DataFrame) -> DataFrame:
    """As-of join each player row to the latest club row loaded at or before the player's load time."""
    club_cols = ["club_name", "championship", "state_code"]
    versions = filter_with_club_id(clubs).select(
        "club_id", "loaded_at", col("row_id").alias("club_row_id"), *club_cols
    )
    player_rows = players.select("row_id", "club_id", "player_id", "loaded_at")
    return as_of_join(
        player_rows, versions, "club_id", "loaded_at", "row_id", "club_row_id"
    ).drop("loaded_at")


def summarize_squads(clubs: DataFrame, players: DataFrame) -> DataFrame:
    """Compute squad size, total goals and mean age for each club's latest run, after deduplicating players."""
    numeric_cols = [
        parse_small_integer(col(name)).alias(name) for name in ("age", "goals")
    ]
    player_rows = players.filter(is_non_empty(col("player_id"))).select(
        *_RUN_CLUB_KEY, "player_id", "row_id", *numeric_cols
    )
    squads = (
        get_latest_per_key(player_rows, [*_RUN_CLUB_KEY, "player_id"], ["row_id"])
        .groupBy(*_RUN_CLUB_KEY)
        .agg(
            count("*").alias("player_count"),
            F.sum("goals").alias("total_goals"),
            avg("age").alias("mean_age"),
        )
    )
    summaries = get_latest_stored_clubs(clubs, ["run_id", "club_name"]).join(
        squads, _RUN_CLUB_KEY, "left"
    )
    count_cols = ["player_count", "total_goals"]
    return summaries.select(
        "club_id", "run_id", "club_name", *count_cols, "mean_age"
    ).fillna(0, count_cols)


def players_with_club_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored player row with its club's name, championship and state as of the row's load time."""
    players, clubs = (
        read_table(spark, data_dir, name) for name in ("legacy_players", "legacy_clubs")
    )
    return join_players_to_clubs(players, clubs)


def squad_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every stored club's latest exported squad."""
    return summarize_squads(
        read_table(spark, data_dir, "legacy_clubs"),
        read_table(spark, data_dir, "legacy_players"),
    )
