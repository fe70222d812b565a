"""Change history: club versions (SCD Type 2) and player transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct

from feedmill.clubs.records import RECORD_ORDER, with_record_time, filter_with_club_id
from feedmill.clubs.tables import read_table
from feedmill.functions.text import is_non_empty, normalize_label
from feedmill.operators.newest import get_latest_per_key
from feedmill.operators.split_window import SplitWindow
from feedmill.sources.parquet import store
from feedmill.sources.workspace import materialize, work_folder


def build_club_versions(records: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per version of a club's name, championship, stadium and president."""
    championship = normalize_label(col("championship")).alias("championship")
    tracked_state = struct("club_name", championship, "stadium", "president").alias(
        "state"
    )
    club_window = SplitWindow("club_id", ("as_of",))
    changes = _detect_state_changes(
        with_record_time(filter_with_club_id(records)).select(
            "club_id", *RECORD_ORDER, tracked_state
        ),
        club_window,
    )
    versions = club_window.with_next(
        club_window.with_row_number(changes, "version_number"), "valid_to", col("as_of")
    )
    return versions.select(
        "club_id",
        "version_number",
        col("as_of").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def detect_transfers(records: DataFrame) -> DataFrame:
    """Return one row each time a player's club differs from the club in their previous record."""
    player_id = explode("players.player_id").alias("player_id")
    observations = with_record_time(filter_with_club_id(records)).select(
        player_id, *RECORD_ORDER, col("club_id").alias("state")
    )
    player_window = SplitWindow("player_id", ("as_of",))
    changes = _detect_state_changes(
        observations.filter(is_non_empty(col("player_id"))), player_window
    )
    return player_window.with_row_number(
        changes.filter(col("before").isNotNull()), "move_number"
    ).select(
        "player_id",
        "move_number",
        col("before.state").alias("from_club_id"),
        col("state").alias("to_club_id"),
        col("before.as_of").alias("last_seen_at"),
        col("as_of").alias("first_seen_at"),
    )


def club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every club in the typed records, with the validity period of each version."""
    return store(
        build_club_versions(read_table(spark, data_dir, "club_records")),
        work_folder(spark, "history"),
    )


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive player transfers between clubs from the successive squad lists in the typed records."""
    return detect_transfers(read_table(spark, data_dir, "club_records"))


def _detect_state_changes(observations: DataFrame, window: SplitWindow) -> DataFrame:
    """Return each key's first observation and those whose ``state`` differs from the previous one (``before``).

    Observations with the same key and timestamp are deduplicated, keeping the highest ``record_id``.
    """
    deduplicated = window.split(
        get_latest_per_key(observations, [window.key, "as_of"], ["record_id"])
    )
    lagged = window.with_previous(deduplicated, "before", struct("as_of", "state"))
    return materialize(
        lagged.filter(~col("state").eqNullSafe(col("before.state"))), "changes"
    )
