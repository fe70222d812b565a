"""Build current-state snapshots of clubs and players from updated, late-arriving and duplicate records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, desc, row_number

from feedmill.clubs.records import (
    RECORD_ORDER,
    accepted,
    get_latest_player_entries,
    get_latest_records,
    squad_size,
    with_record_time,
    filter_with_club_id,
)
from feedmill.clubs.tables import read_records, read_table
from feedmill.functions.dates import parse_date
from feedmill.functions.text import empty_to_null, normalize_label, or_empty
from feedmill.operators.newest import newest_value

TOP_SCORERS = 10


def build_latest_snapshot(records_df: DataFrame) -> DataFrame:
    """Return each club's latest record as is, with its squad size and the club's distinct record count."""
    detail_cols = [
        "provider",
        "club_name",
        "championship",
        "city",
        "stadium",
        "president",
        "titles",
    ]
    latest_df = get_latest_records(
        records_df, [*detail_cols, squad_size().alias("player_count")]
    )
    # Aggregate separately so that the distinct count shuffles only the ids.
    counts_df = (
        filter_with_club_id(records_df)
        .groupBy("club_id")
        .agg(count_distinct("record_id").alias("record_count"))
    )
    snapshot_df = latest_df.join(counts_df, "club_id")
    return snapshot_df.select(
        "club_id", "record_id", "as_of", *detail_cols, "player_count", "record_count"
    )


def build_golden_records(records_df: DataFrame) -> DataFrame:
    """Return one row per club with the latest valid value of each field, so partial records never erase data."""
    cleaned_cols = {
        "club_name": empty_to_null(col("club_name")),
        "founding_date": parse_date(col("founding_date")).cast("string"),
        **{
            name: empty_to_null(col(name))
            for name in ("city", "state_code", "stadium", "president", "nickname")
        },
        "titles": col("titles"),
    }
    cleaned_df = with_record_time(filter_with_club_id(records_df)).withColumns(
        cleaned_cols
    )
    return cleaned_df.groupBy("club_id").agg(
        *(newest_value(col(name), RECORD_ORDER).alias(name) for name in cleaned_cols),
        count_distinct("provider").alias("provider_count"),
    )


def get_top_scorers(records_df: DataFrame, top_n: int = TOP_SCORERS) -> DataFrame:
    """Return the ``top_n`` scorers per in-scope championship and state, using each player's latest entry.

    Spark keeps only the top rows of each group per task before shuffling them for the ranking.
    """
    players_df = get_latest_player_entries(
        records_df, ["club_id", "championship", "state_code"], ["player_name", "goals"]
    )
    group_keys = {
        "league": normalize_label(col("championship")),
        "state_code": or_empty(col("state_code")),
    }
    scorers_df = (
        accepted(players_df).filter(col("goals").isNotNull()).withColumns(group_keys)
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("goals"), "player_id")
    )
    ranked_df = scorers_df.select(
        *group_keys, rank.alias("place"), "player_id", "player_name", "club_id", "goals"
    )
    return ranked_df.filter(col("place") <= top_n)


def latest_club_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed records, keeping the latest for each club."""
    return build_latest_snapshot(read_records(spark, data_dir, player_fields=["age"]))


def golden_club_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all providers' partial records into one row per club."""
    return build_golden_records(read_table(spark, data_dir, "club_records"))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorers per in-scope championship and state, counting each player once."""
    return get_top_scorers(
        read_records(
            spark, data_dir, player_fields=["player_id", "player_name", "goals"]
        )
    )
