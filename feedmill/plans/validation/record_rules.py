"""Additional club-level and player-level validation rules for typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from feedmill.clubs.records import TYPED_RULES, explode_players, squad_size
from feedmill.clubs.tables import read_records, read_table
from feedmill.functions.dates import parse_date
from feedmill.functions.text import is_non_empty
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.rules import Rule, first_failure_reason
from feedmill.sources.parquet import store
from feedmill.sources.workspace import work_folder

AGE_RANGE = (16, 40)


def _no_debut_before_founding(club: Column) -> Column:
    first_debut = array_min(
        transform(club["players"]["debut_date"], lambda debut: parse_date(debut))
    )
    return coalesce(first_debut >= parse_date(club["founding_date"]), lit(True))


DEBUT_RULE = Rule("DEBUT_BEFORE_FOUNDING", _no_debut_before_founding)

# These rules can reference the duplicate flags id_is_repeat and shirt_is_repeat as well as the player's fields.
PLAYER_RULES = (
    Rule("PLAYER_ID_MISSING", lambda player: is_non_empty(player["player_id"])),
    Rule("PLAYER_ID_REPEATED", lambda player: ~player["id_is_repeat"]),
    Rule(
        "AGE_OUT_OF_RANGE",
        lambda player: player["age"].isNull() | player["age"].between(*AGE_RANGE),
    ),
    Rule("SHIRT_REPEATED", lambda player: ~player["shirt_is_repeat"]),
)


def validate_clubs(records: DataFrame, extra_rules: Sequence[Rule]) -> DataFrame:
    """Apply the championship rules followed by ``extra_rules``. ``kept_players`` is 0 for a club that fails."""
    reason = first_failure_reason(
        struct(*records.columns), [*TYPED_RULES, *extra_rules]
    )
    kept_players = (
        when(col("reason").isNull(), squad_size())
        .otherwise(0)
        .cast("bigint")
        .alias("kept_players")
    )
    return evaluate_once(records, "reason", reason).select(
        "record_id", "club_id", "reason", kept_players
    )


def sort_out_players(
    records: DataFrame, path: str, rules: Sequence[Rule] = PLAYER_RULES
) -> DataFrame:
    """Store the players of all distinct records under ``verdict=passed`` or ``verdict=quarantined``, with the reason.

    Both halves are one write, so neither exists without the other. The windows stay inside one record and reuse the
    shuffle that removed the replayed records.
    """

    def is_duplicate(field: str) -> Column:
        window = Window.partitionBy("record_id", field).orderBy("player_index")
        return col(field).isNotNull() & (row_number().over(window) > 1)

    distinct_records = records.select("record_id", "club_id", "players").dropDuplicates(
        ["record_id"]
    )
    players = explode_players(distinct_records, "record_id", "club_id")
    flagged = players.withColumns(
        {
            "id_is_repeat": is_duplicate("player_id"),
            "shirt_is_repeat": is_duplicate("shirt_number"),
        }
    )
    validated = flagged.select(
        *players.columns,
        first_failure_reason(struct(*flagged.columns), rules).alias("reason")
    )
    verdict = when(col("reason").isNull(), "passed").otherwise("quarantined")
    return store(
        validated.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )


def apply_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all typed records with one additional rule: no player may debut before the club was founded."""
    return validate_clubs(
        read_records(spark, data_dir, player_fields=["debut_date"]), [DEBUT_RULE]
    )


def validate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return players with a missing or duplicate id, an out-of-range age or a duplicate shirt number."""
    players = sort_out_players(
        read_table(spark, data_dir, "club_records"), work_folder(spark, "players")
    )
    quarantined = players.filter(col("verdict") == "quarantined")
    return quarantined.select(
        "record_id", "player_index", "club_id", "player_id", "reason"
    )
