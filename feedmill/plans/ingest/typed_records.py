"""Parse raw lines into typed, nested club records, and flatten records that arrive already typed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, struct, transform, when

from feedmill.clubs.feed import get_club_value
from feedmill.clubs.records import (
    TYPED_CLUBS,
    TYPED_PLAYERS,
    accepted,
    explode_players,
    project_records,
    squad_size,
)
from feedmill.clubs.tables import read_messages, read_records, read_table
from feedmill.functions.json_values import (
    array_elements,
    integer_value,
    object_elements,
    string_value,
)
from feedmill.functions.text import or_empty
from feedmill.operators.classify import parse_records
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder

# Maps each JSON key to its column name and a parser that returns null unless the value has the declared type.
TypeSpec = dict[str, tuple[str, Callable[[Column], Column]]]

PLAYER_TYPES: TypeSpec = {
    "player_id": ("player_id", string_value),
    "name": ("player_name", string_value),
    "age": ("age", integer_value),
    "goals": ("goals", integer_value),
    "debut_date": ("debut_date", string_value),
    "position": ("player_position", string_value),
    "shirt_number": ("shirt_number", integer_value),
    "nationality": ("nationality", string_value),
    "market_value": ("market_value", integer_value),
}


def _typed_fields(json_object: Column, type_spec: TypeSpec) -> list[Column]:
    return [
        parse(json_object[key]).alias(name) for key, (name, parse) in type_spec.items()
    ]


def _typed_colors(value: Column) -> Column:
    return transform(array_elements(value), string_value)


def _typed_players(value: Column) -> Column:
    def parse_player(player: Column) -> Column:
        return when(player.isNotNull(), struct(*_typed_fields(player, PLAYER_TYPES)))

    return transform(object_elements(value, PLAYER_TYPES), parse_player)


CLUB_TYPES: TypeSpec = {
    "club_id": ("club_id", string_value),
    "name": ("club_name", string_value),
    "championship": ("championship", string_value),
    "founding_date": ("founding_date", string_value),
    "city": ("city", string_value),
    "state": ("state_code", string_value),
    "country": ("country", string_value),
    "stadium": ("stadium", string_value),
    "president": ("president", string_value),
    "nickname": ("nickname", string_value),
    "colors": ("colors", _typed_colors),
    "titles": ("titles", integer_value),
    "players": ("players", _typed_players),
}


def typed_clubs(lines: DataFrame, *passthrough: str) -> DataFrame:
    """Parse records using the declared types. A mistyped value becomes null and its key is listed in ``mistyped_keys``."""
    typed = parse_records(lines, CLUB_TYPES).select(
        *passthrough, "record", *_typed_fields(col("record"), CLUB_TYPES)
    )
    mistyped_keys = [
        when(col(name).isNull() & get_club_value(key).isNotNull(), key)
        for key, (name, _) in sorted(CLUB_TYPES.items())
    ]
    return typed.withColumn("mistyped_keys", concat_ws(",", *mistyped_keys)).drop(
        "record"
    )


def flatten_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish club and player tables from the in-scope typed records, and return the clubs with their squad sizes."""
    accepted_records = accepted(records)
    clubs = project_records(
        accepted_records,
        TYPED_CLUBS,
        "record_id",
        squad_size().cast("bigint").alias("player_rows"),
    )
    with Publication(records.sparkSession, output_dir).new_run() as folder:
        project_records(accepted_records, TYPED_PLAYERS).write.parquet(
            f"{folder}/players"
        )
        return store(
            clubs.select("record_id", *TYPED_CLUBS.columns, "player_rows"),
            f"{folder}/clubs",
        )


def parse_typed_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all received club lines as a typed, nested table, and summarize each record and its mistyped keys."""
    clubs = store(
        typed_clubs(read_messages(spark, data_dir), "message_id"),
        work_folder(spark, "typed-clubs"),
    )
    array_sizes = array_size("colors").alias("color_count"), array_size(
        "players"
    ).alias("player_count")
    return clubs.select(
        "message_id", "club_id", "club_name", "titles", *array_sizes, "mistyped_keys"
    )


def normalize_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the already typed records into club and player tables."""
    records = read_records(spark, data_dir, TYPED_PLAYERS.keys(from_child=True))
    return flatten_records(records, work_folder(spark, "flattened"))


def unnest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode typed records into one row per player, including the club id, array index and fields the CSV omits."""
    records = read_table(spark, data_dir, "club_records")
    players = explode_players(
        records, "record_id", or_empty(col("club_id")).alias("club_id")
    )
    return players.select(
        "record_id",
        "player_index",
        "club_id",
        *(name for name, _ in PLAYER_TYPES.values()),
    )
