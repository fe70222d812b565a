"""Rebuild a nested feed from flat club and player rows, to reprocess runs whose input is no longer available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    to_json,
)

from feedmill.clubs.feed import CLUBS, PLAYERS
from feedmill.clubs.records import filter_with_club_id
from feedmill.clubs.tables import read_table
from feedmill.functions.text import empty_to_null
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.mapping import Field
from feedmill.operators.newest import get_latest_per_key
from feedmill.sources.filesystem import escape_glob
from feedmill.sources.workspace import work_folder

_RUN_CLUB_KEY = ["run_id", "club_id"]
_PLAYER_FIELDS = [field for field in PLAYERS.fields if field.from_child]
# Players are collected and sorted in slices of 2^12 consecutive row ids.
_SLICE_BITS = 12


def build_record_lines(clubs: DataFrame, players: DataFrame) -> DataFrame:
    """Build one JSON line per run and club from its latest club row and all its player rows, using the feed's keys.

    A line contains the whole squad, so the final aggregation handles each squad in a single task. All other work is
    distributed: players are sorted and serialized in bounded slices, which the last step only appends to the club JSON.
    """
    latest_clubs = get_latest_per_key(
        filter_with_club_id(clubs).drop("loaded_at"), _RUN_CLUB_KEY, ["row_id"]
    )
    colors = coalesce(split(empty_to_null(col("colors")), r"\|"), array())
    club_json = _to_json_with_nulls(
        struct("run_id", *map(_feed_value, CLUBS.fields)).withField("colors", colors)
    )
    prefixes = latest_clubs.select(
        *_RUN_CLUB_KEY, regexp_replace(club_json, r"\}\z", ',"players":[').alias("head")
    )

    club_keys = filter_with_club_id(clubs).select(*_RUN_CLUB_KEY).distinct()
    player_json = _to_json_with_nulls(struct(*map(_feed_value, _PLAYER_FIELDS)))
    slices = (
        salted_lookup_join(
            filter_with_club_id(players),
            club_keys,
            _RUN_CLUB_KEY,
            spread_by="row_id",
            how="left_semi",
        )
        .groupBy(*_RUN_CLUB_KEY, shiftright("row_id", _SLICE_BITS).alias("slice"))
        .agg(_concat_in_order(player_json, "row_id").alias("players"))
    )
    line = concat(
        F.max("head"), _concat_in_order(col("players"), "slice"), lit("]}")
    ).alias("line")
    return (
        prefixes.unionByName(slices, allowMissingColumns=True)
        .groupBy(*_RUN_CLUB_KEY)
        .agg(line)
        .select("line")
    )


def write_nested_feed(clubs: DataFrame, players: DataFrame, path: str) -> DataFrame:
    """Write the rebuilt records as UTF-8 JSON Lines, with empty cells as JSON null, and return them as read back."""
    build_record_lines(clubs, players).write.text(path)
    player_schema = ", ".join(f"{field.keys[-1]} string" for field in _PLAYER_FIELDS)
    column_types = {"run_id": "bigint"} | {
        field.keys[-1]: "string" for field in CLUBS.fields
    }
    column_types |= {
        "colors": "array<string>",
        "players": f"array<struct<{player_schema}>>",
    }
    return clubs.sparkSession.read.json(
        escape_glob(path), ", ".join(map(" ".join, column_types.items()))
    )


def rebuild_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feed of all stored runs, and summarize each record written."""
    clubs, players = (
        read_table(spark, data_dir, name) for name in ("legacy_clubs", "legacy_players")
    )
    return write_nested_feed(clubs, players, work_folder(spark, "rebuilt-feed")).select(
        *_RUN_CLUB_KEY,
        col("name").alias("club_name"),
        array_size("colors").alias("color_count"),
        array_size("players.player_id").alias("player_count"),
        array_join("players.player_id", "|", "").alias("player_ids"),
    )


def _feed_value(field: Field) -> Column:
    return empty_to_null(col(field.name)).alias(field.keys[-1])


def _to_json_with_nulls(struct_col: Column) -> Column:
    return to_json(struct_col, {"ignoreNullFields": "false"})


def _concat_in_order(text: Column, order: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order, text.alias("text"))))["text"], ","
    )
