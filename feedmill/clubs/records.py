"""Club feed rules and mappings adapted to typed, nested records, plus record ordering helpers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
)

from feedmill.clubs.feed import (
    CHAMPIONSHIP_INVALID,
    CHAMPIONSHIP_OUT_OF_SCOPE,
    CLUBS,
    PLAYERS,
    is_in_scope,
)
from feedmill.functions.cells import date_cell, list_cell, text_cell
from feedmill.functions.dates import iso_date
from feedmill.functions.text import is_non_empty, join_texts, or_empty
from feedmill.operators.mapping import Output
from feedmill.operators.newest import get_latest_per_key
from feedmill.operators.rules import Rule

# The latest record has the highest timestamp, with ties broken by the highest ID.
RECORD_ORDER = ("as_of", "record_id")

TYPED_RULES = (
    Rule(CHAMPIONSHIP_INVALID, lambda club: is_non_empty(club["championship"])),
    Rule(CHAMPIONSHIP_OUT_OF_SCOPE, lambda club: is_in_scope(club["championship"])),
)

_TYPED_CONVERTERS = {text_cell: or_empty, date_cell: iso_date, list_cell: join_texts}


def _to_typed_output(output: Output) -> Output:
    """Adapt an output mapping to typed records, whose field names already match the output columns."""
    fields = (
        replace(field, keys=(field.name,), convert=_TYPED_CONVERTERS[field.convert])
        for field in output.fields
    )
    return Output(output.name, tuple(fields))


TYPED_CLUBS = _to_typed_output(CLUBS)
TYPED_PLAYERS = _to_typed_output(PLAYERS)


def record_time() -> Column:
    """Return the timestamp of a record or line: ``sent_at``, falling back to ``received_at``."""
    return coalesce("sent_at", "received_at")


def squad_size() -> Column:
    """Count the non-null players in a record."""
    return coalesce(array_size(array_compact("players")), lit(0))


def accepted(records: DataFrame) -> DataFrame:
    """Filter to records whose championship is in scope."""
    return records.filter(is_in_scope(col("championship")))


def filter_with_club_id(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``club_id`` is neither null nor empty."""
    return df.filter(is_non_empty(col("club_id")))


def with_record_time(records: DataFrame) -> DataFrame:
    """Add each record's timestamp as ``as_of``."""
    return records.withColumn("as_of", record_time())


def project_records(
    records: DataFrame, output: Output, *passthrough: str | Column
) -> DataFrame:
    """Apply a mapping of Column converters to typed records, returning the passthrough and mapped columns."""
    club = struct(*records.columns)
    player = col("_player")
    if output.per_child:
        records = records.withColumn("_player", explode("players")).filter(
            player.isNotNull()
        )
    cells = [
        field.convert(field.read(player if field.from_child else club))
        for field in output.fields
    ]
    return records.select(
        *passthrough, *(cell.alias(name) for cell, name in zip(cells, output.columns))
    )


def get_latest_records(
    records: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Return the latest record per club, with ``club_id``, ``as_of``, ``record_id`` and the given columns."""
    projected = with_record_time(filter_with_club_id(records)).select(
        "club_id", *RECORD_ORDER, *columns
    )
    return get_latest_per_key(projected, ["club_id"], RECORD_ORDER)


def explode_players(records: DataFrame, *passthrough: str | Column) -> DataFrame:
    """Return one row per non-null player: passthrough columns, ``player_index`` (counting nulls) and player fields."""
    parents = records.select(*passthrough, "players")
    entries = parents.select("*", posexplode("players").alias("player_index", "player"))
    return entries.filter(col("player").isNotNull()).select(
        *parents.columns[:-1], "player_index", "player.*"
    )


def get_latest_player_entries(
    records: DataFrame, club_columns: Sequence[str], player_columns: Sequence[str]
) -> DataFrame:
    """For each non-empty player ID, return the given columns of its last entry in the latest record that lists it."""
    order_columns = [*RECORD_ORDER, "player_index"]
    entries = explode_players(
        with_record_time(records), *RECORD_ORDER, *club_columns
    ).filter(is_non_empty(col("player_id")))
    projected = entries.select(
        "player_id", *order_columns, *club_columns, *player_columns
    )
    return get_latest_per_key(projected, ["player_id"], order_columns).drop(
        *order_columns
    )


def get_latest_stored_clubs(
    stored_clubs: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Return the last loaded row per club, with ``club_id``, ``loaded_at``, ``row_id`` and the given columns."""
    order_columns = ["loaded_at", "row_id"]
    return get_latest_per_key(
        filter_with_club_id(stored_clubs).select("club_id", *order_columns, *columns),
        ["club_id"],
        order_columns,
    )


def fill_null_cells(column_names: Sequence[str]) -> list[Column]:
    """Replace nulls with empty strings in the given columns, preserving their names."""
    return [or_empty(col(name)).alias(name) for name in column_names]
