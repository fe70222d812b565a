"""Validation rules and field mappings for a JSON Lines feed of football clubs with nested players."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedmill.functions.cells import date_cell, list_cell
from feedmill.functions.json_values import (
    find_member,
    member,
    object_count,
    string_value,
)
from feedmill.functions.text import normalize_label
from feedmill.operators.classify import members_in
from feedmill.operators.feed import Feed
from feedmill.operators.mapping import Field, Output
from feedmill.operators.rules import Rule, text_rule, value_rule

# Normalized names of the in-scope championships, and the two reason codes for filtering out a club.
CHAMPIONSHIPS = ("SERIE A", "SERIE B")
CHAMPIONSHIP_INVALID = "CHAMPIONSHIP_INVALID"
CHAMPIONSHIP_OUT_OF_SCOPE = "CHAMPIONSHIP_OUT_OF_SCOPE"

PLAYERS_KEY = "players"
# Providers send the founding date under either key.
FOUNDING_DATE_KEYS = ("foundation_date", "founding_date")

# Field mappings for the two outputs, in column order: column name, CSV header and JSON keys.
CLUBS = Output(
    "clubs",
    (
        Field("club_id", "Id do Clube", ("club_id",)),
        Field("club_name", "Nome", ("name",)),
        Field("championship", "Campeonato", ("championship",)),
        Field("founding_date", "Data de Fundação", FOUNDING_DATE_KEYS, date_cell),
        Field("city", "Cidade", ("city",)),
        Field("state_code", "Estado", ("state",)),
        Field("country", "País", ("country",)),
        Field("stadium", "Estádio", ("stadium",)),
        Field("president", "Presidente", ("president",)),
        Field("nickname", "Apelido", ("nickname",)),
        Field("colors", "Cores", ("colors",), list_cell),
    ),
)
PLAYERS = Output(
    "players",
    (
        Field("club_id", "Id do Clube", ("club_id",)),
        Field("player_id", "Id do Jogador", ("player_id",), from_child=True),
        Field("player_name", "Nome", ("name",), from_child=True),
        Field("age", "Idade", ("age",), from_child=True),
        Field("goals", "Gols", ("goals",), from_child=True),
        Field(
            "debut_date", "Data de Estreia", ("debut_date",), date_cell, from_child=True
        ),
        Field("player_position", "Posição", ("position",), from_child=True),
        Field("shirt_number", "Número da Camisa", ("shirt_number",), from_child=True),
    ),
)

# The ten club columns other than the ID.
CLUB_DETAIL_COLUMNS = CLUBS.columns[1:]


def is_in_scope(championship: Column, allowed: Iterable[str] = CHAMPIONSHIPS) -> Column:
    """Check whether a championship is on the allow-list, comparing normalized labels."""
    return normalize_label(championship).isin(
        [normalize_label(lit(label)) for label in allowed]
    )


def build_club_feed(
    championships: Iterable[str] = CHAMPIONSHIPS, extra_rules: Iterable[Rule] = ()
) -> Feed:
    """Build the club feed for a championship allow-list, matched after normalization. ``extra_rules`` run last."""
    allowed = tuple(championships)
    rules = (
        text_rule(CHAMPIONSHIP_INVALID, "championship"),
        value_rule(
            CHAMPIONSHIP_OUT_OF_SCOPE,
            "championship",
            lambda value: is_in_scope(string_value(value), allowed),
        ),
        *extra_rules,
    )
    return Feed(rules, PLAYERS_KEY, CLUBS, PLAYERS)


CLUB_FEED = build_club_feed()


def parse_in_scope_clubs(lines: DataFrame) -> DataFrame:
    """Parse each line's top-level keys and values into ``members`` and filter to in-scope clubs."""
    return members_in(lines).filter(has_members_in_scope())


def has_members_in_scope() -> Column:
    """Check whether the championship in a line's ``members`` is in scope."""
    return is_in_scope(string_value(find_member(col("members"), "championship")))


def get_club_value(key: str) -> Column:
    """Return the value of a top-level key extracted when the line was classified."""
    return member(col("record"), key)


def player_count() -> Column:
    """Count the players in a classified line. Only object elements of the players array are counted."""
    return object_count(get_club_value(PLAYERS_KEY))
