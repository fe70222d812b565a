"""Merge new records into the stored club and player tables, or preview the changes as a diff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from feedmill.clubs.feed import CLUB_DETAIL_COLUMNS, PLAYERS
from feedmill.clubs.records import (
    TYPED_CLUBS,
    TYPED_PLAYERS,
    accepted,
    get_latest_records,
    get_latest_stored_clubs,
    project_records,
    fill_null_cells,
    filter_with_club_id,
)
from feedmill.clubs.tables import read_records, read_table
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder


def deduplicate_stored_clubs(clubs_df: DataFrame) -> DataFrame:
    """Return the latest stored row for each club, with its detail columns and its load time as ``as_of``."""
    latest_df = get_latest_stored_clubs(clubs_df, fill_null_cells(CLUB_DETAIL_COLUMNS))
    return latest_df.select(
        "club_id", *CLUB_DETAIL_COLUMNS, col("loaded_at").alias("as_of")
    )


def get_latest_incoming_clubs(records_df: DataFrame) -> DataFrame:
    """Return the latest in-scope record for each club, with the schema of :func:`deduplicate_stored_clubs`."""
    latest_df = project_records(
        get_latest_records(accepted(records_df), CLUB_DETAIL_COLUMNS),
        TYPED_CLUBS,
        "as_of",
    )
    return latest_df.select("club_id", *CLUB_DETAIL_COLUMNS, "as_of")


def merge_clubs(table: Publication, records_df: DataFrame) -> DataFrame:
    """Insert new clubs, update those with a strictly newer record and keep the rest. Return the stored table.

    The merged table replaces the old one only after it is fully written.
    """
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new["as_of"] > old["as_of"], "updated")
        .otherwise("kept")
    )
    merged_df = _full_outer_join_clubs(
        table.table(), get_latest_incoming_clubs(records_df)
    ).withColumns(
        {"merge_action": action, "winner": when(action == "kept", old).otherwise(new)}
    )
    return table.replace_table(merged_df.select("club_id", "winner.*", "merge_action"))


def compute_club_diff(old_clubs: DataFrame, new_clubs: DataFrame) -> DataFrame:
    """Return one row per ``added`` or ``removed`` club, and one per ``changed`` column of each remaining club."""
    old = col("old")
    new = col("new")
    null_value = lit(None).cast("string")

    def build_change(
        column: str,
        kind: str,
        old_value: Column = null_value,
        new_value: Column = null_value,
    ) -> Column:
        labels = lit(column).alias("column_name"), lit(kind).alias("change_kind")
        return struct(
            *labels, old_value.alias("old_value"), new_value.alias("new_value")
        )

    changes = (
        when(old.isNull(), array(build_change("", "added")))
        .when(new.isNull(), array(build_change("", "removed")))
        .otherwise(
            array(
                *(
                    build_change(name, "changed", old[name], new[name])
                    for name in CLUB_DETAIL_COLUMNS
                )
            )
        )
    )
    diff_df = _full_outer_join_clubs(old_clubs, new_clubs).select(
        "club_id", inline(changes)
    )
    return diff_df.filter(
        col("old_value").isNull() | (col("old_value") != col("new_value"))
    )


def prepare_stored_players(players_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the players schema, adding the ``origin`` and ``source_id`` lineage columns."""
    lineage_cols = lit("legacy").alias("origin"), col("row_id").alias("source_id")
    return players_df.select(*fill_null_cells(PLAYERS.columns), *lineage_cols)


def overwrite_squads(table: Publication, records_df: DataFrame) -> DataFrame:
    """Atomically replace all rows of each incoming club with the squad from its latest in-scope record."""
    incoming_df = filter_with_club_id(accepted(records_df))
    lineage_cols = lit("feed").alias("origin"), col("record_id").alias("source_id")
    inserted_df = project_records(
        get_latest_records(incoming_df, ["players"]), TYPED_PLAYERS, *lineage_cols
    )
    unchanged_df = salted_lookup_join(
        table.table(),
        incoming_df.select("club_id").distinct(),
        ["club_id"],
        "source_id",
        how="left_anti",
    )
    return table.replace_table(unchanged_df.unionByName(inserted_df))


def upsert_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table from the legacy clubs and upsert the typed records into it."""
    table = Publication(spark, work_folder(spark, "clubs"))
    table.replace_table(
        deduplicate_stored_clubs(read_table(spark, data_dir, "legacy_clubs"))
    )
    return merge_clubs(table, read_table(spark, data_dir, "club_records"))


def diff_feed_against_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from replacing the legacy clubs with the typed records."""
    old_clubs = deduplicate_stored_clubs(read_table(spark, data_dir, "legacy_clubs"))
    return compute_club_diff(
        old_clubs,
        get_latest_incoming_clubs(read_table(spark, data_dir, "club_records")),
    )


def replace_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table from the legacy players and overwrite each incoming squad, removing players who left."""
    table = Publication(spark, work_folder(spark, "players"))
    table.replace_table(
        prepare_stored_players(read_table(spark, data_dir, "legacy_players"))
    )
    return overwrite_squads(
        table, read_records(spark, data_dir, TYPED_PLAYERS.keys(from_child=True))
    ).drop("source_id")


def _full_outer_join_clubs(old_clubs: DataFrame, new_clubs: DataFrame) -> DataFrame:
    """Full outer join on ``club_id`` into ``old`` and ``new`` structs, each null where that side has no match."""
    details = struct(*CLUB_DETAIL_COLUMNS, "as_of")
    old_df = old_clubs.select("club_id", details.alias("old"))
    new_df = new_clubs.select("club_id", details.alias("new"))
    return old_df.join(new_df, "club_id", "full")
