"""Apply an erasure list: remove only the listed players from flat tables, nested squads and dead letters."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from feedmill.clubs.tables import read_records, read_table
from feedmill.functions.masking import tokens
from feedmill.functions.text import is_non_empty
from feedmill.operators.counters import total
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import materialize, work_folder, working_data

REPORT_TABLE = "report"
# Inclusive age range for minors. Zero and negative ages are placeholders.
MINOR_AGES = (1, 17)

_MATCHED_IDS_COLUMN = "_listed"


class ErasureTarget(NamedTuple):
    """Describes where a table stores player ids.

    ``key`` is a non-null column that is unique except for duplicate rows, and ``ids`` returns a row's array of ids.
    A row with an id to erase is dropped, unless ``squad`` names an array column from which to remove only those players.
    """

    key: str
    ids: Callable[[], Column]
    squad: str | None = None


ERASURE_TARGETS = {
    "legacy_players": ErasureTarget("row_id", lambda: array("player_id")),
    "club_records": ErasureTarget(
        "record_id", lambda: col("players.player_id"), squad="players"
    ),
    "dead_letter_log": ErasureTarget("entry_id", lambda: tokens(col("entry_text"))),
}


def erase_players(
    player_ids: DataFrame,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    targets: Mapping[str, ErasureTarget] = ERASURE_TARGETS,
) -> dict[str, DataFrame]:
    """Publish a cleaned copy of each table and a ``report`` of removed row or player counts; return them by name.

    ``player_ids`` has one string column and any number of rows. Ids are matched exactly; null and empty ids are ignored.
    All other data is preserved, including nulls, duplicate rows and squad order. Each copy is verified after it is
    written, and nothing is published if a listed id remains. The erasure list itself is not published.
    """
    spark = player_ids.sparkSession
    cleaned_tables = {}
    report_rows = []
    with working_data(spark), Publication(spark, output_dir).new_run() as run_dir:
        erasure_ids = materialize(
            player_ids.toDF("id").filter(is_non_empty(col("id"))).distinct(),
            "erasure-list",
        )
        for name, df in tables.items():
            target, observation = targets[name], Observation()
            # Materialize the matches so Spark knows their size and shuffles the wide rows only if there are many matches.
            matches = (
                _find_matching_keys(df, target, erasure_ids)
                .groupBy(target.key)
                .agg(collect_set("id").alias(_MATCHED_IDS_COLUMN))
            )
            marked = df.join(materialize(matches, "erasure-hits"), target.key, "left")
            cleaned = _cleaned(
                marked.observe(
                    observation, total(_removal_count(target)).alias("removed")
                ),
                target,
            )
            cleaned_tables[name] = store(
                cleaned.select(*df.columns), f"{run_dir}/{name}"
            )
            if not _find_matching_keys(
                cleaned_tables[name], target, erasure_ids
            ).isEmpty():
                raise RuntimeError(
                    f"the cleaned copy of {name} still holds a listed id"
                )
            report_rows.append(
                struct(lit(name), lit(observation.get["removed"]).cast("bigint"))
            )
        report = (
            spark.range(1, numPartitions=1)
            .select(inline(array(*report_rows)))
            .toDF("table_name", "removed")
        )
        return cleaned_tables | {
            REPORT_TABLE: store(report, f"{run_dir}/{REPORT_TABLE}")
        }


def erase_listed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every player who appears as a minor in any record, and return the remaining rows and squads."""
    players = read_records(spark, data_dir, ["player_id", "age"]).select(
        inline("players")
    )
    minors = players.filter(col("age").between(*MINOR_AGES)).select("player_id")
    tables = {name: read_table(spark, data_dir, name) for name in ERASURE_TARGETS}
    cleaned_tables = erase_players(minors, tables, work_folder(spark, "erased"))

    def get_remaining_rows(name: str) -> DataFrame:
        key, ids, squad = ERASURE_TARGETS[name]
        delimited_ids = (
            coalesce(array_join(ids(), "|", ""), lit(""))
            if squad
            else lit(None).cast("string")
        )
        return (
            cleaned_tables[name]
            .select(lit(name), key, delimited_ids)
            .toDF("table_name", "row_key", "player_ids")
        )

    legacy_players, club_records, dead_letters = map(
        get_remaining_rows, ERASURE_TARGETS
    )
    return legacy_players.union(club_records).union(dead_letters)


def _find_matching_keys(
    rows: DataFrame, holding: ErasureTarget, erasure_ids: DataFrame
) -> DataFrame:
    """Return the row key and ``id`` of each match against the erasure list."""
    exploded = rows.select(
        holding.key, explode(array_distinct(holding.ids())).alias("id")
    )
    return salted_lookup_join(
        exploded.filter(is_non_empty(col("id"))),
        erasure_ids,
        ["id"],
        spread_by=holding.key,
        how="left_semi",
    )


def _should_erase(player: Column) -> Column:
    return coalesce(
        array_contains(_MATCHED_IDS_COLUMN, player["player_id"]), lit(False)
    )


def _removal_count(holding: ErasureTarget) -> Column:
    return when(
        isnotnull(_MATCHED_IDS_COLUMN),
        size(F.filter(holding.squad, _should_erase)) if holding.squad else 1,
    )


def _cleaned(marked: DataFrame, holding: ErasureTarget) -> DataFrame:
    if holding.squad is None:
        return marked.filter(isnull(_MATCHED_IDS_COLUMN))
    retained_players = F.filter(holding.squad, lambda player: ~_should_erase(player))
    return marked.withColumn(
        holding.squad,
        when(isnull(_MATCHED_IDS_COLUMN), col(holding.squad)).otherwise(
            retained_players
        ),
    )
