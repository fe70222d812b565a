"""User-defined functions as field converters: a vectorized one, and a strict one that may raise."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from feedmill.clubs.feed import CLUB_FEED, PLAYERS
from feedmill.clubs.records import project_records
from feedmill.clubs.tables import read_messages, read_table
from feedmill.functions.search_keys import search_key
from feedmill.functions.text import or_empty
from feedmill.operators.classify import ACCEPTED, ERROR, has_status
from feedmill.operators.counters import run_counters
from feedmill.operators.evaluate import persisted
from feedmill.operators.feed import Feed, process_lines
from feedmill.operators.mapping import Converter, Field, Output, explode_output
from feedmill.operators.python_code import PythonConverter
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder


def name_keys(records: DataFrame, converter: Converter) -> DataFrame:
    """Return each typed record's id, along with its name, city and stadium transformed by ``converter``."""
    fields = (
        Field("club_id", "Id do Clube", ("club_id",), or_empty),
        Field("name_key", "Chave do Nome", ("club_name",), converter),
        Field("city_key", "Chave da Cidade", ("city",), converter),
        Field("stadium_key", "Chave do Estádio", ("stadium",), converter),
    )
    return project_records(records, Output("name_keys", fields), "record_id")


def strict_integer(value: Any) -> str:
    """Convert a JSON integer or null to text. Raise for any other value, including ``"27"``, ``27.0`` and ``true``."""
    if value is not None and type(value) is not int:
        raise TypeError(f"expected an integer, got {type(value).__name__}")
    return "" if value is None else str(value)


def publish_with_error_isolation(
    messages: DataFrame, feed: Feed, output_dir: str
) -> DataFrame:
    """Publish the rows of successfully converted records, and a report counting failures as ``erros_processamento``.

    Returns the stored outcome of each record that passed the feed's rules: its failure details or its row counts.
    """
    processed_df = process_lines(messages.select("message_id", "line_text"), feed).drop(
        "payload"
    )
    club_row_count = feed.parents.row_count()
    player_row_count = feed.children.row_count()
    with Publication(messages.sparkSession, output_dir).new_run() as run_dir, persisted(
        processed_df
    ):
        for output in feed.outputs:
            explode_output(processed_df, output, "message_id").write.parquet(
                f"{run_dir}/{output.name}"
            )
        processed_df.agg(*run_counters(player_row_count)).write.parquet(
            f"{run_dir}/report"
        )
        outcomes = processed_df.filter(has_status(ACCEPTED, ERROR)).select(
            "message_id",
            when(has_status(ERROR), "error").otherwise("ok").alias("status"),
            "reason",
            "failed_index",
            club_row_count.alias("club_rows"),
            player_row_count.alias("player_rows"),
        )
        return store(outcomes, f"{run_dir}/outcomes")


def apply_custom_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build normalized search keys from the names in all typed records."""
    return name_keys(read_table(spark, data_dir, "club_records"), search_key)


def isolate_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the received lines with strict validation of player ages, isolating the records that fail."""
    feed = replace(
        CLUB_FEED,
        children=PLAYERS.with_converter("age", PythonConverter(strict_integer)),
    )
    return publish_with_error_isolation(
        read_messages(spark, data_dir), feed, work_folder(spark, "strict")
    ).drop("reason")
