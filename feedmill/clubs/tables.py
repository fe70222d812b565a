"""Schemas, readers and shared views for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from feedmill.clubs.feed import CLUB_FEED, CLUBS, PLAYERS
from feedmill.operators.classify import MAX_LINE_BYTES, classify_lines, parse_records
from feedmill.sources.archive import split_lines, unpacked_in_order
from feedmill.sources.filesystem import escape_glob
from feedmill.sources.lines import line_columns
from feedmill.sources.parquet import spread

_LOAD_COLUMNS = "row_id bigint, run_id bigint, loaded_at timestamp_ntz"

SCHEMAS = {
    "feed_files": "file_id bigint, provider string, file_name string, arrived_at timestamp_ntz, file_bytes binary",
    "feed_lines": """
        message_id bigint, provider string, delivery_id bigint, line_number bigint,
        sent_at timestamp_ntz, received_at timestamp_ntz, raw_line string""",
    "club_records": """
        record_id bigint, provider string, sent_at timestamp_ntz, received_at timestamp_ntz,
        club_id string, club_name string, championship string, founding_date string, city string, state_code string,
        country string, stadium string, president string, nickname string, colors array<string>, titles bigint,
        players array<struct<
            player_id: string, player_name: string, age: bigint, goals: bigint, debut_date: string,
            player_position: string, shirt_number: bigint, nationality: string, market_value: bigint>>""",
    "legacy_clubs": ", ".join(
        [_LOAD_COLUMNS, *(f"{name} string" for name in CLUBS.columns)]
    ),
    "legacy_players": ", ".join(
        [_LOAD_COLUMNS, *(f"{name} string" for name in PLAYERS.columns)]
    ),
    "csv_exports": "export_id bigint, file_name string, written_at timestamp_ntz, file_bytes binary",
    "dead_letter_log": "entry_id bigint, provider string, logged_at timestamp_ntz, entry_text string",
    "club_pair_labels": "pair_id bigint, club_id_a string, club_id_b string, same_club boolean",
    "field_mappings": """
        mapping_id bigint, output_name string, header_text string, key_level string, json_keys array<string>,
        converter string""",
    "validation_rules": """
        rule_id bigint, json_key string, check_kind string, allowed_labels array<string>,
        min_value bigint, max_value bigint, reason string""",
}

# Mappings and rules compile to expressions in a single query plan, which becomes impractical well below this limit.
MAX_CONFIGURATION_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_records(
    spark: SparkSession, data_dir: str, player_fields: Sequence[str]
) -> DataFrame:
    """Read the typed club records with the nested player schema pruned to ``player_fields``.

    Player data makes up most of the table, and Spark reads every player field when players are exploded or null-checked.
    """
    full_schema = StructType.fromDDL(SCHEMAS["club_records"])
    player_schema = full_schema["players"].dataType.elementType
    pruned_schema = StructType(
        [field for field in full_schema if field.name != "players"]
    )
    pruned_schema.add(
        "players",
        ArrayType(StructType([player_schema[name] for name in player_fields])),
    )
    return spark.read.schema(pruned_schema).parquet(
        escape_glob(f"{data_dir}/club_records.parquet")
    )


def collect_config_rows(table: DataFrame, order: str) -> list[Row]:
    """Collect a configuration table sorted by ``order``. Raises ValueError if it exceeds the row limit."""
    rows = table.orderBy(order).take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"a configuration table may have at most {MAX_CONFIGURATION_ROWS} rows"
        )
    return rows


def to_message_lines(messages: DataFrame) -> DataFrame:
    """Rename the ``raw_line`` column of ``feed_lines`` to ``line_text``, as the line operators expect."""
    return messages.withColumnRenamed("raw_line", "line_text")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the single-line messages in ``feed_lines`` and prepare them for parsing."""
    return spread(to_message_lines(read_table(spark, data_dir, "feed_lines")))


def read_classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages and classify each with a status and reason."""
    return classify_lines(read_messages(spark, data_dir), CLUB_FEED.rules)


def read_parsed_messages(
    spark: SparkSession, data_dir: str, keys: Iterable[str] = ()
) -> DataFrame:
    """Read the messages that contain a JSON object, regardless of championship, and extract the given keys."""
    return parse_records(read_messages(spark, data_dir), keys)


@contextmanager
def unpacked_deliveries(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory of archived deliveries as JSON Lines files, with paths that sort by ``file_id``.

    The files are an unmasked copy of the input, so they are deleted when the context exits.
    """
    with unpacked_in_order(
        read_table(spark, data_dir, "feed_files"), "file_id", ".jsonl"
    ) as temp_dir:
        yield temp_dir


def split_delivery_lines(
    files: DataFrame, max_line_bytes: int = MAX_LINE_BYTES
) -> DataFrame:
    """Split archived deliveries into numbered lines ready for parsing, without extracting them to disk."""
    # Repartition to split files in parallel, then again to avoid skew, since one file can dominate a small archive.
    lines = spread(split_lines(spread(files.select("file_id", "file_bytes"))))
    return lines.select(
        "file_id", "line_number", *line_columns(col("line_bytes"), max_line_bytes)
    )
