"""Replay intact records from dead letters whose payloads were wrapped in an array, prefixed or concatenated."""

import json
import re
from contextlib import suppress
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode

from feedmill.clubs.feed import CLUB_FEED, PLAYERS, get_club_value
from feedmill.clubs.tables import read_table
from feedmill.functions.cells import text_cell
from feedmill.operators.classify import ACCEPTED, NO_SIZE_LIMIT, has_status
from feedmill.operators.evaluate import persisted
from feedmill.operators.feed import process_lines
from feedmill.operators.mapping import explode_output
from feedmill.plans.dead_letters.log import parse_entries
from feedmill.sources.parquet import spread, store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder

_OBJECT_SEPARATOR = re.compile(r"[, \t\r\n]*")
_LINEAGE_COLUMNS = ("entry_id", "object_index")


def extract_embedded_objects(text: Column) -> Column:
    """Extract consecutive complete JSON objects as strings, starting at the first opening brace.

    Spark's parsers do not report where a value ends, so a small Arrow UDF is used only to find the boundaries.
    """

    def split_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_object_texts(text or "") for text in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(split_batch, "array<string>")(text)


def replay_log(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the clubs and players recovered from a log, with lineage columns, and return one row per object found.

    Payloads are not repaired and mask tokens are preserved. Replays are idempotent: each replaces the previous output.
    """
    texts = posexplode(extract_embedded_objects(col("payload"))).alias(
        "object_index", "line_text"
    )
    objects = parse_entries(log_df).select("entry_id", texts)
    no_limit_feed = replace(CLUB_FEED, max_line_bytes=NO_SIZE_LIMIT)
    converted = process_lines(
        objects, no_limit_feed, club_id=text_cell(get_club_value("club_id"))
    )
    with Publication(log_df.sparkSession, output_dir).new_run() as run_dir, persisted(
        converted
    ):
        for output in CLUB_FEED.outputs:
            explode_output(converted, output, *_LINEAGE_COLUMNS).write.parquet(
                f"{run_dir}/{output.name}"
            )
        result_cols = has_status(ACCEPTED).alias("accepted"), PLAYERS.row_count().alias(
            "player_rows"
        )
        return store(
            converted.select(*_LINEAGE_COLUMNS, "club_id", *result_cols),
            f"{run_dir}/objects",
        )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and load all intact club records from the dead-letter log."""
    return replay_log(
        spread(read_table(spark, data_dir, "dead_letter_log")),
        work_folder(spark, "replayed"),
    )


def _extract_object_texts(text: str) -> list[str]:
    # parse_constant=int rejects NaN and Infinity, which the decoder accepts by default.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    objects, start = [], text.find("{")
    with suppress(ValueError, RecursionError):
        while start >= 0 and text.startswith("{", start):
            _, end = decoder.raw_decode(text, start)
            objects.append(text[start:end])
            start = _OBJECT_SEPARATOR.match(text, end).end()
    return objects
