"""Recover clubs from files that are intact but were sent in the wrong format or encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    is_valid_utf8,
    make_valid_utf8,
    posexplode,
    regexp_replace,
)

from feedmill.clubs.feed import CLUB_FEED, CLUBS
from feedmill.clubs.tables import read_table
from feedmill.functions.binding import bind
from feedmill.functions.json_values import (
    array_elements,
    is_json,
    mark_strings,
    object_json,
)
from feedmill.functions.text import BYTE_ORDER_MARK, trim_white_space
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.feed import process_lines
from feedmill.operators.mapping import explode_output
from feedmill.sources.archive import split_lines
from feedmill.sources.parquet import spread

# This cannot occur within a single JSON value, so it filters out nearly all JSON Lines files without parsing them.
_JSONL_RECORD_BOUNDARY = r"\}\r?\n\{"
_NON_ASCII_CHAR = "[^\\x00-\\x7f\ufffd]"


def multiline_json_to_lines(files: DataFrame) -> DataFrame:
    """Convert files that contain a single multiline JSON array or object to one line per object."""
    content = regexp_replace(
        make_valid_utf8(col("file_bytes").cast("string")), rf"\A{BYTE_ORDER_MARK}", ""
    )
    text = col("text")
    candidates = files.filter(
        ~col("file_bytes").cast("string").rlike(_JSONL_RECORD_BOUNDARY)
    )
    documents = evaluate_once(candidates, "text", trim_white_space(content)).filter(
        text.contains("\n")
    )
    values = bind(
        mark_strings(text), lambda value: coalesce(array_elements(value), array(value))
    )
    records = documents.filter(is_json(text)).select(
        "file_id", posexplode(values).alias("record_index", "value")
    )
    return records.select(
        "file_id", "record_index", object_json(col("value")).alias("line_text")
    ).dropna()


def decode_latin1_lines(files: DataFrame) -> DataFrame:
    """Find and decode the lines encoded as Latin-1 instead of UTF-8.

    Lines that also contain valid non-ASCII UTF-8 were corrupted in some other way and are skipped.
    """
    line = col("line_bytes").cast("string")
    non_utf8_files = files.filter(~is_valid_utf8(col("file_bytes").cast("string")))
    is_latin1 = ~is_valid_utf8(line) & ~make_valid_utf8(line).rlike(_NON_ASCII_CHAR)
    lines = split_lines(non_utf8_files).filter(is_latin1)
    return lines.select(
        "file_id", "line_number", decode("line_bytes", "ISO-8859-1").alias("line_text")
    )


def recover_pretty_printed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover club rows from files sent as one pretty-printed JSON document, where the job rejects every line."""
    lines = multiline_json_to_lines(spread(read_table(spark, data_dir, "feed_files")))
    return explode_output(
        process_lines(lines, CLUB_FEED, [CLUBS]), CLUBS, "file_id", "record_index"
    ).drop("child_index")


def recover_latin1_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover club rows from Latin-1 lines, preserving the accented characters that the job replaces with U+FFFD."""
    lines = decode_latin1_lines(read_table(spark, data_dir, "feed_files"))
    return explode_output(
        process_lines(lines, CLUB_FEED, [CLUBS]), CLUBS, "file_id", "line_number"
    ).drop("child_index")
