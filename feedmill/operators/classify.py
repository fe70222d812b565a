"""Assign a status to every raw line, and parse the lines that contain a record."""

from collections.abc import Iterable, Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, when

from feedmill.functions.json_values import is_json, parse_members, parse_object
from feedmill.functions.masking import mask_text
from feedmill.functions.text import trim_white_space
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.rules import (
    RULE_RAISED,
    Rule,
    first_failure_reason,
    required_keys,
)

# Lines of this many bytes or more are rejected without being parsed.
MAX_LINE_BYTES = 10 * 1024 * 1024
# Exceeds the maximum size of a Spark string.
NO_SIZE_LIMIT = 2**31

OVERSIZE = "oversize"
BLANK = "blank"
MALFORMED = "malformed"
NON_OBJECT = "non_object"
FILTERED = "filtered"
ERROR = "error"
ACCEPTED = "accepted"

DEAD_LETTER_STATUSES = (MALFORMED, NON_OBJECT)
INVALID_STATUSES = (OVERSIZE, MALFORMED, NON_OBJECT)

# Dead-letter reason codes. The second is suffixed with a colon and the type name.
MALFORMED_REASON = "JSON_MALFORMADO"
WRONG_TYPE_REASON = "TIPO_INVALIDO"

# Each failed parse costs an exception, so a line's first character determines which parse is attempted.
_NON_OBJECT_JSON_START = r'\A[-0-9"\[tfn]'


def has_status(*statuses: str) -> Column:
    """Check whether a classified line has one of the given statuses."""
    return col("status").isin(*statuses)


def classify_lines(
    lines: DataFrame,
    rules: Sequence[Rule] = (),
    keys: Iterable[str] = (),
    max_line_bytes: int = MAX_LINE_BYTES,
) -> DataFrame:
    """Classify ``line_text`` in a batch or streaming DataFrame, with one JSON parse per line and no shuffle.

    The size limit applies to ``byte_length`` if that column exists, otherwise to the text's length in bytes. Adds:

    * ``status``: the first of oversize, blank, malformed, non_object, filtered and accepted that applies, or error if
      a Python rule raised;
    * ``reason``: why the line is malformed, not an object or filtered by ``rules``;
    * ``record``: for a filtered or accepted line, the values of ``keys`` and of the keys that the rules read;
    * ``payload``: the trimmed, masked text of a malformed or non-object line.
    """
    record = col("record")
    parsed = evaluate_once(
        _with_trimmed_text(lines, max_line_bytes),
        "record",
        _parse_record((*required_keys(rules), *keys)),
    )
    reason = when(record.isNotNull(), first_failure_reason(record, rules)).otherwise(
        _parse_failure_reason()
    )
    return (
        evaluate_once(parsed, "reason", reason)
        .withColumns(_status_and_payload())
        .drop("_oversize", "_text")
    )


def parse_records(lines: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Return the lines that contain a JSON object, with the values of ``keys`` parsed into ``record``."""
    return classify_lines(lines, keys=keys).filter(col("record").isNotNull())


def members_in(lines: DataFrame, max_line_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Return the same lines as :func:`parse_records`, with all top-level keys and values parsed into ``members``."""
    return with_members(lines, max_line_bytes).filter(col("members").isNotNull())


def with_members(lines: DataFrame, max_line_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Add ``members`` to every line as in :func:`members_in`; null if the line is not a JSON object."""
    text = col("_text")
    parsed = evaluate_once(
        _with_trimmed_text(lines, max_line_bytes),
        "members",
        when(_is_braced(text), parse_members(text)),
    )
    return parsed.drop("_oversize", "_text")


def _with_trimmed_text(lines: DataFrame, max_line_bytes: int) -> DataFrame:
    size = (
        col("byte_length")
        if "byte_length" in lines.columns
        else octet_length("line_text")
    )
    return lines.withColumn("_oversize", size >= max_line_bytes).withColumn(
        "_text", _trimmed_text()
    )


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


# The expressions below are cached because building them takes hundreds of JVM calls.
@lru_cache
def _parse_record(keys: tuple[str, ...]) -> Column:
    text = col("_text")
    return when(_is_braced(text), parse_object(text, keys))


@cache
def _trimmed_text() -> Column:
    raw = col("line_text")
    return (
        when(col("_oversize"), None)
        .when(_is_braced(raw), raw)
        .otherwise(trim_white_space(raw))
    )


@cache
def _parse_failure_reason() -> Column:
    text = col("_text")
    wrong_type = concat(lit(f"{WRONG_TYPE_REASON}:"), _json_type_name(text))
    return when(text.rlike(_NON_OBJECT_JSON_START) & is_json(text), wrong_type).when(
        text != "", MALFORMED_REASON
    )


@cache
def _status_and_payload() -> dict[str, Column]:
    record, reason = col("record"), col("reason")
    rule_status = (
        when(reason.isNull(), ACCEPTED)
        .when(reason.startswith(RULE_RAISED), ERROR)
        .otherwise(FILTERED)
    )
    status = (
        when(record.isNotNull(), rule_status)
        .when(reason == MALFORMED_REASON, MALFORMED)
        .when(reason.isNotNull(), NON_OBJECT)
        .when(col("_oversize"), OVERSIZE)
        .otherwise(BLANK)
    )
    return {
        "status": status,
        "payload": when(record.isNull() & reason.isNotNull(), mask_text(col("_text"))),
    }


def _json_type_name(json_text: Column) -> Column:
    """Return the type name reported in the dead letter for valid JSON that is not an object."""
    return (
        when(json_text.startswith("["), "list")
        .when(json_text.startswith('"'), "str")
        .when(json_text.isin("true", "false"), "bool")
        .when(json_text == "null", "NoneType")
        .when(json_text.rlike("[.eE]"), "float")
        .otherwise("int")
    )
