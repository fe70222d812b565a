"""The specification of a nested feed, and the per-line processing shared by all of its jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, when

from feedmill.functions.dead_letters import format_dead_letter
from feedmill.functions.json_scan import diagnose_json, outline
from feedmill.functions.json_values import member, object_elements
from feedmill.functions.text import trim_white_space
from feedmill.operators.classify import (
    DEAD_LETTER_STATUSES,
    ERROR,
    INVALID_STATUSES,
    MALFORMED,
    MAX_LINE_BYTES,
    classify_lines,
    has_status,
)
from feedmill.operators.mapping import Output, with_outputs
from feedmill.operators.rules import Rule

# Columns retained for a failed line. None of them contains unmasked text.
FAULT_COLUMNS = ("status", "reason", "payload", "outline")


@dataclass(frozen=True)
class Feed:
    """A feed specification: filter rules, the key containing child records, and the parent and child output tables."""

    rules: tuple[Rule, ...]
    children_key: str
    parents: Output
    children: Output
    max_line_bytes: int = MAX_LINE_BYTES

    @property
    def outputs(self) -> tuple[Output, Output]:
        return self.parents, self.children


def process_lines(
    lines: DataFrame,
    feed: Feed,
    outputs: Sequence[Output] | None = None,
    *,
    as_csv: bool = False,
    **derived: Column
) -> DataFrame:
    """Classify, validate and convert ``line_text`` in one narrow stage, on a batch or streaming DataFrame.

    Returns one compact row per line, without the raw text: ``status``, ``reason``, ``payload``, ``failed_index``, and
    an array of rows named after each output (by default, the feed's two outputs). A record whose converter raised gets
    the error status. ``derived`` adds columns computed from the parsed ``record`` before it is dropped.
    ``as_csv`` returns the rows as encoded CSV records, which is faster and takes less than half the space.
    """
    outputs = feed.outputs if outputs is None else outputs
    parent_keys = [key for output in outputs for key in output.keys(from_child=False)]
    child_keys = [key for output in outputs for key in output.keys(from_child=True)]
    record = when(col("reason").isNull(), col("record"))
    children = array()
    if any(output.per_child for output in outputs):
        parent_keys.append(feed.children_key)
        children = object_elements(member(record, feed.children_key), child_keys)

    classified = classify_lines(lines, feed.rules, parent_keys, feed.max_line_bytes)
    converted = with_outputs(classified, outputs, record, children, as_csv=as_csv)
    status_cols = {
        "status": when(col("error").isNotNull(), ERROR).otherwise(col("status")),
        "reason": coalesce("error", "reason"),
    }
    return converted.withColumns(status_cols | derived).drop(
        "line_text", "byte_length", "record", "error"
    )


def is_faulty() -> Column:
    """Check whether a processed line is invalid or caused an exception in user code."""
    return has_status(*INVALID_STATUSES, ERROR)


def malformed_outline() -> Column:
    """Return a malformed line's structural outline for diagnosis, with its content redacted; null for other lines."""
    return when(has_status(MALFORMED), outline(trim_white_space(col("line_text"))))


def with_diagnosis(lines: DataFrame) -> DataFrame:
    """Replace the ``outline`` column with the ``cause`` and ``char_offset`` of its first parse error."""
    diagnosed = lines.withColumn("_diagnosis", diagnose_json(col("outline")))
    return diagnosed.select("*", "_diagnosis.*").drop("_diagnosis", "outline")


def dead_letter() -> Column:
    """Build the masked ``dead_letter`` for a classified, numbered line; null unless malformed or not an object."""
    text = format_dead_letter(col("line_number"), col("reason"), col("payload"))
    return when(has_status(*DEAD_LETTER_STATUSES), text).alias("dead_letter")


def dead_letters(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Filter to dead-letter lines and select ``keep_cols``, ``reason`` and ``dead_letter``."""
    return lines.filter(has_status(*DEAD_LETTER_STATUSES)).select(
        *keep_cols, "reason", dead_letter()
    )
