"""Format and parse dead-letter entries of the form ``[LINHA:<line number>][<reason>] <masked line>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

_PREFIX = r"\A\[LINHA:([0-9]{1,18})\]\[([^\]]++)\] "


def format_dead_letter(
    line_number: Column, reason: Column, masked_payload: Column
) -> Column:
    """Format a dead-letter entry, without a line terminator."""
    return format_string("[LINHA:%d][%s] %s", line_number, reason, masked_payload)


def parse_dead_letter(entry: Column) -> dict[str, Column]:
    """Return a ``well_formed`` flag plus ``line_number``, ``reason`` and ``payload``, which are null if malformed."""
    well_formed = coalesce(entry.rlike(_PREFIX), lit(False))
    return {
        "well_formed": well_formed,
        "line_number": when(
            well_formed, regexp_extract(entry, _PREFIX, 1).try_cast("bigint")
        ),
        "reason": when(well_formed, regexp_extract(entry, _PREFIX, 2)),
        "payload": when(well_formed, regexp_replace(entry, _PREFIX, "")),
    }
