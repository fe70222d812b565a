"""Strict date parsing for a small set of accepted formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, regexp_replace, when

from feedmill.functions.text import WHITE_SPACE, or_empty

# Accepted date formats, tried in order. Y is a four-digit year; M and D have one or two digits.
DATE_FORMATS = ("Y-M-D", "D/M/Y", "Y/M/D")
ISO_DATE_FORMAT = "Y-M-D"
# Fast path: most dates arrive in ISO format, and a regex can validate all of them except February 29.
VALID_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"

_PART_PATTERNS = {"Y": "(?!0000)([0-9]{4})", "M": "([0-9]{1,2})", "D": "([0-9]{1,2})"}


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in one of the given formats, ignoring surrounding whitespace. Return null for any other input.

    The format is checked with a regex first because Spark's date parsers also accept signed years, a bare year or a
    time suffix, and because they throw an exception internally for each malformed value, which is slow on dirty data.
    """
    pattern, ymd_replacement = _build_format_regex(layouts)
    matched_text = get(regexp_extract_all(text, lit(pattern), 0), 0)
    return regexp_replace(matched_text, pattern, ymd_replacement).try_cast("date")


def iso_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Normalize a date string to ``yyyy-MM-dd``, or return an empty string if :func:`parse_date` cannot parse it."""
    converted = or_empty(parse_date(text, layouts))
    already_iso = when(text.rlike(rf"\A{VALID_ISO_DATE_PATTERN}\z"), text)
    return (
        already_iso.otherwise(converted) if layouts[0] == ISO_DATE_FORMAT else converted
    )


def _build_format_regex(layouts: Sequence[str]) -> tuple[str, str]:
    """Build one regex for all formats and a replacement that reorders a match to Y-M-D. Unmatched groups are empty."""
    if not layouts or any(
        layout.count(part) != 1 for layout in layouts for part in _PART_PATTERNS
    ):
        raise ValueError(f"each date layout needs Y, M and D exactly once: {layouts!r}")
    patterns = (
        "".join(_PART_PATTERNS.get(char, re.escape(char)) for char in layout)
        for layout in layouts
    )
    group_parts = [
        char for layout in layouts for char in layout if char in _PART_PATTERNS
    ]
    group_refs = (
        "".join(
            f"${index}"
            for index, group_part in enumerate(group_parts, 1)
            if group_part == part
        )
        for part in "YMD"
    )
    return rf"\A[{WHITE_SPACE}]*+(?:{'|'.join(patterns)})[{WHITE_SPACE}]*+\z", "-".join(
        group_refs
    )
