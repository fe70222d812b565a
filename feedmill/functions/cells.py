"""Standard cell converters: each converts a JSON value of any type to a non-null string."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, regexp_replace, transform

from feedmill.functions.dates import (
    DATE_FORMATS,
    ISO_DATE_FORMAT,
    VALID_ISO_DATE_PATTERN,
    parse_date,
)
from feedmill.functions.json_values import (
    array_elements,
    join_plain_strings,
    extract_matching_string,
    string_value,
    value_text,
)
from feedmill.functions.text import join_texts, or_empty, trim_white_space

# String representations of the falsy non-string values that list_display omits.
_FALSY_VALUES = ("False", "0", "0.0", "-0.0", "[]", "{}")


def text_cell(value: Column) -> Column:
    """Convert a value to a string without trimming. Null and missing values become an empty string."""
    return or_empty(value_text(value))


def date_cell(value: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Normalize a date string to ISO format. Invalid dates and non-strings become an empty string."""
    converted = or_empty(parse_date(string_value(value), layouts))
    return (
        coalesce(extract_matching_string(value, VALID_ISO_DATE_PATTERN), converted)
        if layouts[0] == ISO_DATE_FORMAT
        else converted
    )


def list_cell(value: Column, separator: str = "|") -> Column:
    """Join the non-null elements of an array without trimming or escaping. Non-arrays become an empty string."""
    fallback = join_texts(transform(array_elements(value), value_text), separator)
    return coalesce(join_plain_strings(value, separator), fallback)


def list_display(value: Column) -> Column:
    """Format an array for display as trimmed, comma-separated elements, omitting null, false, zero and empty values.

    A scalar string is returned trimmed. Any other value becomes an empty string.
    """
    items = transform(
        F.filter(array_elements(value), _is_truthy),
        lambda item: trim_white_space(value_text(item)),
    )
    return coalesce(
        array_join(items, ", "), trim_white_space(string_value(value)), lit("")
    )


def date_display(value: Column) -> Column:
    """Trim a string and reformat ``a-b-c`` as ``c/b/a`` without validation. Non-strings become an empty string."""
    trimmed = trim_white_space(string_value(value))
    return or_empty(
        regexp_replace(trimmed, r"\A([^-]*+)-([^-]*+)-([^-]*+)\z", "$3/$2/$1")
    )


def _is_truthy(value: Column) -> Column:
    return coalesce(string_value(value) != "", ~value_text(value).isin(*_FALSY_VALUES))
