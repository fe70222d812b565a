"""Strict JSON parsing and accessors for values whose type varies by row.

With a string schema, ``from_json`` returns every value as text, so ``27`` and ``"27"`` are indistinguishable. To
preserve the type, :func:`mark_strings` inserts a space after every double quote before parsing. After a closing quote
the space is insignificant; after an opening quote it marks a string. A *value* here is a string Column containing:

* a space followed by the content, for a JSON string;
* compact JSON text, for a number, boolean, array or object;
* null, for JSON null or a missing key.

Access values only through this module's functions. Unlike ``VARIANT``, this representation skips unrequested keys,
avoids an expensive cast to read a value as text, and preserves arbitrary-precision integers.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from feedmill.functions.binding import bind
from feedmill.functions.json_limits import (
    MIN_FALLBACK_BYTES,
    STRICT_UNLIMITED_OPTIONS,
    fold,
    parse_with_fallback,
    decode_container,
)
from feedmill.functions.json_scan import decode
from feedmill.functions.json_tidy import remove_redundant_escapes, deduplicate_keys

_OPTIONS = {**STRICT_UNLIMITED_OPTIONS, "columnNameOfCorruptRecord": "broken"}
_ALL_KEYS = "map<string,string>"
# Has no leading space, so it cannot collide with a key in marked JSON.
_SENTINEL_KEY = "seal"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":0}}'


def mark_strings(json_text: Column) -> Column:
    """Convert JSON text to the marked value representation without affecting its validity."""
    marked = _add_string_markers(json_text)
    return when(octet_length(json_text) < MIN_FALLBACK_BYTES, marked).otherwise(
        fold(marked)
    )


def parse_object(json_text: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys for access with :func:`member`; null unless the text is exactly one RFC 8259 object."""
    parse_schema, output_schema = _build_object_schemas(keys)
    return _parse_single_value(json_text, parse_schema, _has_sentinel).cast(
        output_schema
    )


def parse_members(json_text: Column) -> Column:
    """Parse like :func:`parse_object`, returning an array of all ``json_key`` and ``value`` pairs.

    For duplicate keys, the last occurrence is kept.
    """
    return bind(
        _parse_single_value(json_text, _ALL_KEYS, _has_sentinel), _deduplicate_entries
    )


def is_json(json_text: Column) -> Column:
    """Check whether trimmed text is exactly one RFC 8259 value of any type."""
    return (json_text == "null") | _parse_single_value(
        json_text, "string", lambda last: last == _SENTINEL_OBJECT
    ).isNotNull()


def member(parsed: Column, key: str) -> Column:
    """Return the value of a key requested at parse time. Equivalent to ``parsed[key]`` for lowercase keys."""
    return parsed[_field_name(key)]


def coalesce_keys(parsed: Column, keys: Sequence[str]) -> Column:
    """Return the value of the first key that is present and non-null."""
    values = [member(parsed, key) for key in keys] or [lit(None).cast("string")]
    return coalesce(*values) if len(values) > 1 else values[0]


def json_type(value: Column, numbers: str | None = None) -> Column:
    """Return the type name: null, boolean, integer, float, string, array or object.

    If set, ``numbers`` is used as the type name for both integers and floats.
    """
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise(
            numbers
            or when(integer_digits(value).isNotNull(), "integer").otherwise("float")
        )
    )


def string_value(value: Column) -> Column:
    """Return the content of a JSON string. Other types return null and are never coerced."""
    return when(value.startswith(" "), _string_content(value))


def integer_digits(value: Column) -> Column:
    """Return the sign and digits of a JSON integer of any size; null otherwise, including for ``"7"`` and ``7.0``."""
    return when(value.rlike(r"\A-?[0-9]++\z"), value)


def integer_value(value: Column) -> Column:
    """Cast a JSON integer to bigint; null on overflow or for other types."""
    return integer_digits(value).try_cast("bigint")


def value_text(value: Column) -> Column:
    """Format any value as text, preserving nulls.

    Strings are unchanged, booleans become ``True`` or ``False``, numbers with a fractional part keep at least one
    decimal place, and arrays and objects become compact JSON.
    """
    compact_json = remove_redundant_escapes(
        _remove_string_markers(decode_container(deduplicate_keys(value)))
    )
    return when(_is_container(value), compact_json).otherwise(scalar_text(value))


def scalar_text(value: Column) -> Column:
    """Format a string, number or boolean as in :func:`value_text`; null for other types."""
    # The parser uses scientific notation below 0.001 and from 10^7. Output uses decimal notation from 0.0001 up to 10^16.
    needs_decimal_notation = value.contains("E") & value.rlike(
        r"\A[-0-9.]++E(?:-4|[7-9]|1[0-5])\z"
    )
    decimal_text = regexp_replace(
        value.try_cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0++\z", ""
    )
    return (
        when(value.startswith(" "), _string_content(value))
        .when(value.isin("true", "false"), translate(value, "tf", "TF"))
        .when(needs_decimal_notation, decimal_text)
        .when(~_is_container(value), value)
    )


def plain_csv_record(values: Column, num_fields: int) -> Column:
    """Join an array of ``num_fields`` values as CSV if all are nulls, integers or strings that need no quoting.

    Returns null otherwise. Most rows qualify, and validating and converting a whole row is faster than doing so per field.
    """
    text, digits = r'[^,"\r\n]*', "[-0-9]*"
    row_pattern = rf"\A(?: |(?={digits}(?:,|\z)))((?>{text})(?>, {text}|,{digits}){{{num_fields - 1}}})\z"
    matched_row = get(
        regexp_extract_all(array_join(values, ",", ""), lit(row_pattern), 1), 0
    )
    return replace(matched_row, lit(", "), lit(","))


def as_plain_value(text: Column) -> Column:
    """Prepend the string marker that :func:`plain_csv_record` expects."""
    return concat(lit(" "), text)


def from_plain_value(value: Column) -> Column:
    """Strip the string marker added by :func:`as_plain_value`."""
    return substr(value, lit(2))


def extract_matching_string(value: Column, pattern: str) -> Column:
    """Return a string's content if it fully matches ``pattern``, else null. The pattern must not match double quotes."""
    return when(value.rlike(rf"\A (?:{pattern})\z"), from_plain_value(value))


def join_plain_strings(value: Column, separator: str) -> Column:
    """Join an array's elements without parsing it; null unless all are strings that need no escaping."""
    between_outer_quotes = substr(
        value, lit(len('[" ') + 1), length(value) - len('[" "]')
    )
    joined = replace(between_outer_quotes, lit('"," '), lit(separator))
    return when(value.rlike(r'\A\[" [^"\\]*+"(?:," [^"\\]*+")*+\]\z'), joined)


def object_json(value: Column) -> Column:
    """Serialize an object as single-line JSON; null for other types."""
    return when(value.startswith("{"), _remove_string_markers(decode_container(value)))


def for_python(value: Column) -> Column:
    """Serialize a value for :func:`to_python`. Never returns null."""
    return when(_is_container(value), decode_container(value)).otherwise(
        coalesce(value, lit("null"))
    )


def to_python(value: str) -> Any:
    """Deserialize the output of :func:`for_python` into a Python object."""
    text = value.replace('" ', '"')
    return text[1:] if text.startswith(" ") else decode(text)


def array_length(value: Column) -> Column:
    """Return the length of an array; null for other types."""
    # json_array_length is faster than parsing, but returns null if a number has more than 1,000 digits.
    return coalesce(
        json_array_length(_array_or_null(value)), array_size(array_elements(value))
    )


def array_elements(value: Column) -> Column:
    """Return an array's elements as marked values; null for other types."""
    return from_json(_array_or_null(value), "array<string>", _OPTIONS)


def object_elements(value: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys from each array element. Non-object elements become null; non-array input returns null."""
    parse_schema, output_schema = _build_object_schemas(keys)
    return _parse_object_array(value, parse_schema).cast(f"array<{output_schema}>")


def object_count(value: Column) -> Column:
    """Count the objects in an array; 0 for non-array input."""
    return coalesce(array_size(array_compact(object_elements(value, ()))), lit(0)).cast(
        "bigint"
    )


def object_members(value: Column) -> Column:
    """Return an object's members as in :func:`parse_members`; null for other types."""
    return when(
        value.startswith("{"),
        bind(from_json(value, _ALL_KEYS, _OPTIONS), _deduplicate_entries),
    )


def members_of_elements(value: Column) -> Column:
    """Return the members of each object in an array as in :func:`parse_members`; null for non-array input."""
    return transform(
        array_compact(_parse_object_array(value, _ALL_KEYS)), _deduplicate_entries
    )


def find_member(members: Column, key: str) -> Column:
    """Look up a key's value in an array of object members."""
    return get(F.filter(members, lambda entry: entry["json_key"] == key), 0)["value"]


def _parse_single_value(
    json_text: Column, value_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON value, rejecting trailing content.

    Spark ignores everything after the first value. To detect trailing content, the text is wrapped in an array and
    followed by a sentinel, which is parsed as the second element only if there is nothing in between.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            parsed["broken"].isNull() & is_sentinel(get(parsed["pair"], 1)),
            get(parsed["pair"], 0),
        )

    def parse(marked: Column) -> Column:
        wrapped = concat(lit('{"pair":['), marked, lit(f",{_SENTINEL_OBJECT}]}}"))
        return bind(
            from_json(wrapped, f"pair array<{value_type}>, broken string", _OPTIONS),
            unwrap_if_valid,
        )

    return parse_with_fallback(_add_string_markers(json_text), parse, value_type)


def _add_string_markers(json_text: Column) -> Column:
    # Normalize quotes escaped as \u0022 first, or they would not get a marker.
    normalized = regexp_replace(json_text, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"')
    return replace(
        when(json_text.contains("\\u0022"), normalized).otherwise(json_text),
        lit('"'),
        lit('" '),
    )


def _has_sentinel(parsed: Column) -> Column:
    return parsed[_SENTINEL_KEY].isNotNull()


def _parse_object_array(value: Column, object_type: str) -> Column:
    """Parse an array of objects in one pass, falling back to per-element parsing if it contains other types."""

    def parse_element(element: Column) -> Column:
        return when(element.startswith("{"), from_json(element, object_type, _OPTIONS))

    parsed_array = from_json(_array_or_null(value), f"array<{object_type}>", _OPTIONS)
    return coalesce(parsed_array, transform(array_elements(value), parse_element))


def _build_object_schemas(keys: Iterable[str]) -> tuple[str, str]:
    """Build the parse schema, which uses marked keys, and the matching output schema, which uses field names."""
    unique_keys = list(dict.fromkeys(keys))
    marked_keys = [
        " " + key.replace('"', '" ').replace("`", "``") for key in unique_keys
    ]
    parse_fields, output_fields = [*marked_keys, _SENTINEL_KEY], [
        *map(_field_name, unique_keys),
        f"#{_SENTINEL_KEY}",
    ]
    return tuple(
        "struct<" + ",".join(f"`{name}`:string" for name in names) + ">"
        for names in (parse_fields, output_fields)
    )


def _field_name(key: str) -> str:
    """Hex-encode keys not matching ``[a-z0-9_]+``, since JSON keys are case-sensitive and Spark field names are not."""
    return key if re.fullmatch("[a-z0-9_]+", key) else f"#{key.encode().hex()}"


def _deduplicate_entries(parsed: Column) -> Column:
    """Return the last entry for each key of a parsed map.

    The input retains duplicate keys and holds two entries for each key encoded by :func:`fold`.
    """
    keys = map_keys(parsed)

    def build_member(entry: Column, position: Column) -> Column:
        marked_key = when(
            entry["key"] == "of", get(map_values(parsed), position - 1)
        ).otherwise(entry["key"])
        key = string_value(marked_key).alias("json_key")
        return struct(key, position.alias("position"), entry["value"].alias("value"))

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return entry["json_key"].isNotNull() & ~entry["json_key"].eqNullSafe(
                get(sorted_entries, index + 1)["json_key"]
            )

        return F.filter(sorted_entries, is_last)

    entries = transform(map_entries(parsed), build_member)
    needs_deduplication = (size(array_distinct(keys)) < size(keys)) | array_contains(
        keys, "of"
    )
    return when(
        needs_deduplication, bind(sort_array(entries), keep_last_per_key)
    ).otherwise(entries)


def _is_container(value: Column) -> Column:
    return value.startswith("[") | value.startswith("{")


def _array_or_null(value: Column) -> Column:
    return when(value.startswith("["), value)


def _string_content(marked_string: Column) -> Column:
    return _remove_string_markers(substr(marked_string, lit(2)))


def _remove_string_markers(text: Column) -> Column:
    return replace(text, lit('" '), lit('"'))
