"""Work around the limits of Spark's JSON parser, which rejects valid JSON with very long keys or very deep nesting.

:func:`fold` encodes only those parts in a form the parser accepts, and :func:`decode_container` restores them when a
container is converted back to text. Both operate on marked JSON, in which every string starts with a space, so the
sentinel strings they insert cannot collide with data. Encoding never changes whether the JSON is valid, and
:func:`parse_with_fallback` uses it only for input that the parser rejects or may be slow to parse.

* ``"<long key>":`` becomes ``"key":"<long key>","of":``.
* A long integer is quoted. This preserves its digits and avoids a quadratic-time conversion to binary.
* A deeply nested container becomes ``["~<its text in hex>","~"]``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    split,
    when,
)

from feedmill.functions.binding import bind, apply_sql_lambdas

_UNLIMITED = str(2**31 - 1)
STRICT_UNLIMITED_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}

# Maximum nesting depth of a container that the parser can return as text.
MAX_PARSED_DEPTH = 1_000
# A container at _FOLD_DEPTH is encoded if its nesting reaches SAFE_DEPTH.
_FOLD_DEPTH, SAFE_DEPTH = 500, 900
# Input shorter than this never needs encoding.
MIN_FALLBACK_BYTES = 2 * SAFE_DEPTH
# An integer longer than _LONG_DIGITS always spans a full probe of _PROBE_BYTES, regardless of probe alignment.
_LONG_DIGITS, _PROBE_BYTES = 5_000, 100

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,20000}+"'
_LONG_INTEGER = rf"(?<![^:,\[\s])-?[1-9][0-9]{{{_LONG_DIGITS},}}+(?=\s*+(?:[,\]}}]|\z))"
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|{JSON_STRING_PATTERN}(?!\s*+:)|{_SHORT_STRING})*+)({JSON_STRING_PATTERN})'
_UP_TO_LONG_INTEGER = (
    rf'\G((?:{JSON_STRING_PATTERN}|(?!{_LONG_INTEGER})[^"])*+)({_LONG_INTEGER})'
)
_MANY_BRACKETS = rf"\A(?:[^\[{{]*+[\[{{]){{{SAFE_DEPTH}}}+"
_TOKEN = rf'{JSON_STRING_PATTERN}|[^"\[\]{{}}]++|.'

_TOKENIZE_IF_DEEP_SQL = f"text -> if(text RLIKE r'{_MANY_BRACKETS}', regexp_extract_all(text, r'{_TOKEN}', 0), array(text))"
# Split tokens into runs, where every second run is a container to encode.
_SPLIT_RUNS_SQL = f"""tokens -> aggregate(
    tokens,
    struct(1 AS at, 0 AS depth, 0 AS start, false AS deep, array(1) AS cuts),
    (so_far, token) -> CASE
        WHEN token IN ('[', '{{') THEN struct(
            so_far.at + 1 AS at,
            so_far.depth + 1 AS depth,
            if(so_far.depth + 1 = {_FOLD_DEPTH}, so_far.at, so_far.start) AS start,
            so_far.deep OR so_far.depth + 1 >= {SAFE_DEPTH} AS deep,
            so_far.cuts AS cuts)
        WHEN token IN (']', '}}') AND so_far.deep AND so_far.depth = {_FOLD_DEPTH} THEN struct(
            so_far.at + 1 AS at,
            so_far.depth - 1 AS depth,
            0 AS start,
            false AS deep,
            concat(so_far.cuts, array(so_far.start, so_far.at + 1)) AS cuts)
        ELSE struct(
            so_far.at + 1 AS at,
            so_far.depth - int(token IN (']', '}}')) AS depth,
            so_far.start AS start,
            so_far.deep AS deep,
            so_far.cuts AS cuts)
        END,
    found -> transform(
        found.cuts, (cut, n) -> slice(tokens, cut, coalesce(get(found.cuts, n + 1), found.at) - cut)))"""
# The parser can validate a value of any depth as long as it only has to skip it.
_ENCODE_RUNS_SQL = rf"""runs -> array_join(transform(runs, (run, n) -> CASE
    WHEN n % 2 = 0 THEN array_join(run, '')
    WHEN from_json(
        '{{"skip":' || array_join(run, '') || ',"valid":true}}',
        'valid boolean',
        map{sum(STRICT_UNLIMITED_OPTIONS.items(), ())}).valid
    THEN '["~' || hex(regexp_replace(array_join(run, ''), r'({JSON_STRING_PATTERN})|\s++', '$1')) || '","~"]'
    ELSE 'invalid' END), '')"""
_PROBE_LONG_DIGITS_SQL = rf"""bytes -> exists(
    sequence(1, length(bytes), {_LONG_DIGITS - _PROBE_BYTES}),
    at -> string(substring(bytes, at, {_PROBE_BYTES})) RLIKE r'\A[0-9]{{{_PROBE_BYTES}}}')"""
_DECODE_RUNS_SQL = "runs -> array_join(transform(runs, (run, n) -> if(n % 2 = 0, run, string(unhex(run)))), '')"


def parse_with_fallback(
    marked_json: Column, parse: Callable[[Column], Column], parsed_type: str
) -> Column:
    """Parse JSON as is and, only if the result is null, retry after encoding it with :func:`fold`.

    The parser accepts very long integers but takes quadratic time on them, so a small window about every 5,000 bytes
    is probed for digits. Input that may contain such an integer is encoded before the first attempt.
    """

    def parse_with_retry(text: Column) -> Column:
        size_bytes = octet_length(text)
        may_have_long_integer = (size_bytes > _LONG_DIGITS) & apply_sql_lambdas(
            text.cast("binary"), _PROBE_LONG_DIGITS_SQL
        )
        encode_flags = when(size_bytes < MIN_FALLBACK_BYTES, lit([False])).when(
            may_have_long_integer, lit([True])
        )

        def try_parse(parsed: Column, should_encode: Column) -> Column:
            return coalesce(
                parsed, parse(when(should_encode, fold(text)).otherwise(text))
            )

        return aggregate(
            encode_flags.otherwise(lit([False, True])),
            lit(None).cast(parsed_type),
            try_parse,
        )

    return bind(marked_json, parse_with_retry)


def fold(marked_json: Column) -> Column:
    """Encode long keys, long integers and deeply nested containers so the JSON fits the parser's limits."""
    keys_encoded = regexp_replace(marked_json, _UP_TO_LONG_KEY, '$1"key":$2,"of"')
    return apply_sql_lambdas(
        regexp_replace(keys_encoded, _UP_TO_LONG_INTEGER, '$1"$2"'),
        _TOKENIZE_IF_DEEP_SQL,
        _SPLIT_RUNS_SQL,
        _ENCODE_RUNS_SQL,
    )


def decode_container(container: Column) -> Column:
    """Restore the marked JSON of a parsed container by reversing :func:`fold`."""
    hex_decoded = apply_sql_lambdas(split(container, r'\["~|","~"\]'), _DECODE_RUNS_SQL)
    return regexp_replace(hex_decoded, r'"key":|,"of"|"(-?[0-9]++)"', "$1")
