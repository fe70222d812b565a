"""Post-process the compact JSON that Spark's parser emits for arrays and objects, preserving number formatting."""

from pyspark.sql import Column

from feedmill.functions.binding import apply_sql_lambdas
from feedmill.functions.json_limits import MAX_PARSED_DEPTH, JSON_STRING_PATTERN

# Matches a surrogate pair, or a single escaped character that JSON also allows unescaped.
_REDUNDANT_ESCAPE = r"(?i:\\ud[89ab]..\\ud[c-f]..|\\u(?!00[01]|0022|005c|d[89a-f])....)"
_UNESCAPE_SQL = rf"""text -> array_join(transform(
    regexp_extract_all(text, r'{_REDUNDANT_ESCAPE}|\\.|[^\\]++', 0),
    piece -> if(piece RLIKE r'\A{_REDUNDANT_ESCAPE}', decode(unhex(replace(piece, r'\u')), 'UTF-16BE'), piece)), '')"""

# Compact JSON has no raw control characters, so they are safe placeholders for punctuation that must be skipped.
_PUNCTUATION = "'[]{},:'"
_STAND_INS = "'\x01\x02\x03\x04\x05\x06'"
# A key encoded by json_limits.fold spans two members, which must not be split.
_KEY_OR_STRING = f'"key":{JSON_STRING_PATTERN},|{JSON_STRING_PATTERN}'
_ENCODE_STRINGS_SQL = rf"""text -> array_join(transform(
    regexp_extract_all(text, r'{_KEY_OR_STRING}|[^"]++', 0),
    token -> if(startswith(token, '"'), translate(token, {_PUNCTUATION}, {_STAND_INS}), token)), '')"""

_INNERMOST_CONTAINER = r"[\[{][^\[\]{}]*+[\]}]"
_KEEP_LAST_MEMBERS_SQL = """concat('{', array_join(sort_array(transform(
    array(sort_array(transform(
        split(substr(piece, 2, length(piece) - 2), ','),
        (member, at) -> struct(substring_index(member, ':', 1) AS key, struct(at AS at, member AS text) AS place)))),
    by_key -> filter(by_key, (entry, n) -> NOT entry.key <=> get(by_key, n + 1).key))[0].place).text, ','), '}')"""
# Each pass deduplicates the innermost containers and masks their punctuation, exposing the next nesting level.
_DEDUPLICATE_KEYS_SQL = rf"""text -> aggregate(
    sequence(1, least(regexp_count(text, r'[\[{{]'), {MAX_PARSED_DEPTH})),
    text,
    (rest, pass) -> if(rest < ' ', rest, array_join(transform(
        regexp_extract_all(rest, r'{_INNERMOST_CONTAINER}|(?s).[^\[{{]*+', 0),
        piece -> if(
            piece RLIKE r'\A{_INNERMOST_CONTAINER}',
            translate(if(startswith(piece, '{{'), {_KEEP_LAST_MEMBERS_SQL}, piece), {_PUNCTUATION}, {_STAND_INS}),
            piece)), '')),
    settled -> translate(settled, {_STAND_INS}, {_PUNCTUATION}))"""


def remove_redundant_escapes(json_text: Column) -> Column:
    """Unescape characters that JSON allows as literals. The parser escapes every character above U+FFFF."""
    return apply_sql_lambdas(json_text, _UNESCAPE_SQL)


def deduplicate_keys(container: Column) -> Column:
    """Deduplicate keys in every object of a parsed container, keeping the last occurrence."""
    return apply_sql_lambdas(container, _ENCODE_STRINGS_SQL, _DEDUPLICATE_KEYS_SQL)
