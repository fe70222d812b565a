"""Token-level JSON scanning for cases Spark's parser cannot handle: syntax diagnostics and deeply nested input."""

import json
import re
import sys
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace
from pyspark.sql.pandas.types import from_arrow_type

from feedmill.functions.text import BYTE_ORDER_MARK

_SPACE = re.compile(r"[ \t\r\n]*+")
_OPEN_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+')
_SCALAR = re.compile(
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
# Everything that is syntactically significant: escapes, literals, numbers, punctuation and whitespace.
_GRAMMAR = r'\\u\p{XDigit}{4}|\\.|true|false|null|(?<=[0-9])[eE]|[-+.0-9"{}\[\],:\x00-\x20\ufeff]'
_UP_TO_CONTENT = rf"(?s)\G((?:{_GRAMMAR})*+)."
# Only a leading zero affects validity, so all other digits can be masked.
_MASKABLE_DIGIT = "[2-9]|(?<=[0-9.])0"
_DIAGNOSIS_TYPE = pa.struct([("cause", pa.string()), ("char_offset", pa.int64())])


class JsonSyntaxError(ValueError):
    """Raised at the first RFC 8259 violation, with the cause and offset as arguments."""


def outline(text: Column) -> Column:
    """Mask letters as ``x`` and digits as ``1`` wherever this preserves the result of :func:`diagnose_json`.

    The output reveals no names, addresses or numbers, so it is safe to store for later diagnosis.
    """
    return regexp_replace(
        regexp_replace(text, _UP_TO_CONTENT, "$1x"), _MASKABLE_DIGIT, "1"
    )


def diagnose_json(text: Column) -> Column:
    """Return the ``cause`` and ``char_offset`` (in code points) of the first JSON syntax error in trimmed text.

    Outside strings, the cause is ``expected_value``, ``expected_key``, ``expected_colon``, ``expected_comma``,
    ``stray_bom`` or ``extra_data``. Inside strings, it is ``control_character``, ``bad_escape``,
    ``bad_unicode_escape`` or ``unterminated_string``. The result never includes input content, and is null for valid
    or null input.
    """

    def diagnose_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _find_first_error(text)
                for text in texts.to_pylist()
            ],
            _DIAGNOSIS_TYPE,
        )

    # Mark as nondeterministic so Spark does not duplicate the call or evaluate it before a filter.
    return arrow_udf(
        diagnose_batch, from_arrow_type(_DIAGNOSIS_TYPE)
    ).asNondeterministic()(text)


def decode(text: str) -> Any:
    """Decode JSON like ``json.loads``, without a nesting limit."""
    try:
        return json.loads(text)
    except RecursionError:
        stack: list[list] = [[]]
        for token in _tokenize(text):
            if token in _CLOSING_BRACKETS:
                stack.append([])
            elif token in _CLOSING_BRACKETS.values():
                items = stack.pop()
                stack[-1].append(
                    items if token == "]" else dict(zip(items[::2], items[1::2]))
                )
            else:
                stack[-1].append(json.loads(token))
        return stack[0][0]


@contextmanager
def integers_of_any_length() -> Iterator[None]:
    """Temporarily disable Python's default 4,300-digit limit on integer/string conversion."""
    previous_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.set_int_max_str_digits(previous_limit)


def _find_first_error(text: str) -> tuple[str, int] | None:
    try:
        deque(_tokenize(text), maxlen=0)
    except JsonSyntaxError as error:
        return error.args
    return None


def _tokenize(text: str) -> Iterator[str]:
    """Yield the brackets, keys and scalars of exactly one JSON value."""
    if text.startswith(BYTE_ORDER_MARK):
        raise JsonSyntaxError("stray_bom", 0)
    bracket_stack: list[str] = []
    pos, expected, can_close = 0, "value", False
    while bracket_stack or expected != "comma":
        pos = _SPACE.match(text, pos).end()
        token = text[pos : pos + 1]
        if can_close and token == bracket_stack[-1]:
            yield bracket_stack.pop()
            expected = "comma"
        elif (expected, token) in (("colon", ":"), ("comma", ",")):
            expected = "key" if token == "," and bracket_stack[-1] == "}" else "value"
            can_close = False
        elif expected == "value" and token in _CLOSING_BRACKETS:
            yield token
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "key" if token == "{" else "value"
            can_close = True
        elif expected in ("key", "value") and token == '"':
            yield (token := _scan_string(text, pos))
            expected, can_close = (
                ("colon", False) if expected == "key" else ("comma", True)
            )
        elif expected == "value" and (scalar_match := _SCALAR.match(text, pos)):
            yield (token := scalar_match[0])
            expected, can_close = "comma", True
        else:
            raise JsonSyntaxError(f"expected_{expected}", pos)
        pos += len(token)
    if (pos := _SPACE.match(text, pos).end()) < len(text):
        raise JsonSyntaxError("extra_data", pos)


def _scan_string(text: str, start: int) -> str:
    end = _OPEN_STRING.match(text, start).end()
    lookahead = text[end : end + 2]
    if lookahead.startswith('"'):
        return text[start : end + 1]
    if lookahead in ("", "\\"):
        raise JsonSyntaxError("unterminated_string", start)
    if lookahead == "\\u":
        raise JsonSyntaxError("bad_unicode_escape", end + 1)
    raise JsonSyntaxError(
        "bad_escape" if lookahead.startswith("\\") else "control_character", end
    )
