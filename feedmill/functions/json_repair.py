"""Repair slightly malformed JSON. Results are only candidates and must still pass the strict parser.

Bracket matching requires a stack, which no built-in expression provides, so this runs as a Python Arrow UDF.
"""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\]++|\\.)*+")
      | (?P<single_quotes>'(?:[^'\\]++|\\.|'(?!\s*+[:,}\]]))*+')
      | (?P<open>[{\[]) | (?P<close>[}\]]) | (?P<mark>[:,])
      | (?P<word>[^\s{}\[\]:,"']++(?!\s*+\Z))
      | (?P<cut>\S)""",
    re.VERBOSE | re.DOTALL,
)
# Map non-standard literals from other serializers to JSON null, true and false.
_LITERAL_REPLACEMENTS = dict.fromkeys(
    ("NaN", "Infinity", "-Infinity", "None"), "null"
) | {"True": "true", "False": "false"}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_PROPOSALS_TYPE = pa.list_(
    pa.struct([("line_text", pa.string()), ("repairs", pa.string())])
)


def propose_repairs(text: Column) -> Column:
    """Return the repaired ``line_text`` and comma-separated ``repairs`` names for each object in a malformed line.

    Missing values are never inferred: a truncated object is closed after the last value known to be complete.
    """

    def repair_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            [_repair_line(line or "") for line in lines.to_pylist()], _PROPOSALS_TYPE
        )

    return arrow_udf(repair_batch, from_arrow_type(_PROPOSALS_TYPE))(text)


def _repair_line(line: str) -> list[tuple[str, str]]:
    objects, end = [], 0
    while (start := line.find("{", end)) >= 0:
        repairs = {"leading_text"} if line[end:start].strip(" \t,") else set()
        text, end = _repair_object(line, start, repairs)
        if text:
            objects.append((text, repairs))
    if objects and line[end:].strip():
        objects[-1][1].add("trailing_text")
    concatenation_repairs = {"glued"} if len(objects) > 1 else set()
    return [
        (text, ",".join(sorted(repairs | concatenation_repairs)) or "trailing_text")
        for text, repairs in objects
    ]


def _repair_object(line: str, start: int, repairs: set[str]) -> tuple[str, int]:
    """Return the repaired text and end offset of the object at ``start``. Updates ``repairs`` in place."""
    tokens, bracket_stack = [], []
    complete_token_count = complete_depth = 0
    for match in _TOKEN.finditer(line, start):
        kind, token = match.lastgroup, match.group()
        if kind == "cut":
            break
        if kind == "open":
            bracket_stack.append(_CLOSING_BRACKETS[token])
        elif kind == "close":
            bracket_stack.pop()
            if tokens[-1] == ",":
                tokens.pop()
                repairs.add("trailing_comma")
        elif kind == "single_quotes":
            token = _to_double_quoted(token)
            repairs.add(kind)
        elif token in _LITERAL_REPLACEMENTS:
            token = _LITERAL_REPLACEMENTS[token]
            repairs.add("foreign_literal")
        tokens.append(token)
        if not bracket_stack:
            return " ".join(tokens), match.end()
        if kind == "close" or (
            kind not in ("open", "mark")
            and (bracket_stack[-1] == "]" or tokens[-2] == ":")
        ):
            complete_token_count = len(tokens)
            complete_depth = len(bracket_stack)
    repairs.add("cut_off")
    return " ".join(
        [*tokens[:complete_token_count], *reversed(bracket_stack[:complete_depth])]
    ), len(line)


def _to_double_quoted(single_quoted: str) -> str:
    replacements = {"\\'": "'", '"': '\\"'}
    return (
        '"'
        + re.sub(
            r'\\.|"',
            lambda match: replacements.get(match[0], match[0]),
            single_quoted[1:-1],
        )
        + '"'
    )
