"""Column expressions for RFC 4180 CSV: encode and split records, and validate whole files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

RECORD_END = "\r\n"

_NEEDS_QUOTES = r'[,"\r\n]'
_CELL = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_UP_TO_RECORD_END = r'\G(?:[^"\n]++|"[^"]*+")*+\n'


def csv_record(cells: Column) -> Column:
    """Encode an array of strings as one CSV record, without a line terminator.

    A cell is quoted only if it contains a comma, double quote, CR or LF. Nulls become empty cells. Spark's CSV writer
    cannot be used here: with CRLF line terminators it also rewrites each LF inside a value.
    """

    def encode(cell: Column) -> Column:
        quote = lit('"')
        quoted = concat(quote, replace(cell, quote, lit('""')), quote)
        return when(cell.rlike(_NEEDS_QUOTES), quoted).otherwise(cell)

    encoded = when(
        concat_ws("", cells).rlike(_NEEDS_QUOTES), transform(cells, encode)
    ).otherwise(cells)
    return array_join(encoded, ",", "")


def parse_csv_record(record: Column) -> Column:
    """Parse a well-formed CSV record with no line terminator into cells. Inverse of :func:`csv_record`."""

    def decode(cell: Column) -> Column:
        unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1), decode
    )


def split_records(text: Column) -> Column:
    """Split text after each LF preceded by an even number of double quotes. Any remainder is the last element."""
    return regexp_extract_all(text, lit(rf"{_UP_TO_RECORD_END}|(?s).++"), 0)


def is_csv(text: Column, cell_count: int) -> Column:
    """Check whether the text consists entirely of CRLF-terminated records with ``cell_count`` cells each."""
    return text.rlike(rf"\A(?:{_CELL}(?:,{_CELL}){{{cell_count - 1}}}+\r\n)*+\z")


def count_csv_records(text: Column) -> Column:
    """Count the records in text that passes :func:`is_csv`."""
    return regexp_count(text, lit(_UP_TO_RECORD_END))
