"""String helpers for trimming, label normalization and simple conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    replace,
    upper,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"
UTF8_BOM = BYTE_ORDER_MARK.encode()
# This encoding maps bytes to characters one-to-one, so string functions can operate on raw bytes.
RAW_BYTES_ENCODING = "ISO-8859-1"


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_label(text: Column) -> Column:
    """Trim, uppercase and replace É with E, so ``" Série a"`` matches ``SERIE A``. Other accents are preserved."""
    return replace(upper(trim_white_space(text)), lit("É"), lit("E"))


def or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def join_texts(texts: Column, separator: str = "|") -> Column:
    """Join an array of strings, skipping null elements. A null array returns an empty string."""
    return concat_ws(separator, texts)


def parse_small_integer(text: Column, *, signed: bool = False) -> Column:
    """Parse an integer of one to nine ASCII digits. Anything else, such as ``27.0``, returns null."""
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}[0-9]{{1,9}}\z"), text.try_cast("int"))
