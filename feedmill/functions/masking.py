"""Mask email addresses and Brazilian taxpayer numbers (CPF) in arbitrary text, in linear time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Placeholders for masked values.
EMAIL_MASK = "[EMAIL_OCULTO]"
CPF_MASK = "[CPF_OCULTO]"

# Token delimiters: space, quotes, braces, brackets, comma, backslash, LF and CR.
_TOKEN_DELIMITERS = r""" "'{}\[\],\\\n\r"""
# Matches start only at token boundaries and never backtrack, which prevents ReDoS on malicious input.
_EMAIL = rf"(?<![^{_TOKEN_DELIMITERS}])[^{_TOKEN_DELIMITERS}@]*+@[^{_TOKEN_DELIMITERS}.]*+\.[^{_TOKEN_DELIMITERS}]*+"

# Java lookbehind uses code points only if the pattern contains a character above U+FFFF, hence the letter U+10400.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
_CPF = rf"(?=\p{{Nd}})(?<!{_WORD_CHARACTER})(?:\p{{Nd}}{{3}}\.){{2}}\p{{Nd}}{{3}}-\p{{Nd}}{{2}}(?!{_WORD_CHARACTER})"


def mask_emails(text: Column, mask: str = EMAIL_MASK) -> Column:
    """Mask every token that contains an ``@`` with a dot anywhere after it."""
    return regexp_replace(text, _EMAIL, _escape_replacement(mask))


def mask_cpfs(text: Column, mask: str = CPF_MASK) -> Column:
    """Mask each standalone ``ddd.ddd.ddd-dd``. Check digits are not validated, and unformatted CPFs are not masked."""
    return regexp_replace(text, _CPF, _escape_replacement(mask))


def mask_text(text: Column) -> Column:
    """Mask emails, then CPFs. Preserves nulls and is idempotent."""
    return (
        when(~text.contains("."), text)
        .when(text.contains("@"), mask_cpfs(mask_emails(text)))
        .otherwise(mask_cpfs(text))
    )


def tokens(text: Column) -> Column:
    """Split text into non-empty tokens on spaces, quotes, braces, brackets, commas, backslashes, LF and CR."""
    return regexp_extract_all(text, lit(f"[^{_TOKEN_DELIMITERS}]++"), 0)


def email_count(text: Column) -> Column:
    """Count the emails that :func:`mask_text` replaces; 0 for null."""
    return (
        when(text.contains("@"), regexp_count(text, lit(_EMAIL)))
        .otherwise(0)
        .cast("bigint")
    )


def cpf_count(text: Column) -> Column:
    """Count the CPFs that :func:`mask_text` replaces, excluding those inside emails; 0 for null."""
    return (
        when(text.contains("."), regexp_count(mask_emails(text), lit(_CPF)))
        .otherwise(0)
        .cast("bigint")
    )


def _escape_replacement(mask: str) -> str:
    return mask.replace("\\", "\\\\").replace("$", "\\$")
