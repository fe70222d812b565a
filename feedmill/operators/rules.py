"""Ordered validation rules and factories for common rule types."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from feedmill.functions.dates import parse_date
from feedmill.functions.json_values import (
    array_length,
    integer_digits,
    member,
    string_value,
)
from feedmill.functions.text import normalize_label

# Prefix of the failure reason when a rule raises an exception on a record.
RULE_RAISED = "RULE_RAISED:"


@dataclass(frozen=True)
class Rule:
    """A record-level predicate and the failure reason to report when it evaluates to false or null.

    For JSON feeds, ``keys`` must list the top-level keys the predicate reads, because no others are parsed.
    """

    reason: str
    passes: Callable[[Column], Column]
    keys: tuple[str, ...] = ()

    def fails(self, record: Column) -> Column:
        """Return whether the record fails the rule. The result is never null."""
        return ~self.passes(record).eqNullSafe(True)

    def verdict(self, record: Column) -> Column:
        """Return the failure reason, or null if the record passes."""
        return when(self.fails(record), self.reason)


def first_failure_reason(record: Column, rules: Sequence[Rule]) -> Column:
    """Return the reason of the first failing rule, or null if all pass. Evaluation stops at the first failure."""
    return coalesce(*(rule.verdict(record) for rule in rules), lit(None).cast("string"))


def required_keys(rules: Iterable[Rule]) -> list[str]:
    """Return the keys that must be parsed to evaluate the rules."""
    return [key for rule in rules for key in rule.keys]


def value_rule(reason: str, key: str, predicate: Callable[[Column], Column]) -> Rule:
    """Build a rule that applies ``predicate`` to the value of ``key``."""
    return Rule(reason, lambda record: predicate(member(record, key)), (key,))


def text_rule(reason: str, key: str) -> Rule:
    """Build a rule that requires a non-empty string."""
    return value_rule(reason, key, lambda value: string_value(value) != "")


def label_rule(reason: str, key: str, allowed: Iterable[str]) -> Rule:
    """Build a rule that requires a string whose normalized form is in ``allowed``."""
    labels = list(allowed)
    return value_rule(
        reason, key, lambda value: normalize_label(string_value(value)).isin(labels)
    )


def date_rule(reason: str, key: str) -> Rule:
    """Build a rule that requires a valid calendar date string in a supported format."""
    return value_rule(
        reason, key, lambda value: parse_date(string_value(value)).isNotNull()
    )


def integer_rule(
    reason: str, key: str, min_value: int | None = None, max_value: int | None = None
) -> Rule:
    """Build a rule that requires an arbitrary-precision integer within the inclusive bounds."""

    def is_valid(value: Column) -> Column:
        digits = integer_digits(value)
        is_unbounded = when(digits.startswith("-"), min_value is None).when(
            digits.isNotNull(), max_value is None
        )
        return coalesce(
            _is_in_range(digits.try_cast("bigint"), min_value, max_value), is_unbounded
        )

    return value_rule(reason, key, is_valid)


def array_rule(
    reason: str, key: str, min_length: int | None = None, max_length: int | None = None
) -> Rule:
    """Build a rule that requires an array whose length is within the inclusive bounds."""
    return value_rule(
        reason,
        key,
        lambda value: _is_in_range(array_length(value), min_length, max_length),
    )


def _is_in_range(
    number: Column, min_value: int | None, max_value: int | None
) -> Column:
    return number.between(
        -(2**63) if min_value is None else min_value,
        2**63 - 1 if max_value is None else max_value,
    )
