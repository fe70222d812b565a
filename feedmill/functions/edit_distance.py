"""Bounded Levenshtein distance with roughly linear cost in string length."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    exists,
    expr,
    flatten,
    length,
    levenshtein,
    lit,
    octet_length,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from feedmill.functions.binding import bind

# Spark's built-in levenshtein is faster up to this length, but is quadratic even with a threshold.
_SHORT_BYTES = 2_000


def edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings, or -1 if it exceeds ``max_edits``."""
    is_short = octet_length(a) <= _SHORT_BYTES
    return when(is_short, levenshtein(a, b, max_edits)).otherwise(
        _diagonal_edit_distance(a, b, max_edits)
    )


def may_be_within_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return a cheap prefilter for strings within ``max_edits``. Allows false positives but no false negatives."""
    return (octet_length(a) > _SHORT_BYTES) | (levenshtein(a, b, max_edits) >= 0)


def _diagonal_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Compute edit distance by repeatedly stripping the common prefix and trying each edit at the first mismatch."""

    def expand_edits(pair: Column) -> Column:
        return array(
            *(
                _skip(pair, lit(offset_a), lit(offset_b))
                for offset_a, offset_b in ((1, 1), (1, 0), (0, 1))
            )
        )

    def step(state: Column, edit_count: Column) -> Column:
        def build_next_state(pairs: Column) -> Column:
            match_distance = when(
                exists(pairs, lambda pair: pair["a"] == pair["b"]), edit_count
            )
            next_pairs = array_distinct(flatten(transform(pairs, expand_edits)))
            return struct(
                coalesce(state["distance"], match_distance).alias("distance"),
                next_pairs.alias("pairs"),
            )

        return bind(transform(state["pairs"], _strip_common_prefix), build_next_state)

    initial_state = struct(
        lit(None).cast("int").alias("distance"), array(_make_pair(a, b)).alias("pairs")
    )
    return coalesce(
        aggregate(sequence(lit(0), lit(max_edits)), initial_state, step)["distance"],
        lit(-1),
    )


def _strip_common_prefix(pair: Column) -> Column:
    def extend_prefix(prefix_length: Column, step_size: Column) -> Column:
        a, b = (substr(pair[side], prefix_length + 1, step_size) for side in "ab")
        return when(
            (a == b) & (length(a) == step_size), prefix_length + step_size
        ).otherwise(prefix_length)

    step_sizes = expr("transform(sequence(30, 0), power -> shiftleft(1, power))")
    return aggregate(
        step_sizes,
        lit(0),
        extend_prefix,
        lambda prefix_length: _skip(pair, prefix_length, prefix_length),
    )


def _skip(pair: Column, offset_a: Column, offset_b: Column) -> Column:
    return _make_pair(substr(pair["a"], offset_a + 1), substr(pair["b"], offset_b + 1))


def _make_pair(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))
