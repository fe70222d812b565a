"""Pad packed sequences into fixed-length training rows and report padding statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    format_string,
    greatest,
    lit,
    raise_error,
    sequence,
    size,
    transform,
    when,
)

from feedmill.llm.packing.sequences import SEQUENCE_TOKENS
from feedmill.operators.counters import total


def training_rows(
    sequences: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the ``sequence_id`` and three integer arrays of length ``capacity`` for each assembled sequence.

    ``input_ids`` holds the tokens, right-padded with ``pad_id``. ``position_ids`` restart at 0 for each piece and
    ``segment_ids`` number the pieces from 1, so attention can be restricted to one document; both are padded with 0.
    Null arrays are treated as empty, and a sequence longer than ``capacity`` raises an error. Other columns are
    ignored. No shuffle is required.
    """

    def pad(values: Column, pad_value: int) -> Column:
        unpadded = coalesce(values.cast("array<int>"), array())
        pad_length = capacity - size(unpadded)
        length_error = raise_error(
            format_string(f"sequence %s has more than {capacity} tokens", "sequence_id")
        )
        return when(pad_length < 0, length_error).otherwise(
            concat(unpadded, array_repeat(lit(pad_value), pad_length))
        )

    lengths = col("pieces.length").cast("array<int>")
    positions = transform(lengths, lambda length: sequence(lit(0), length - 1))
    segments = transform(lengths, lambda length, index: array_repeat(index + 1, length))
    return sequences.select(
        "sequence_id",
        pad(col("token_ids"), pad_id).alias("input_ids"),
        pad(flatten(positions), 0).alias("position_ids"),
        pad(flatten(segments), 0).alias("segment_ids"),
    )


def build_packing_report(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return a one-row summary with the number of ``pieces``, ``tokens``, ``sequences`` and ``padding`` tokens.

    ``least_sequences`` is a lower bound for any packing: the number of sequences needed to hold all tokens or the
    number of pieces longer than half a sequence, whichever is greater. All values are 0 for empty input. Only lengths
    and offsets are read, and each task emits a single partial aggregate.
    """
    num_tokens = total("length")
    num_sequences = count_if(col("offset") == 0)
    capacity_bound = call_function("div", num_tokens + capacity - 1, lit(capacity))
    return packed_pieces.agg(
        count("*").alias("pieces"),
        num_tokens.alias("tokens"),
        num_sequences.alias("sequences"),
        (num_sequences * capacity - num_tokens).alias("padding"),
        greatest(capacity_bound, count_if(2 * col("length") > capacity)).alias(
            "least_sequences"
        ),
    )
