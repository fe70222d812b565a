"""Write multiple outputs of a stream to one partitioned table, so each micro-batch commits them atomically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from feedmill.operators.feed import Feed
from feedmill.operators.mapping import Output
from feedmill.streaming.table import StreamTable


def build_outputs_table(
    lines: DataFrame, outputs: dict[str, Column], keep_cols: Sequence[str], folder: str
) -> StreamTable:
    """Build a table partitioned by output. Each ``outputs`` column holds a line's rows as an array of structs, or null.

    Separate queries would each re-parse the lines and could stop at different micro-batches.
    """
    return StreamTable(
        explode_tagged_outputs(lines, outputs, keep_cols), folder, ("output",)
    )


def explode_tagged_outputs(
    lines: DataFrame, outputs: dict[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode batch or streaming lines into :func:`build_outputs_table` rows.

    Each row is tagged with its ``output`` name and populates the column of that name.
    """
    arrays = lines.select(
        *keep_cols, *(rows.alias(name) for name, rows in outputs.items())
    )
    typed_nulls = {
        name: lit(None).cast(arrays.schema[name].dataType.elementType)
        for name in outputs
    }

    def tag_output_rows(output_name: str) -> Column:
        def tag_row(row: Column) -> Column:
            fields = (
                value.alias(name)
                for name, value in (typed_nulls | {output_name: row}).items()
            )
            return struct(lit(output_name).alias("output"), *fields)

        return coalesce(transform(output_name, tag_row), array())

    return arrays.select(*keep_cols, inline(concat(*map(tag_output_rows, outputs))))


def feed_outputs(feed: Feed) -> dict[str, Column]:
    """Return the parent and child rows of processed lines in the format :func:`build_outputs_table` expects."""

    def to_named_structs(output: Output) -> Column:
        return transform(
            output.name,
            lambda row: struct(
                row["child_index"].alias("child_index"),
                *output.named_cells(row["cells"]),
            ),
        )

    return {output.name: to_named_structs(output) for output in feed.outputs}


def select_output(
    df: DataFrame, output_name: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Select and flatten one output of a :func:`build_outputs_table` table, reading only its partition."""
    return df.filter(col("output") == output_name).select(
        *keep_cols, f"{output_name}.*"
    )
