"""Helpers to avoid recomputing expensive expressions and DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent its expression from being inlined into downstream filters.

    Catalyst pushes a filter through a projection by inlining it, which would parse a line once per predicate.
    Predicate pushdown stops at a generator, so the column is produced by exploding a single-element array.
    """
    return rows.withColumn(name, explode(array(expression)))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
