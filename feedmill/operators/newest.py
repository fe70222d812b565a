"""Deduplicate by key using aggregation, which, unlike a window function, reduces hot keys on the map side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ranked by the ``order`` columns."""
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(payload, struct(*order)).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def newest_value(value: Column, order: Sequence[str]) -> Column:
    """Aggregate to the latest non-null value, as ranked by the ``order`` columns."""
    return max_by(value, when(value.isNotNull(), struct(*order)))


def oldest_value(value: Column, order: Sequence[str]) -> Column:
    """Aggregate to the earliest non-null value, as ranked by the ``order`` columns."""
    return min_by(value, when(value.isNotNull(), struct(*order)))
