"""Helpers for writing and reading Parquet tables, and for repartitioning small inputs to use all cores."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedmill.session import small_file_read_settings
from feedmill.sources.filesystem import input_bytes, escape_glob, make_folder

_SPLIT_BYTES = 128 * 1024 * 1024
_MAX_FILES_PER_TASK = 4
_MAX_LISTED_PARTITIONS = 1_000


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a new Parquet table and read it back. Fails instead of overwriting if the path exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def store_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`store`, but also collect aggregate metrics during the write to avoid a second scan."""
    observation = Observation()
    stored = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path,
    )
    return stored, observation.get


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table, which may have many partitions or none yet."""
    with small_file_read_settings(spark):
        return spark.read.schema(schema).parquet(escape_glob(path))


def append_new(
    rows: DataFrame,
    path: str,
    partition: str,
    identity: Sequence[str],
    touched: Sequence[Column] | None = None,
) -> DataFrame:
    """Append the rows whose ``identity`` key is not already in their partition, and return the full table.

    The append is idempotent and never rewrites existing files, so it is safe to rerun a load or retry a partial one.
    Only the affected partitions are read, unless there are too many to list. Pass their values as ``touched`` if they
    are known; otherwise ``rows`` is evaluated twice. The partition column must not be null.
    """
    spark = rows.sparkSession
    make_folder(spark, path)
    if touched is None:
        touched = [
            value
            for (value,) in rows.select(partition)
            .distinct()
            .take(_MAX_LISTED_PARTITIONS + 1)
        ]
    existing_rows = read_partitioned(spark, path, rows.schema)
    if len(touched) <= _MAX_LISTED_PARTITIONS:
        existing_rows = existing_rows.filter(col(partition).isin(*touched))
    new_rows = rows.join(existing_rows, [partition, *identity], "left_anti")
    if len(touched) > _MAX_FILES_PER_TASK:
        # Rebalance so that each small partition is written as one file and large ones are split across tasks.
        new_rows = new_rows.hint("rebalance", partition)
    # With the default attempt ID, this commit would also publish files staged by a killed load.
    writer = new_rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(partition).parquet(path)
    return read_partitioned(spark, path, rows.schema)


def is_small(rows: DataFrame) -> bool:
    """Return whether the rows come from files whose total size is less than one full split per core."""
    size = input_bytes(rows)
    return (
        size is not None
        and size < rows.sparkSession.sparkContext.defaultParallelism * _SPLIT_BYTES
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_small(rows)
        else rows
    )
