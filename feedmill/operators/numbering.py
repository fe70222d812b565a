"""Assign row numbers in file order, without forcing a whole file through a single task.

A scan tags each row with ``source_file``, ``split_start`` and ``scan_position``, which is consecutive within a split.
Only one summary row per split is shuffled; adding its offset to the scan position gives the row number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id, xxhash64

SPLIT_KEY = ("source_file", "split_start")
SCAN_ORDER = (*SPLIT_KEY, "scan_position")


def split_columns() -> list[Column]:
    """Return the ``source_file`` and ``split_start`` columns. Select them directly from a file scan."""
    return [
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
    ]


def scan_order_columns() -> list[Column]:
    """Return all three ordering columns. Select them directly from a file scan, before any filter."""
    return [*split_columns(), monotonically_increasing_id().alias("scan_position")]


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add a ``scan_position`` that starts at 1 in each split, to a batch or streaming scan with :func:`split_columns`.

    For non-splittable formats, this is already the row number. Spark has no counter that resets for each file, so a
    Python UDF is used. It receives only an eight-byte hash per row, not the row data.
    """
    position_udf = arrow_udf(_count_runs, "bigint").asNondeterministic()
    return df.withColumn("scan_position", position_udf(xxhash64(*SPLIT_KEY)))


def split_offsets(
    df: DataFrame, *aggs: Column, file_col: str = "source_file"
) -> DataFrame:
    """Return one row per split, with the offset from scan positions to 1-based row numbers, plus any extra ``aggs``.

    Numbering restarts for each ``file_col`` value. ``df`` must contain at least the first and last row of each split.
    For splittable formats it must be persisted or materialized, because a second scan may split the files differently.
    """
    first = F.min("scan_position")
    last = F.max("scan_position")
    splits = df.groupBy(file_col, "split_start").agg(
        first.alias("first"), (last - first + 1).alias("size"), *aggs
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(file_col).orderBy("split_start")
    ) - col("size")
    return splits.withColumn("_offset", preceding_rows - col("first") + 1).drop(
        "first", "size"
    )


def with_row_numbers(
    df: DataFrame, offsets: DataFrame, output_col: str, file_col: str = "source_file"
) -> DataFrame:
    """Add row numbers to any subset of the rows summarized by :func:`split_offsets`."""
    joined = df.join(
        offsets.select(file_col, "split_start", "_offset"), [file_col, "split_start"]
    )
    return joined.withColumn(output_col, col("scan_position") + col("_offset")).drop(
        "_offset"
    )


def _count_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield 1-based positions within each run of consecutive equal keys. Runs may span batches."""
    last_key, last_pos = None, 0
    for keys in (batch.to_numpy() for batch in batches if len(batch)):
        indices = np.arange(len(keys))
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        run_starts = np.maximum.accumulate(indices * is_run_start)
        positions = (
            indices
            - run_starts
            + 1
            + (run_starts == 0) * (last_pos if keys[0] == last_key else 0)
        )
        last_key, last_pos = keys[-1], positions[-1]
        yield pa.array(positions)
