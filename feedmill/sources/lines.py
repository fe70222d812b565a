"""Read JSON Lines files as text lines, in parallel splits.

LF is the only line delimiter. A byte-order mark is stripped only at the start of a file. Invalid UTF-8 is replaced
with U+FFFD, so an encoding error corrupts a few characters instead of dropping the whole line.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    unix_seconds,
    when,
)

from feedmill.operators.classify import MAX_LINE_BYTES
from feedmill.operators.numbering import (
    with_scan_position,
    scan_order_columns,
    split_columns,
    split_offsets,
    with_row_numbers,
)
from feedmill.session import small_file_read_settings
from feedmill.sources.filesystem import GLOB_CHARACTER, escape_glob, qualify_path
from feedmill.sources.inventory import (
    Inventory,
    is_compressed,
    rejects_colons,
    build_inventory,
)
from feedmill.sources.long_lines import (
    MAX_HELD_BYTES,
    ExcludedFiles,
    find_files_with_long_lines,
)
from feedmill.sources.overlooked import read_in_ranges, read_overlooked
from feedmill.sources.task_files import TaskFolder
from feedmill.sources.workspace import materialize

# With this many files of at most this average size, Spark's reader spends longer listing and opening than reading.
_MANY_FILES, _SMALL_FILE_BYTES = 1_024, 128 << 10
# By default, Spark ignores new files whose modification time is more than a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"
# Maximum number of duplicate paths Spark may list and keep in memory to plan one batch; see files_per_batch.
_MAX_REPEATED_PATHS = 2**16
# When enabled, this check rejects Spark's row counter at stream startup because its values repeat in every batch.
STREAM_PLAN_CHECK = "spark.sql.streaming.unsupportedOperationCheck"


def line_columns(
    raw_line: Column, max_line_bytes: int = MAX_LINE_BYTES
) -> list[Column]:
    """Return the raw line's ``byte_length`` and its ``line_text`` as valid UTF-8 (null for an oversized line)."""
    byte_length = octet_length(raw_line).cast("bigint")
    line_text = when(
        byte_length < max_line_bytes, make_valid_utf8(raw_line.cast("string"))
    )
    return [byte_length.alias("byte_length"), line_text.alias("line_text")]


def read_lines(
    spark: SparkSession, path: str, max_line_bytes: int = MAX_LINE_BYTES
) -> DataFrame:
    """Read a file, folder or glob as one row per physical line, with scan order, ``byte_length`` and ``line_text``.

    An existing path is treated as a literal, not a glob. Folders are read recursively, regardless of file name.
    """
    return read_inventory_lines(build_inventory(spark, path), max_line_bytes)


def read_inventory_lines(
    inventory: Inventory,
    max_line_bytes: int = MAX_LINE_BYTES,
    max_buffered_bytes: int = MAX_HELD_BYTES,
) -> DataFrame:
    """Read the lines of all files in an inventory.

    The Python reader handles files that Spark skips and files with an oversized line of at least
    ``max_buffered_bytes``, which it measures without buffering. It also handles inputs of many small, uncompressed
    files, because it opens them much faster and avoids a second listing. Both readers produce the same lines.
    """
    if _is_many_small_files(inventory):
        files = inventory.files.filter(col("listed_bytes") > 0)
        return read_in_ranges(
            inventory.folder,
            files,
            inventory.file_count,
            inventory.listed_bytes,
            max_line_bytes,
        )
    spark = inventory.files.sparkSession
    paths = (
        [inventory.pattern] if inventory.file_count > inventory.overlooked_count else []
    )
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    scan = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    if excluded := find_files_with_long_lines(
        inventory, max(max_buffered_bytes, max_line_bytes)
    ):
        scan = excluded.left_out_of(scan)
        inventory = inventory.overlooking(
            excluded.covers(col("relative_path"), col("listed_bytes"))
        )
    if inventory.overlooked_bytes:
        scan = _exclude_unsupported_files(scan, inventory.folder)
    lines = scan.select(
        *scan_order_columns(), *line_columns(col("value"), max_line_bytes)
    )
    return (
        lines.unionByName(read_overlooked(inventory, max_line_bytes))
        if inventory.overlooked_bytes
        else lines
    )


def read_numbered_lines(
    spark: SparkSession, path: str, max_line_bytes: int = MAX_LINE_BYTES
) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_number`` within each file."""
    with small_file_read_settings(spark):
        lines = materialize(read_lines(spark, path, max_line_bytes), "lines")
    # Materialized offsets have a known size, so Spark broadcasts them when small and avoids shuffling the lines.
    return with_row_numbers(
        lines, materialize(split_offsets(lines), "offsets"), "line_number"
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_bytes_per_batch: int,
    max_line_bytes: int = MAX_LINE_BYTES,
    *,
    count_in_jvm: bool = False,
    withheld: ExcludedFiles | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in a folder, regardless of file age.

    ``file_size`` and ``file_modified`` (Unix seconds) identify the file version that was read. Files that an inventory
    marks as ``overlooked`` and files in ``withheld`` are excluded. Scan positions are assigned by a Python worker, or
    by Spark's row counter if ``count_in_jvm`` is set, which requires ``STREAM_PLAN_CHECK`` to be disabled at startup.
    Repeated counter values are safe: positions are only compared within a split, which one task of one batch reads.

    Spark allows one limit per batch, so ``max_files_per_batch`` replaces the byte limit; see :func:`files_per_batch`.
    """
    by_files = {"maxFilesPerTrigger": max_files_per_batch}
    by_bytes = {"maxBytesPerTrigger": max_bytes_per_batch}
    reader = spark.readStream.options(
        **(by_files if max_files_per_batch else by_bytes),
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    scan = reader.text(escape_glob(folder), lineSep="\n", recursiveFileLookup=True)
    scan = _exclude_unsupported_files(
        withheld.left_out_of(scan) if withheld else scan, qualify_path(spark, folder)
    )
    modified = unix_seconds("_metadata.file_modification_time").alias("file_modified")
    columns = [
        "_metadata.file_size",
        modified,
        *line_columns(col("value"), max_line_bytes),
    ]
    if count_in_jvm:
        return scan.select(*scan_order_columns(), *columns)
    return with_scan_position(scan.select(*split_columns(), *columns))


def files_per_batch(inventory: Inventory, max_bytes_per_batch: int) -> int | None:
    """Return a safe limit on the number of files per micro-batch, or None if no limit is needed.

    Spark re-lists the whole batch for every glob-like path in it, such as ``lot [2]/a.jsonl``, so memory use grows
    quadratically with the number of such paths. The limit bounds this for any file order, and keeps a batch of
    average-sized files within ``max_bytes_per_batch``.
    """
    is_glob_like = concat(lit(inventory.folder), "relative_path").rlike(
        GLOB_CHARACTER.pattern
    )
    # A file with a colon in its name may be skipped, but Spark still lists it first.
    listed = inventory.files.filter(
        ~col("overlooked") | col("relative_path").contains(":")
    )
    num_files, num_globs, size = listed.agg(
        count("*"), count_if(is_glob_like), F.sum("listed_bytes")
    ).first()
    if num_files * num_globs <= _MAX_REPEATED_PATHS:
        return None
    listing_limit = max(
        math.isqrt(_MAX_REPEATED_PATHS), _MAX_REPEATED_PATHS // num_globs
    )
    return max(min(listing_limit, max_bytes_per_batch * num_files // max(size, 1)), 1)


def _is_many_small_files(inventory: Inventory) -> bool:
    return (
        inventory.file_count
        >= max(_MANY_FILES, inventory.listed_bytes / _SMALL_FILE_BYTES)
        and TaskFolder.is_reachable(inventory.folder)
        and inventory.files.filter(is_compressed(col("relative_path"))).isEmpty()
    )


def _exclude_unsupported_files(scan: DataFrame, folder: str) -> DataFrame:
    """Exclude file names with colons where unsupported. The filter prunes the listing, so they are never opened."""
    return (
        scan.filter(~col("_metadata.file_name").contains(":"))
        if rejects_colons(folder)
        else scan
    )
