"""List every input file, then verify that each was read completely.

Spark silently skips files and folders whose names start with ``_`` or ``.``. The inventory is built independently
of Spark's listing, so it reveals both files that a scan would skip and data that a scan has lost.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill.functions.text import UTF8_BOM
from feedmill.operators.counters import total
from feedmill.sources.filesystem import entries, resolve_input
from feedmill.sources.parquet import store_with_metrics
from feedmill.sources.publication import is_run_folder
from feedmill.sources.task_files import UNFINISHED_FILE_PATTERN, TaskFolder
from feedmill.sources.workspace import materialize_with_metrics

# File extensions that Spark decompresses, mapped to the equivalent Arrow codec if there is one.
CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
    ".deflate": None,
    ".lz4": None,
    ".snappy": None,
}

# As in Spark's own listing, a tree level with more folders than this is listed in parallel on the executors.
MAX_SERIAL_FOLDERS = 32
# When a level of a task's subtrees has more folders than this, the task returns them for redistribution.
_MAX_FOLDERS_PER_TASK = 1_024
_FILES_PER_TASK = 1_024

_ENTRIES = pa.schema(
    {"relative_path": pa.string(), "listed_bytes": pa.int64(), "overlooked": pa.bool_()}
)

_ListingFunction = Callable[[str], list[tuple[str, int | None]]]


class IncompleteReadError(OSError):
    """Raised when the data read does not exactly match the inventory."""


class _Entry(NamedTuple):
    """A file or, if ``listed_bytes`` is None, a path that has not been listed yet."""

    relative_path: str
    listed_bytes: int | None = None
    overlooked: bool = False


@dataclass(frozen=True)
class Inventory:
    """A listing of input ``files``, each with its ``relative_path`` under ``folder`` and its ``listed_bytes``.

    Spark's built-in readers find all of them through the glob ``pattern``, except those flagged ``overlooked``.
    """

    folder: str
    pattern: str
    files: DataFrame
    file_count: int
    listed_bytes: int
    overlooked_count: int
    overlooked_bytes: int

    def overlooking(self, condition: Column) -> "Inventory":
        """Return a copy in which files matching ``condition`` are also flagged ``overlooked``."""
        files = self.files.withColumn("overlooked", col("overlooked") | condition)
        aggregates = (
            column.alias(name)
            for name, column in _summary_aggregates().items()
            if name != "pending"
        )
        return replace(self, files=files, **files.agg(*aggregates).first().asDict())


def build_inventory(
    spark: SparkSession, path: str, skip: Sequence[str] = ()
) -> Inventory:
    """Recursively list a file, folder or glob. An existing path is treated literally.

    Every file is included regardless of name, except published runs, in-progress files from this library's tasks and
    Hadoop checksum sidecar files. ``skip`` adds patterns for other hidden names that hold no data, such as
    ``_temporary``. Raises FileNotFoundError if the input does not exist.
    """
    folder, pattern, roots = resolve_input(spark, path)
    walk = partial(
        _walk, skip=(UNFINISHED_FILE_PATTERN, *skip), colons_fail=rejects_colons(folder)
    )
    if TaskFolder.is_reachable(folder):
        listing = walk(
            TaskFolder(folder).entries, list(map(_Entry, roots)), MAX_SERIAL_FOLDERS
        )
    else:
        listing = walk(
            partial(entries, spark, folder), list(map(_Entry, roots)), math.inf
        )

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = [_Entry(**row) for row in batch.to_pylist()]
            limit = max(len(pending), _MAX_FOLDERS_PER_TASK)
            yield from _to_arrow_table(
                walk(TaskFolder(folder).entries, pending, limit)
            ).to_batches()

    level_dfs = [spark.createDataFrame(_to_arrow_table(listing))]
    summaries = [_summarize_entries(listing)]
    while pending_count := summaries[-1].pop("pending"):
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            pending_count // _MAX_FOLDERS_PER_TASK,
        )
        pending_df = level_dfs[-1].where(isnull("listed_bytes")).repartition(num_tasks)
        descendants_df = pending_df.mapInArrow(
            walk_partition, from_arrow_schema(_ENTRIES)
        )
        level_df, metrics = materialize_with_metrics(
            descendants_df, "listing", **_summary_aggregates()
        )
        level_dfs.append(level_df)
        summaries.append(metrics)
    files = reduce(DataFrame.union, level_dfs).where(isnotnull("listed_bytes"))
    return Inventory(
        folder,
        pattern,
        files,
        **{name: sum(summary[name] for summary in summaries) for name in summaries[0]},
    )


def reconcile(inventory: Inventory, read_stats_df: DataFrame, path: str) -> DataFrame:
    """Store the inventory joined with per-file read statistics; raise :class:`IncompleteReadError` on a mismatch.

    ``read_stats_df`` has one row per file that produced a line, with its :func:`file_key`, ``line_count``,
    ``line_bytes`` and any other counts. Counts default to 0 for other files. A file was read completely if it still
    has its listed size and that equals ``line_bytes`` plus ``framing_bytes`` (line feeds and any stripped BOM).
    Compressed files have null ``framing_bytes``; the decoder fails the scan if they are truncated.
    """
    count_cols = [name for name in read_stats_df.columns if name != "file_key"]
    full_path = concat(lit(f"{inventory.folder.rstrip('/')}/"), "relative_path")
    listed_df = inventory.files.withColumn("file_key", xxhash64(full_path))
    joined_df = listed_df.join(read_stats_df, "file_key", "full").fillna(0, count_cols)
    if TaskFolder.is_reachable(inventory.folder):
        joined_df = _repartition_by_file_count(joined_df, inventory)
        overhead = _measure_file_overhead(inventory.folder)
    else:
        overhead = _fallback_file_overhead()

    size = col("listed_bytes")
    framing = when(
        ~is_compressed(col("relative_path")),
        col("line_count") + col("edges.extra_bytes"),
    )
    is_complete = (col("edges.size") == size) & (
        framing.isNull() | (col("line_bytes") + framing == size)
    )
    checked_df = joined_df.withColumn("edges", overhead).select(
        "relative_path",
        size,
        *count_cols,
        framing.alias("framing_bytes"),
        coalesce(is_complete, lit(False)).alias("whole"),
    )
    failed_path = when(
        ~col("whole"),
        coalesce("relative_path", lit("a file that appeared after the listing")),
    )
    stored_df, metrics = store_with_metrics(
        checked_df, path, faulty=count(failed_path), example=F.min(failed_path)
    )
    if metrics["faulty"]:
        raise IncompleteReadError(
            f"{metrics['faulty']} file(s) in {inventory.folder} were not read as listed, such as {metrics['example']}"
        )
    return stored_df


def with_modification_time(files: DataFrame, inventory: Inventory) -> DataFrame:
    """Add each file's ``modified`` time in seconds, or null if it is missing or inaccessible to tasks."""
    folder = inventory.folder
    if not TaskFolder.is_reachable(folder):
        return files.withColumn("modified", lit(None).cast("bigint"))

    @arrow_udf("bigint")
    def get_mtimes(paths: pa.Array) -> pa.Array:
        return pa.array(map(TaskFolder(folder).modified, paths.to_pylist()), pa.int64())

    return _repartition_by_file_count(files, inventory).withColumn(
        "modified", get_mtimes.asNondeterministic()("relative_path")
    )


def file_key(source_file: Column) -> Column:
    """Hash a scanned file's URI into the join key used by :func:`reconcile`."""
    return xxhash64(_decode_uri(source_file))


def relative_path_from_uri(folder: str, source_file: Column) -> Column:
    """Convert a scanned file's URI to its ``relative_path`` in the inventory of ``folder``."""
    return substr(_decode_uri(source_file), lit(len(folder.rstrip("/")) + 2)).alias(
        "relative_path"
    )


def is_compressed(path: Column) -> Column:
    """Check whether a path has a known compression extension."""
    return concat(lit("."), substring_index(path, ".", -1)).isin(
        *CODECS
    ) & path.contains(".")


def rejects_colons(folder: str) -> bool:
    """Check whether Hadoop fails on file names with colons. Its local file system cannot build their checksum paths."""
    return folder.startswith("file:")


def _repartition_by_file_count(files: DataFrame, inventory: Inventory) -> DataFrame:
    """Repartition by file count rather than data size, since rows are tiny but each needs a storage request."""
    return files.repartition(inventory.file_count // _FILES_PER_TASK + 1)


def _decode_uri(uri: Column) -> Column:
    return when(
        uri.contains("%"), url_decode(F.replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _walk(
    lister: _ListingFunction,
    pending: list[_Entry],
    limit: float,
    skip: Sequence[str],
    colons_fail: bool,
) -> list[_Entry]:
    """List breadth-first until a level exceeds ``limit`` folders. Return the files, then any pending folders."""
    files = []
    while 0 < len(pending) <= limit:
        level = [
            child
            for entry in pending
            for child in _children(lister, entry, skip, colons_fail)
        ]
        files += [entry for entry in level if entry.listed_bytes is not None]
        pending = [entry for entry in level if entry.listed_bytes is None]
    return files + pending


def _children(
    lister: _ListingFunction, parent: _Entry, skip: Sequence[str], colons_fail: bool
) -> Iterator[_Entry]:
    sizes = dict(lister(parent.relative_path))
    for path, size in sizes.items():
        name = path.rpartition("/")[2]
        is_hidden = _is_hidden(name, is_folder=size is None)
        is_checksum = (
            is_hidden
            and fnmatchcase(name, ".*.crc")
            and path.removesuffix(name) + name[1:-4] in sizes
        )
        if (
            is_checksum
            or is_hidden
            and any(fnmatchcase(name, pattern) for pattern in skip)
            or is_run_folder(path)
        ):
            continue
        yield _Entry(
            path,
            size,
            parent.overlooked
            or is_hidden
            or (colons_fail and size is not None and ":" in name),
        )


def _is_hidden(name: str, is_folder: bool) -> bool:
    """Check whether Spark's file listing would skip this name."""
    if is_folder and name.startswith(("_metadata", "_common_metadata")):
        return False
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )


def _to_arrow_table(listing: list[_Entry]) -> pa.Table:
    return pa.Table.from_pylist([entry._asdict() for entry in listing], _ENTRIES)


def _summarize_entries(listing: list[_Entry]) -> dict[str, int]:
    files = [entry for entry in listing if entry.listed_bytes is not None]
    overlooked_sizes = [entry.listed_bytes for entry in files if entry.overlooked]
    return {
        "pending": len(listing) - len(files),
        "file_count": len(files),
        "listed_bytes": sum(entry.listed_bytes for entry in files),
        "overlooked_count": len(overlooked_sizes),
        "overlooked_bytes": sum(overlooked_sizes),
    }


def _summary_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that compute the metrics of :func:`_summarize_entries` on a DataFrame."""
    overlooked_size = when(col("overlooked"), col("listed_bytes"))
    return {
        "pending": count_if(isnull("listed_bytes")),
        "file_count": count("listed_bytes"),
        "listed_bytes": total("listed_bytes"),
        "overlooked_count": count(overlooked_size),
        "overlooked_bytes": total(overlooked_size),
    }


def _measure_file_overhead(folder: str) -> Column:
    """Measure each file's current ``size`` and ``extra_bytes``: the length of any BOM, less 1 for a missing final LF."""

    def measure_file(task_folder: TaskFolder, path: str) -> tuple[int, int]:
        with task_folder.open(path) as file:
            size = file.size()
            bom_bytes = len(UTF8_BOM) if file.read(len(UTF8_BOM)) == UTF8_BOM else 0
            return size, bom_bytes - (
                size > bom_bytes and file.read_at(1, size - 1) != b"\n"
            )

    @arrow_udf("size bigint, extra_bytes bigint")
    def measure_files(paths: pa.Array) -> pa.Array:
        task_folder = TaskFolder(folder)
        result_type = pa.struct({"size": pa.int64(), "extra_bytes": pa.int64()})
        return pa.array(
            [path and measure_file(task_folder, path) for path in paths.to_pylist()],
            result_type,
        )

    return measure_files.asNondeterministic()("relative_path")


def _fallback_file_overhead() -> Column:
    """When tasks cannot open files, accept any size difference that a BOM or a missing final LF could explain."""
    size_diff = col("listed_bytes") - col("line_bytes") - col("line_count")
    allowed_diffs = [
        bom_bytes - missing_lf
        for bom_bytes in (0, len(UTF8_BOM))
        for missing_lf in (0, 1)
    ]
    extra_bytes = when(size_diff.isin(allowed_diffs), size_diff).otherwise(0)
    return struct(col("listed_bytes").alias("size"), extra_bytes.alias("extra_bytes"))
