"""Detect very long lines without a full file scan and without loading them into memory.

A line of at least ``n`` bytes cannot fit between two line feeds in the same ``n``-byte block. It is therefore enough to
find the first and last line feed of each block, which takes two small reads for typical line lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lag, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill.functions.text import UTF8_BOM
from feedmill.sources.inventory import Inventory, is_compressed, relative_path_from_uri
from feedmill.sources.task_files import TaskFolder

# Spark's reader buffers several copies of a line before its length can be checked, and cannot handle a 2 GiB line.
MAX_HELD_BYTES = 64 << 20

# Maximum number of file paths collected to the driver for exclusion from Spark's reader.
_MAX_NAMED_FILES = 1_000
# A line feed search starts with a small read and doubles the read size until it finds a match.
_FIRST_READ_BYTES = 16 << 10
_LARGEST_READ_BYTES = 4 << 20
_BLOCKS_PER_TASK = 256

_LINE_FEED_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "text_start": pa.int64(),
        "first_feed": pa.int64(),
        "last_feed": pa.int64(),
    }
)


@dataclass(frozen=True)
class ExcludedFiles:
    """Files under ``folder`` that Spark's reader must not open.

    Matches the paths in ``named`` and, if ``least_size`` is set, any uncompressed file of at least that many bytes.
    """

    folder: str
    named: tuple[str, ...]
    least_size: int | None = None

    def covers(self, relative_path: Column, size: Column) -> Column:
        """Return a predicate that is true for excluded files."""
        by_size = (
            lit(False)
            if self.least_size is None
            else (size >= self.least_size) & ~is_compressed(relative_path)
        )
        return relative_path.isin(*self.named) | by_size

    def left_out_of(self, scan: DataFrame) -> DataFrame:
        """Filter these files out of a batch or streaming scan. Spark pushes the filter down to the file listing."""
        relative_path = relative_path_from_uri(self.folder, col("_metadata.file_path"))
        return scan.where(~self.covers(relative_path, col("_metadata.file_size")))


def find_files_with_long_lines(
    inventory: Inventory, min_bytes: int
) -> ExcludedFiles | None:
    """Return the files with a line of at least ``min_bytes``, or None if there are none or tasks cannot access them.

    If there are too many to collect, the smallest are listed by path and the rest are matched by a size threshold,
    which also excludes larger files that have no long lines.
    """
    if inventory.listed_bytes < min_bytes or not TaskFolder.is_reachable(
        inventory.folder
    ):
        return None
    files = inventory.files.join(
        long_lines(inventory, min_bytes), "relative_path", "left_semi"
    )
    smallest = files.orderBy("listed_bytes").take(_MAX_NAMED_FILES)
    min_size = smallest[-1].listed_bytes if len(smallest) == _MAX_NAMED_FILES else None
    return (
        ExcludedFiles(
            inventory.folder, tuple(file.relative_path for file in smallest), min_size
        )
        if smallest
        else None
    )


def long_lines(inventory: Inventory, min_bytes: int) -> DataFrame:
    """Return the ``relative_path``, ``byte_offset`` and ``byte_length`` of every line of at least ``min_bytes``.

    Lines exclude the trailing LF, and the first line starts after any byte-order mark. Compressed files are skipped
    because they are not seekable. The blocks of a single file, and so of a single line, are distributed across tasks.
    """
    spark = inventory.files.sparkSession
    folder = inventory.folder

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(folder)
        for batch in batches:
            rows = []
            for path, blocks in groupby(batch.to_pylist(), itemgetter("relative_path")):
                with task_folder.open(path) as file:
                    rows += [
                        (
                            path,
                            *find_boundary_line_feeds(file, block["start"], min_bytes),
                        )
                        for block in blocks
                    ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_LINE_FEED_SCHEMA))
            )

    size = col("listed_bytes")
    files = inventory.files.where(
        (size >= min_bytes) & ~is_compressed(col("relative_path"))
    )
    blocks = files.select(
        "relative_path", explode(sequence(lit(0), size, lit(min_bytes))).alias("start")
    )
    estimated_blocks = inventory.listed_bytes // min_bytes + 1
    num_tasks = max(
        estimated_blocks // _BLOCKS_PER_TASK,
        min(estimated_blocks, spark.sparkContext.defaultParallelism),
    )
    line_feeds = (
        blocks.repartition(num_tasks)
        .sortWithinPartitions("relative_path")
        .mapInArrow(probe_blocks, from_arrow_schema(_LINE_FEED_SCHEMA))
    )

    previous_line_feed = lag("last_feed").over(
        Window.partitionBy("relative_path").orderBy("first_feed")
    )
    offset = coalesce(previous_line_feed + 1, "text_start")
    candidate_lines = line_feeds.where(isnotnull("first_feed")).select(
        "relative_path",
        offset.alias("byte_offset"),
        (col("first_feed") - offset).alias("byte_length"),
    )
    return candidate_lines.where(col("byte_length") >= min_bytes)


def find_boundary_line_feeds(
    file: pa.NativeFile, start: int, length: int
) -> tuple[int, int | None, int | None]:
    """Return the offsets of the text start (after any BOM) and of a block's first and last LF. EOF counts as an LF."""
    size = file.size()
    text_start = len(UTF8_BOM) * (file.read_at(len(UTF8_BOM), 0) == UTF8_BOM)
    end = min(start + length, size)
    first = _find_nearest_line_feed(file, start, end, from_end=False)
    if size < start + length:
        return text_start, size if first is None else first, size
    return (
        text_start,
        first,
        (
            None
            if first is None
            else _find_nearest_line_feed(file, first, end, from_end=True)
        ),
    )


def _find_nearest_line_feed(
    file: pa.NativeFile, start: int, end: int, *, from_end: bool
) -> int | None:
    read_size = _FIRST_READ_BYTES
    while (read_size := min(read_size, end - start, _LARGEST_READ_BYTES)) > 0:
        offset = end - read_size if from_end else start
        chunk = file.read_at(read_size, offset)
        if (index := chunk.rfind(b"\n") if from_end else chunk.find(b"\n")) >= 0:
            return offset + index
        start, end = (start, offset) if from_end else (offset + read_size, end)
        read_size *= 2
    return None
