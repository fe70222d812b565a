"""Helpers for archive tables, which store one whole file per row in ``file_bytes``."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    format_string,
    lit,
    percentile_approx,
    posexplode,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from feedmill.functions.text import RAW_BYTES_ENCODING, UTF8_BOM
from feedmill.sources.filesystem import delete_owned_folder, make_folder, qualify_path
from feedmill.sources.parquet import spread
from feedmill.sources.task_files import TaskFolder
from feedmill.sources.workspace import temporary_folder

_FILES_PER_FOLDER, _MAX_FOLDERS = 512, 256
_DELETE_THREADS = 16


def starts_with_bom(content: Column) -> Column:
    """Check whether binary content starts with a UTF-8 byte-order mark (BOM)."""
    return substring(content, 1, len(UTF8_BOM)) == lit(UTF8_BOM)


def split_byte_lines(content: Column) -> Column:
    """Split file content into an array of raw byte lines, stripping a leading BOM and the LFs."""
    text = decode(content, RAW_BYTES_ENCODING)
    segments = split(
        when(starts_with_bom(content), substr(text, lit(len(UTF8_BOM) + 1))).otherwise(
            text
        ),
        "\n",
    )
    is_last_segment_empty = content.isin(b"", UTF8_BOM) | (
        substring(content, -1, 1) == lit(b"\n")
    )
    lines = when(is_last_segment_empty, _drop_last(segments)).otherwise(segments)
    return transform(lines, lambda line: encode(line, RAW_BYTES_ENCODING))


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_bytes`` into one row per line, with a 1-based ``line_number`` and the raw ``line_bytes``."""
    lines_df = files.select(
        "*",
        posexplode(split_byte_lines(col("file_bytes"))).alias(
            "line_number", "line_bytes"
        ),
    )
    return lines_df.withColumn(
        "line_number", col("line_number").cast("bigint") + 1
    ).drop("file_bytes")


def unpack(files: DataFrame, id_column: str, suffix: str, folder: str) -> str:
    """Extract each row byte for byte to ``<id><suffix>`` in ``folder``, and return the folder's qualified path.

    An id may be a relative path. The executors write the files. Each gets its final name only when complete, so task
    retries are safe.
    """
    spark = files.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_folder = TaskFolder(folder)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                with target_folder.create(f"{file_id.as_py()}{suffix}") as stream:
                    stream.write(content.as_buffer())
            yield batch.select([0])

    written_df = spread(files.select(id_column, "file_bytes")).mapInArrow(
        write_files, files.select(id_column).schema
    )
    written_df.write.format("noop").mode("append").save()
    return folder


@contextmanager
def unpacked_in_order(files: DataFrame, id_column: str, suffix: str) -> Iterator[str]:
    """Yield a temporary folder with one extracted file per row, under paths that sort in id order.

    Large file sets are range-partitioned by id into numbered subfolders. These can be written, listed and deleted in
    parallel, whereas a single folder would serialize the operations.
    """
    spark = files.sparkSession
    file_id = col(id_column)
    probabilities = [i / _MAX_FOLDERS for i in range(_MAX_FOLDERS)]
    file_count, quantiles = files.agg(
        count("*"), percentile_approx(file_id, probabilities)
    ).first()
    path = sortable_name(file_id)
    num_folders = min(file_count // _FILES_PER_FOLDER, _MAX_FOLDERS)
    if num_folders > 1:
        upper_bounds = lit(
            [quantiles[i * _MAX_FOLDERS // num_folders] for i in range(1, num_folders)]
        )
        path = format_string(
            "%03d/%s", size(F.filter(upper_bounds, lambda bound: bound < file_id)), path
        )
    with temporary_folder(spark, "unpacked") as folder:
        yield unpack(
            files.select(path.alias("path"), "file_bytes"), "path", suffix, folder
        )
        with ThreadPoolExecutor(_DELETE_THREADS) as pool:
            list(
                pool.map(
                    lambda i: delete_owned_folder(spark, f"{folder}/{i:03d}"),
                    range(num_folders),
                )
            )


def sortable_name(file_id: Column) -> Column:
    """Encode an id as a file name that sorts lexicographically in id order. :func:`unpacked_id` decodes it."""
    return format_string("%016x_%d", file_id.bitwiseXOR(lit(-(2**63))), file_id)


def unpacked_id(source_file: Column) -> Column:
    """Parse the archive row id from the path of a file extracted by :func:`unpack`."""
    stem = substring_index(substring_index(source_file, "/", -1), ".", 1)
    return substring_index(stem, "_", -1).cast("bigint")


def _drop_last(array_col: Column) -> Column:
    """Drop the last element, evaluating the array expression only once."""
    return reverse(F.slice(reverse(array_col), 2, 2**31 - 2))
