"""Byte-exact RFC 4180 files: UTF-8 without a byte-order mark, minimal quoting, CRLF, and a header even with no rows."""

import csv
import io
import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    encode,
    from_json,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    split_part,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedmill.functions.csv_text import RECORD_END
from feedmill.functions.text import RAW_BYTES_ENCODING
from feedmill.operators.numbering import with_scan_position, split_columns
from feedmill.sources.filesystem import find, escape_glob, read_text, write_text

PART_BYTES = 128 << 20
# Sidecar file of an ordered CSV, listing the record count of each part file, including the header.
PART_INDEX = "_index.json"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33
# Part files are numbered with five digits; beyond that, name order no longer matches partition order.
_MAX_ORDERED_PARTS = 100_000
# Fraction of rows sampled to estimate the output size. Affects only the number of part files, never the data.
_SAMPLE_FRACTION = 0.01


def header_record(header: Sequence[str]) -> str:
    """Encode column names as one CSV record, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(header)
    return buffer.getvalue().removesuffix(RECORD_END)


def with_header(records: Column, header: Sequence[str]) -> Column:
    """Prepend the header to the first row of each partition. ``records`` holds encoded records, or null if none."""
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    return when(
        is_first_row, concat_ws(RECORD_END, lit(header_record(header)), records)
    ).otherwise(records)


def write_csv(
    rows: DataFrame, record: Column, header: Sequence[str], path: str
) -> None:
    """Write one encoded ``record`` per row, without a shuffle. Every part file is a complete CSV with the header."""
    body_df = rows.select(record.alias("record")).select(
        with_header(col("record"), header)
    )
    _write_records(
        _single_record_df(rows.sparkSession, header_record(header)).union(body_df), path
    )


def write_csv_in_order(
    rows: DataFrame,
    record: Column,
    header: Sequence[str],
    path: str,
    order: Sequence[str],
    part_bytes: int = PART_BYTES,
    total_bytes: int | None = None,
) -> None:
    """Write sorted records so that the part files, concatenated in name order, form one CSV with a single header.

    The first ``order`` column must not be null: the header sorts first by being the only record with a null there.
    Part files are about ``part_bytes`` each, or smaller if cores would otherwise be idle. Pass ``total_bytes`` to skip
    size estimation. Record counts for the part index are collected during the write.
    """
    spark = rows.sparkSession
    parts_by_size = math.ceil(
        (_estimate_csv_bytes(rows, record) if total_bytes is None else total_bytes)
        / part_bytes
    )
    num_parts = min(
        max(parts_by_size, spark.sparkContext.defaultParallelism), _MAX_ORDERED_PARTS
    )
    header_df = _single_record_df(spark, header_record(header))
    records_df = rows.select(record.alias("record"), *order).unionByName(
        header_df, allowMissingColumns=True
    )
    sorted_df = records_df.repartitionByRange(num_parts, *order).sortWithinPartitions(
        *order
    )
    # With a bin for every partition, no bins are merged and the histogram is exact.
    observation = Observation()
    histogram = histogram_numeric("part", lit(num_parts + 1)).alias("per_part")
    observed_df = sorted_df.select(
        "record", spark_partition_id().alias("part")
    ).observe(observation, histogram)
    _write_records(observed_df.select("record"), path)
    write_text(
        spark,
        f"{path}/{PART_INDEX}",
        json.dumps({"records": _to_dense_part_counts(observation.get["per_part"])})
        + "\n",
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read RFC 4180 files with a header as text, keeping spaces, backslashes and line breaks. Empty fields are null."""
    return _csv_reader(spark, columns).csv(escape_glob(path), header=True)


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Like :func:`read_csv`, but treat every record as data, including any header."""
    return _csv_reader(spark, columns).csv(escape_glob(path))


def read_csv_in_order(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    first: int = 0,
    last: int | None = None,
) -> DataFrame:
    """Read the output of :func:`write_csv_in_order` in one scan, adding a ``record_number`` (0 for the header).

    Only the part files containing records ``first`` through ``last`` are opened. If the part index is missing, an
    extra scan counts the records first.
    """
    # Decoding as UTF-8 would strip a leading U+FEFF from a part file's first field as a byte-order mark.
    raw_df = _csv_reader(spark, columns).csv(
        escape_glob(path), encoding=RAW_BYTES_ENCODING
    )
    part_id = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
    if find(spark, path, PART_INDEX):
        part_counts = json.loads(read_text(spark, f"{path}/{PART_INDEX}"))["records"]
    else:
        part_counts = _to_dense_part_counts(
            raw_df.groupBy(part_id).count().take(_MAX_ORDERED_PARTS)
        )
    offsets = list(accumulate(part_counts, initial=0))
    last = offsets[-1] if last is None else last

    pruned_df = raw_df.filter(
        part_id.between(
            bisect_right(offsets, first) - 1, bisect_right(offsets, last) - 1
        )
    )
    decoded_cols = [
        encode(name, RAW_BYTES_ENCODING).cast("string").alias(name) for name in columns
    ]
    records_df = with_scan_position(
        pruned_df.select(*split_columns(), part_id.alias("_part"), *decoded_cols)
    )
    record_number = (
        from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
        + col("scan_position")
        - 1
    )
    return records_df.select(record_number.alias("record_number"), *columns).filter(
        col("record_number").between(first, last)
    )


def _estimate_csv_bytes(rows: DataFrame, record: Column) -> float:
    sample_bytes = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .agg(F.sum(octet_length(record) + len(RECORD_END)))
        .first()[0]
        or 0
    )
    return sample_bytes / _SAMPLE_FRACTION


def _to_dense_part_counts(counts: Sequence[tuple[float, float]]) -> list[int]:
    """Convert (part id, count) pairs to a list indexed by part id, with 0 for parts that were not written."""
    counts_by_part = {int(part_id): int(count) for part_id, count in counts}
    return [
        counts_by_part.get(part_id, 0)
        for part_id in range(max(counts_by_part, default=0) + 1)
    ]


def _csv_reader(spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
    schema = StructType([StructField(name, StringType()) for name in columns])
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return spark.read.schema(schema).options(
        multiLine=True, lineSep=RECORD_END, **quote_options
    )


def _single_record_df(spark: SparkSession, text: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(text).alias("record"))


def _write_records(records_df: DataFrame, path: str) -> None:
    # Disable file rollover: a partition's second file would have no header.
    records_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=RECORD_END)
