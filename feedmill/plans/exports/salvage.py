"""Recover valid records from CSV files corrupted by a failed write or a restart, and quarantine the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from feedmill.clubs.feed import CLUB_FEED
from feedmill.clubs.tables import read_table
from feedmill.functions.binding import bind
from feedmill.functions.csv_text import (
    RECORD_END,
    parse_csv_record,
    csv_record,
    is_csv,
    split_records,
)
from feedmill.functions.masking import mask_text
from feedmill.functions.text import RAW_BYTES_ENCODING, UTF8_BOM
from feedmill.operators.evaluate import evaluate_once
from feedmill.plans.exports.csv_exports import OK, with_verdicts
from feedmill.plans.ingest.runs import csv_name
from feedmill.sources.archive import unpack
from feedmill.sources.csv_files import header_record
from feedmill.sources.parquet import spread, store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import (
    materialize_with_metrics,
    work_folder,
    working_data,
)

SALVAGED = "salvaged"
BAD_CELLS = "bad_cells"
CUT_OFF = "cut_off"

_OUTPUTS_BY_FILE_NAME = {csv_name(output): output for output in CLUB_FEED.outputs}


def with_records(exports: DataFrame) -> DataFrame:
    """Replace the ``file_bytes`` of clubs and players files with ``records``, each an ``outcome`` and a ``text``.

    Strips NUL bytes and a leading BOM, accepts bare LF line endings, falls back to Latin-1 for records that are not
    valid UTF-8, and skips the header if present. Well-formed records with the expected cell count are salvaged and
    re-encoded. Unterminated records are ``cut_off`` and the rest are ``bad_cells``; both are masked. An unclosed quote
    merges everything up to the next unmatched quote into one record, since the cell boundaries are ambiguous.
    """
    content = replace(decode("file_bytes", RAW_BYTES_ENCODING), lit("\0"))
    without_bom = regexp_replace(
        content, rf"\A{UTF8_BOM.decode(RAW_BYTES_ENCODING)}", ""
    )
    decoded_df = evaluate_once(
        exports, "records", transform(split_records(without_bom), _decode_record)
    )
    data_records = F.filter(
        "records",
        lambda record, index: (index > 0) | (record["text"] != _expected_header()),
    )
    return evaluate_once(
        decoded_df, "records", transform(data_records, _classify_record)
    ).drop("file_bytes")


def salvage_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Publish the recoverable records of corrupt clubs and players files, and return the outcome of every record.

    The run contains ``repaired/<export_id>/<file_name>`` for each corrupt file, the masked unrecoverable records in
    ``quarantine``, and the returned ``records`` table. Nothing is published unless every repaired file passes the
    validation its original failed. Valid files and files with other names are skipped; originals are never modified.
    """
    spark = exports.sparkSession
    corrupt_df = with_verdicts(
        exports.filter(col("file_name").isin(*_OUTPUTS_BY_FILE_NAME))
    ).filter(col("verdict") != OK)
    salvaged_rows = F.filter("records", lambda record: record["outcome"] == SALVAGED)[
        "text"
    ]
    repaired_bytes = concat_ws(
        RECORD_END, _expected_header(), salvaged_rows, lit("")
    ).cast("binary")
    files = with_records(corrupt_df.select("export_id", "file_name", "file_bytes"))
    validated_df = with_verdicts(evaluate_once(files, "file_bytes", repaired_bytes))
    first_invalid_id = F.min(
        when(~col("data_rows").eqNullSafe(size(salvaged_rows)), col("export_id"))
    )

    with working_data(spark), Publication(spark, output_dir).new_run() as run_dir:
        files, metrics = materialize_with_metrics(
            validated_df, "salvage", unsound=first_invalid_id
        )
        if metrics["unsound"] is not None:
            raise RuntimeError(
                f"the repaired export {metrics['unsound']} does not hold its salvaged records"
            )
        unpack(
            files.withColumn("path", concat_ws("/", "export_id", "file_name")),
            "path",
            "",
            f"{run_dir}/repaired",
        )
        records = files.select(
            "export_id", "file_name", posexplode("records").alias("at", "record")
        ).select(
            "export_id",
            "file_name",
            (col("at") + 1).cast("bigint").alias("record_number"),
            "record.*",
        )
        records.filter(col("outcome") != SALVAGED).write.parquet(
            f"{run_dir}/quarantine"
        )
        csv_row = when(col("outcome") == SALVAGED, col("text")).alias("csv_row")
        return store(
            records.select("export_id", "record_number", "outcome", csv_row),
            f"{run_dir}/records",
        )


def salvage_damaged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all corrupt archived CSV files, and report whether each of their records was recovered."""
    return salvage_exports(
        spread(read_table(spark, data_dir, "csv_exports")),
        work_folder(spark, "salvaged"),
    )


def _expected_header() -> Column:
    headers = (
        when(col("file_name") == name, header_record(output.header))
        for name, output in _OUTPUTS_BY_FILE_NAME.items()
    )
    return coalesce(*headers)


def _decode_record(raw: Column) -> Column:
    """Decode a raw record (one byte per character, including its line ending) into ``text`` and an ``ended`` flag."""
    is_terminated = raw.endswith("\n") & (regexp_count(raw, lit('"')) % 2 == 0)
    text = coalesce(
        try_validate_utf8(encode(raw, RAW_BYTES_ENCODING).cast("string")), raw
    )
    stripped_text = when(is_terminated, regexp_replace(text, r"\r?\n\z", "")).otherwise(
        text
    )
    return struct(stripped_text.alias("text"), is_terminated.alias("ended"))


def _classify_record(record: Column) -> Column:
    text = record["text"]
    terminated_text = concat(record["text"], lit(RECORD_END))
    checks = (
        when(col("file_name") == name, is_csv(terminated_text, len(output.fields)))
        for name, output in _OUTPUTS_BY_FILE_NAME.items()
    )
    reencoded_text = when(
        text.contains('"'), bind(parse_csv_record(text), csv_record)
    ).otherwise(text)

    def build_result(outcome: Column) -> Column:
        output_text = when(outcome == SALVAGED, reencoded_text).otherwise(
            mask_text(text)
        )
        return struct(outcome.alias("outcome"), output_text.alias("text"))

    return bind(
        when(~record["ended"], CUT_OFF)
        .when(coalesce(*checks), SALVAGED)
        .otherwise(BAD_CELLS),
        build_result,
    )
