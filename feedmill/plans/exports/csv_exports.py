"""Validate the CSV exports of previous runs and load the valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when

from feedmill.clubs.feed import CLUB_FEED, PLAYERS
from feedmill.clubs.tables import read_table
from feedmill.functions.csv_text import RECORD_END, count_csv_records, is_csv
from feedmill.functions.dates import parse_date
from feedmill.functions.text import parse_small_integer
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.numbering import with_scan_position, split_columns
from feedmill.session import small_file_read_settings
from feedmill.sources.archive import unpack, unpacked_id
from feedmill.sources.csv_files import header_record, read_csv
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import temporary_folder, work_folder

OK = "ok"


def with_verdicts(exports: DataFrame) -> DataFrame:
    """Add each file's ``verdict`` (bad_bytes, bad_header, bad_rows or ok) and, if valid, its ``data_rows`` count."""
    text = col("file_bytes").cast("string")
    verdict = when(~is_valid_utf8(text) | text.contains("\0"), "bad_bytes")
    for output in CLUB_FEED.outputs:
        has_header = text.startswith(header_record(output.header) + RECORD_END)
        rows_verdict = when(is_csv(text, len(output.fields)), OK).otherwise("bad_rows")
        verdict = verdict.when(
            (col("file_name") == f"{output.name}.csv") & has_header, rows_verdict
        )
    row_count = when(col("verdict") == OK, count_csv_records(text) - 1).cast("bigint")
    return evaluate_once(
        exports, "verdict", verdict.otherwise("bad_header")
    ).withColumn("data_rows", row_count)


def read_player_files(spark: SparkSession, path: str) -> DataFrame:
    """Read valid player CSVs as typed rows with ``source_file`` and ``record_number``. Empty or invalid cells are null."""
    records = with_scan_position(
        read_csv(spark, path, PLAYERS.columns).select(
            *split_columns(), *PLAYERS.columns
        )
    )
    int_cols = {
        name: parse_small_integer(col(name), signed=True)
        for name in ("age", "goals", "shirt_number")
    }
    typed = records.withColumns(
        {**int_cols, "debut_date": parse_date(col("debut_date"))}
    )
    return typed.select(
        "source_file", col("scan_position").alias("record_number"), *PLAYERS.columns
    )


def load_player_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return typed rows from the valid player files. Corrupt files are quarantined in full."""
    spark = exports.sparkSession
    validated = with_verdicts(exports.filter(col("file_name") == f"{PLAYERS.name}.csv"))
    is_valid = col("verdict") == OK
    export_id = unpacked_id(col("source_file")).alias("export_id")
    with temporary_folder(spark, "unpacked") as staging_dir, Publication(
        spark, output_dir
    ).new_run() as run_dir:
        validated.filter(~is_valid).drop("data_rows").write.parquet(
            f"{run_dir}/quarantine"
        )
        unpack(validated.filter(is_valid), "export_id", ".csv", staging_dir)
        with small_file_read_settings(spark):
            players = read_player_files(spark, staging_dir).select(
                export_id, "record_number", *PLAYERS.columns
            )
            return store(players, f"{run_dir}/players")


def verify_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archived CSV files for corruption caused by failed writes or restarts."""
    return with_verdicts(read_table(spark, data_dir, "csv_exports")).select(
        "export_id", "verdict", "data_rows"
    )


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid archived player files into a typed table."""
    return load_player_exports(
        read_table(spark, data_dir, "csv_exports"), work_folder(spark, "loaded-exports")
    )
