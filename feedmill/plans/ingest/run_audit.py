"""Validate a published run against its own manifest and report, for example after a copy or before a load."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from feedmill.clubs.tables import unpacked_deliveries
from feedmill.operators.counters import (
    CHILD_COUNTER,
    DEAD_LETTER_COUNTER,
    ERROR_COUNTER,
    INVALID_COUNTER,
    LINE_COUNTER,
    PARENT_COUNTER,
    total,
)
from feedmill.plans.ingest.normalize import run_feed
from feedmill.plans.ingest.runs import FAULTS, INVENTORY, ORDERED, FeedRun
from feedmill.sources.csv_files import read_csv, read_records
from feedmill.sources.filesystem import escape_glob, visible_bytes
from feedmill.sources.workspace import work_folder

# Maps each inventory column to the report counter that its sum must match.
_INVENTORY_TOTALS = {
    "line_count": LINE_COUNTER,
    "parent_rows": PARENT_COUNTER,
    "child_rows": CHILD_COUNTER,
    "dead_letters": DEAD_LETTER_COUNTER,
}


def audit_run(run: FeedRun) -> DataFrame:
    """Compare expected (``stated``) and actual (``found``) values per ``output`` and ``measure``; ``holds`` marks a match.

    Row counts and byte sizes of the CSVs and dead letters are checked against the manifest; fault counts and inventory
    totals are checked against the report. A missing output counts as 0 for every metric. Each output is scanned once,
    and each task emits a single row.
    """
    checks = reduce(DataFrame.union, [*_manifest_checks(run), *_report_checks(run)])
    return checks.withColumn("holds", col("stated") == col("found"))


def verify_published_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all archived deliveries, read every output back, and compare it with the run's manifest and report."""
    with unpacked_deliveries(spark, data_dir) as deliveries:
        return audit_run(run_feed(spark, deliveries, work_folder(spark, "verified")))


def _manifest_checks(run: FeedRun) -> Iterator[DataFrame]:
    for name, entry in run.manifest["outputs"].items():
        path = f"{run.folder}/{entry['path']}"
        size_bytes = visible_bytes(run.spark, path)
        header_rows = 0
        if not size_bytes:
            df = run.spark.range(0)
        elif "columns" not in entry:
            df = run.spark.read.text(escape_glob(path), lineSep="\n")
        elif run.manifest["layout"] == ORDERED:
            # Bypass the part index, which would hide any records it does not cover.
            df = read_records(run.spark, path, entry["columns"])
            header_rows = 1
        else:
            df = read_csv(run.spark, path, entry["columns"])
        size_metrics = (
            {"bytes": (entry["bytes"], lit(size_bytes))} if "bytes" in entry else {}
        )
        yield _build_checks(
            name, df, rows=(entry["rows"], count("*") - header_rows), **size_metrics
        )


def _report_checks(run: FeedRun) -> Iterator[DataFrame]:
    def read_output(name: str, schema: str) -> DataFrame:
        path = f"{run.folder}/{name}"
        return run.spark.read.schema(schema).parquet(
            *([escape_glob(path)] if visible_bytes(run.spark, path) else [])
        )

    expected = run.counters
    yield _build_checks(
        "faults",
        read_output(FAULTS, "dead_letter string"),
        rows=(expected[INVALID_COUNTER] + expected[ERROR_COUNTER], count("*")),
        dead_letters=(expected[DEAD_LETTER_COUNTER], count("dead_letter")),
    )
    totals = {
        column: (expected[counter], total(column))
        for column, counter in _INVENTORY_TOTALS.items()
    }
    yield _build_checks(
        "inventory",
        read_output(INVENTORY, ", ".join(f"{column} bigint" for column in totals)),
        **totals,
    )


def _build_checks(
    output: str, df: DataFrame, **metrics: tuple[int, Column]
) -> DataFrame:
    """Build one row per metric from its expected value and the aggregate that computes its actual value."""
    checks = (
        struct(
            lit(output),
            lit(metric),
            lit(expected).cast("bigint"),
            actual.cast("bigint"),
        )
        for metric, (expected, actual) in metrics.items()
    )
    aggregated = df.agg(array(*checks).alias("claims"))
    return aggregated.select(inline("claims")).toDF(
        "output", "measure", "stated", "found"
    )
