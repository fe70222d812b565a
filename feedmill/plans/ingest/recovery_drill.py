"""Verify on the target storage that publishing is atomic and that readers can discover all outputs of a run."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, octet_length

from feedmill.clubs.feed import CLUB_FEED, CLUBS, PLAYERS, build_club_feed
from feedmill.clubs.tables import unpacked_deliveries
from feedmill.functions.csv_text import RECORD_END, csv_record
from feedmill.operators.counters import total
from feedmill.operators.feed import Feed
from feedmill.plans.ingest.normalize import run_feed
from feedmill.plans.ingest.runs import FeedRun, current_run
from feedmill.sources.workspace import materialize, work_folder


class DrillAbort(Exception):
    """Raised to deliberately abort a run during a recovery drill."""


def simulate_aborted_run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    old_feed: Feed,
    new_feed: Feed,
) -> DataFrame:
    """Publish with ``old_feed``, abort a ``new_feed`` run after its first output, then rerun it to completion.

    Returns one row per attempt, with the attempt visible to readers immediately afterwards and its row counts.
    """

    def abort(output_name: str) -> None:
        raise DrillAbort(f"aborted after {output_name}")

    attempts = [
        {"feed": old_feed},
        {"feed": new_feed, "on_written": abort},
        {"feed": new_feed},
    ]
    attempt_by_run_dir, results = {}, []
    for attempt, options in enumerate(attempts, 1):
        with suppress(DrillAbort):
            attempt_by_run_dir[
                run_feed(spark, input_path, output_dir, **options).folder
            ] = attempt
        visible_run = current_run(spark, output_dir)
        attempt_cols = lit(attempt).alias("attempt"), lit(
            attempt_by_run_dir[visible_run.folder]
        ).alias("visible_attempt")
        results.append(
            materialize(
                _count_output_rows(visible_run).select(*attempt_cols, "*"),
                "drill-finding",
            )
        )
    return reduce(DataFrame.unionByName, results)


def audit_current_run(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every output of the current run as described by its manifest, and count the rows and bytes read."""
    run = current_run(spark, output_dir)
    if run is None:
        raise FileNotFoundError(f"nothing is published in {output_dir}")

    def audit_output(name: str, entry: dict) -> DataFrame:
        if "columns" in entry:
            df = run.rows(name)
            row_bytes = octet_length(csv_record(array(*entry["columns"]))) + len(
                RECORD_END
            )
        else:
            df = run.dead_letters()
            row_bytes = octet_length("dead_letter") + 1
        return df.agg(
            lit(name).alias("output_name"),
            lit(run.manifest["layout"]).alias("layout"),
            lit(entry["rows"]).cast("bigint").alias("manifest_rows"),
            count("*").alias("rows_read"),
            total(row_bytes).alias("data_bytes"),
        )

    return reduce(
        DataFrame.union,
        (audit_output(*output) for output in run.manifest["outputs"].items()),
    )


def read_current_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all archived deliveries once per layout, and audit the run visible to consumers after each publish."""
    output_dir = work_folder(spark, "runs")
    audits = []
    with unpacked_deliveries(spark, data_dir) as input_path:
        for run_number, (feed, ordered) in enumerate(
            [(build_club_feed(["SERIE A"]), False), (CLUB_FEED, True)], 1
        ):
            run_feed(spark, input_path, output_dir, feed, ordered=ordered)
            audits.append(
                audit_current_run(spark, output_dir).select(
                    lit(run_number).alias("run_number"), "*"
                )
            )
    return reduce(DataFrame.union, audits)


def verify_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an aborted run on all archived deliveries while extending the allow-list from Serie A to Serie A and B."""
    with unpacked_deliveries(spark, data_dir) as input_path:
        return simulate_aborted_run(
            spark,
            input_path,
            work_folder(spark, "drill"),
            build_club_feed(["SERIE A"]),
            CLUB_FEED,
        )


def _count_output_rows(run: FeedRun) -> DataFrame:
    outputs = {
        "club_rows": run.rows(CLUBS),
        "player_rows": run.rows(PLAYERS),
        "dead_letters": run.dead_letters(),
    }
    tagged_df = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("output")) for name, df in outputs.items()),
    )
    return tagged_df.agg(
        *(count_if(col("output") == name).alias(name) for name in outputs)
    )
