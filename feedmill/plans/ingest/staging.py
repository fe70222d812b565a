"""Stage the batch job's input in a single pass, for either CSV layout.

The pass converts each line, collects the report counters, and produces two small datasets for downstream steps: the
masked faults, and a ledger of per-line counts that is used to number lines and reconcile files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    octet_length,
    posexplode,
    struct,
    to_json,
    when,
)

from feedmill.functions.csv_text import RECORD_END
from feedmill.functions.json_limits import STRICT_UNLIMITED_OPTIONS
from feedmill.operators.classify import DEAD_LETTER_STATUSES, has_status
from feedmill.operators.counters import COUNTER_NAMES, run_counters, total
from feedmill.operators.feed import (
    FAULT_COLUMNS,
    Feed,
    is_faulty,
    malformed_outline,
    process_lines,
)
from feedmill.operators.mapping import Output
from feedmill.operators.numbering import SCAN_ORDER
from feedmill.plans.ingest.runs import csv_name
from feedmill.sources.csv_files import header_record, with_header, write_csv_in_order
from feedmill.sources.filesystem import (
    delete_owned_folder,
    escape_glob,
    rename_if_cheap,
    write_text,
)
from feedmill.sources.inventory import file_key
from feedmill.sources.text_outputs import write_text_outputs
from feedmill.sources.workspace import materialize_with_metrics

LEDGER_COUNTS = (
    "line_count",
    "line_bytes",
    "parent_rows",
    "child_rows",
    "dead_letters",
)

# These names must not collide with any CSV name.
_LEDGER, _FAULTS = "ledger", "faults"


@dataclass(frozen=True)
class StagedRun:
    """Staging results: the CSV ``paths``, report ``counters``, ``ledger``, and ``faults`` without line numbers yet."""

    paths: dict[Output, str]
    counters: dict[str, int]
    ledger: DataFrame
    faults: DataFrame


@contextmanager
def stage_in_parts(
    lines: DataFrame, feed: Feed, run_folder: str
) -> Iterator[StagedRun]:
    """Write both CSVs, the ledger and the faults directly from a single scan. Only the CSVs are kept on context exit."""
    spark = lines.sparkSession
    observation = Observation()
    converted = _convert_lines(lines, feed).observe(
        observation, *run_counters(feed.children.row_count())
    )
    ledger_columns = _ledger_entries(feed)
    fault_struct = struct(*SCAN_ORDER, *FAULT_COLUMNS)
    text_columns = {
        **{
            csv_name(output): with_header(_concat_csv_records(output), output.header)
            for output in feed.outputs
        },
        _LEDGER: concat_ws(
            ",", *(column.cast("string") for column in ledger_columns.values())
        ),
        _FAULTS: when(is_faulty(), to_json(fault_struct)),
    }
    staging_folder = f"{run_folder}/rows"
    staged_paths = write_text_outputs(
        converted, text_columns, staging_folder, RECORD_END
    )

    paths = {}
    for output in feed.outputs:
        paths[output] = rename_if_cheap(
            spark, staged_paths[csv_name(output)], f"{run_folder}/{csv_name(output)}"
        )
        if not any(observation.get.values()):
            write_text(
                spark,
                f"{paths[output]}/part-00000.txt",
                header_record(output.header) + RECORD_END,
            )
    ledger = spark.read.csv(
        escape_glob(staged_paths[_LEDGER]),
        ", ".join(f"{name} bigint" for name in ledger_columns),
        mode="FAILFAST",
    )
    fault_reader = spark.read.schema(
        converted.select(*SCAN_ORDER, *FAULT_COLUMNS).schema
    ).options(**STRICT_UNLIMITED_OPTIONS)
    yield StagedRun(
        paths,
        observation.get,
        ledger,
        fault_reader.json(escape_glob(staged_paths[_FAULTS]), mode="FAILFAST"),
    )

    csvs_in_staging = set(paths.values()) <= set(staged_paths.values())
    for folder in (
        (staged_paths[_LEDGER], staged_paths[_FAULTS])
        if csvs_in_staging
        else (staging_folder,)
    ):
        delete_owned_folder(spark, folder)


@contextmanager
def stage_in_order(
    lines: DataFrame, feed: Feed, run_folder: str
) -> Iterator[StagedRun]:
    """Materialize the converted lines in a working folder, then write each CSV in scan order from its own column."""
    counters = dict(zip(COUNTER_NAMES, run_counters(feed.children.row_count())))
    sizes = [
        total(octet_length(_concat_csv_records(output)) + len(RECORD_END))
        for output in feed.outputs
    ]
    converted, metrics = materialize_with_metrics(
        _convert_lines(lines, feed), "converted", sizes=array(*sizes), **counters
    )
    paths = {output: f"{run_folder}/{csv_name(output)}" for output in feed.outputs}
    for (output, path), size in zip(paths.items(), metrics.pop("sizes")):
        rows = converted.select(
            *SCAN_ORDER, posexplode(output.name).alias("child_index", "record")
        )
        write_csv_in_order(
            rows,
            col("record"),
            output.header,
            path,
            [*SCAN_ORDER, "child_index"],
            total_bytes=size,
        )
    ledger = converted.select(
        *(column.alias(name) for name, column in _ledger_entries(feed).items())
    )
    yield StagedRun(
        paths,
        metrics,
        ledger,
        converted.filter(is_faulty()).select(*SCAN_ORDER, *FAULT_COLUMNS),
    )


def _convert_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    return process_lines(
        lines,
        feed,
        as_csv=True,
        outline=malformed_outline(),
        line_bytes=col("byte_length"),
    )


def _concat_csv_records(output: Output) -> Column:
    """Concatenate a line's CSV records for an output into one string, or return null if there are none."""
    return when(output.row_count() > 0, concat_ws(RECORD_END, output.name))


def _ledger_entries(feed: Feed) -> dict[str, Column]:
    is_dead_letter = has_status(*DEAD_LETTER_STATUSES).cast("int")
    counts = [
        lit(1),
        col("line_bytes"),
        feed.parents.row_count(),
        feed.children.row_count(),
        is_dead_letter,
    ]
    position_columns = {name: col(name) for name in ("split_start", "scan_position")}
    return {
        "file_key": file_key(col("source_file")),
        **position_columns,
        **dict(zip(LEDGER_COUNTS, counts)),
    }
