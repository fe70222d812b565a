"""Read the output of a file ingest, audit it against the input directory, and publish it as a complete run.

A file stream reads each path only once and ignores hidden files. Files that were partially uploaded, overwritten or
hidden would therefore be silently missing from a run. To prevent this, publishing builds an inventory of the directory,
reprocesses only the affected files, and reconciles all rows against the listed file sizes.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from feedmill.operators.classify import ACCEPTED, has_status
from feedmill.operators.counters import (
    CHILD_COUNTER,
    COUNTER_NAMES,
    DEAD_LETTER_COUNTER,
    LINE_COUNTER,
    PARENT_COUNTER,
    line_counters,
    total,
)
from feedmill.operators.feed import (
    FAULT_COLUMNS,
    Feed,
    dead_letters,
    malformed_outline,
    process_lines,
)
from feedmill.operators.mapping import Output
from feedmill.operators.numbering import SCAN_ORDER, split_offsets, with_row_numbers
from feedmill.plans.ingest.normalize import write_dead_letters
from feedmill.plans.ingest.runs import INVENTORY, FeedRun, csv_name, describe_run
from feedmill.plans.ingest.staging import LEDGER_COUNTS
from feedmill.session import small_file_read_settings
from feedmill.sources.csv_files import write_csv, write_csv_in_order
from feedmill.sources.filesystem import qualify_path
from feedmill.sources.inventory import (
    IncompleteReadError,
    Inventory,
    file_key,
    relative_path_from_uri,
    reconcile,
    build_inventory,
    with_modification_time,
)
from feedmill.sources.overlooked import read_in_ranges
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.task_files import TaskFolder
from feedmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    work_folder,
    working_data,
)
from feedmill.streaming.amendments import FILE_VERSION, Amendments
from feedmill.streaming.outputs import (
    feed_outputs,
    select_output,
    explode_tagged_outputs,
)

# File states; see Ingested.audit.
CURRENT = "current"
CHANGED = "changed"
HIDDEN = "hidden"
UNREAD = "unread"
REMOVED = "removed"
OUT_OF_SYNC_STATES = (CHANGED, HIDDEN, UNREAD)

_REJECTS = "rejects"
_FILE_VERSION_COLUMNS = ("file_size", "file_modified")
# Maps each inventory count to its source column in the per-file totals.
_INVENTORY_COUNTS = dict(
    zip(
        LEDGER_COUNTS,
        (
            LINE_COUNTER,
            "line_bytes",
            PARENT_COUNTER,
            CHILD_COUNTER,
            DEAD_LETTER_COUNTER,
        ),
        strict=True,
    )
)


def build_output_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Convert each batch or streaming line into either one parent row and its child rows, or one reject."""
    lines = process_lines(
        lines, feed, outline=malformed_outline(), line_bytes=col("byte_length")
    )
    outputs = {
        **feed_outputs(feed),
        _REJECTS: when(~has_status(ACCEPTED), array(struct(*FAULT_COLUMNS))),
    }
    return explode_tagged_outputs(
        lines, outputs, [*SCAN_ORDER, *_FILE_VERSION_COLUMNS, "line_bytes"]
    )


@dataclass(frozen=True)
class Ingested:
    """A point-in-time view of an ingest's committed rows. Its outputs stay consistent regardless of later commits."""

    stored: DataFrame
    feed: Feed
    input_dir: str
    skip: tuple[str, ...] = ()

    def rows(self, output: Output) -> DataFrame:
        """Return the rows of one output, each with its ``source_file``."""
        return select_output(self.stored, output.name, ["source_file"])

    def rejects(self) -> DataFrame:
        """Return each rejected line with its status, reason and line number, plus its masked text if it is invalid."""
        lines = self.stored.filter(col("output").isin(self.feed.parents.name, _REJECTS))
        return with_row_numbers(
            select_output(self.stored, _REJECTS, SCAN_ORDER),
            split_offsets(lines),
            "line_number",
        )

    def dead_letters(self) -> DataFrame:
        """Return the dead letters with ``source_file`` and ``line_number``."""
        return dead_letters(self.rejects(), "source_file", "line_number")

    def report(self) -> DataFrame:
        """Return the eight counters across all ingested files as one row, using a single scan that skips cell data."""
        return self._amounts().agg(*(total(name).alias(name) for name in COUNTER_NAMES))

    def file_totals(self) -> DataFrame:
        """Return the ingested version, ``line_bytes`` and counters of each ``source_file`` with at least one line."""
        sums = (total(name).alias(name) for name in ("line_bytes", *COUNTER_NAMES))
        return (
            self._amounts()
            .groupBy("source_file")
            .agg(*(F.max(name).alias(name) for name in _FILE_VERSION_COLUMNS), *sums)
        )

    def audit(self) -> DataFrame:
        """Return ``relative_path``, ``listed_bytes``, ``file_size`` and ``state`` for every listed or ingested file.

        * current: unchanged since it was read, or empty and produced no rows;
        * changed: its size differs or, where tasks can access the directory, its modification time (in seconds) does;
        * hidden: the stream ignores it because of its name;
        * unread: arrived after the last batch, had no lines when it was read, or has a line too long for the stream;
        * removed: ingested but no longer present.
        """
        inventory = build_inventory(self.stored.sparkSession, self.input_dir, self.skip)
        return _join_file_states(inventory, self.file_totals()).select(
            "relative_path", "listed_bytes", "file_size", "state"
        )

    def amend(self, amendments: Amendments) -> int:
        """Reprocess changed and unread files, store their rows in ``amendments``, and return the number of files.

        Hidden files are excluded: they may be in-progress uploads that the stream will read under their final names.
        """
        spark = self.stored.sparkSession
        with small_file_read_settings(spark), working_data(spark):
            inventory = build_inventory(spark, self.input_dir, self.skip)
            files = _join_file_states(inventory, self.file_totals()).filter(
                col("state").isin(CHANGED, UNREAD)
            )
            stale_files, file_count, rows = self._read_anew(
                inventory.folder, amendments.not_yet_read(files)
            )
            if file_count:
                amendments.add(stale_files, rows)
        return file_count

    def publish(self, output_dir: str, *, ordered: bool = False) -> FeedRun:
        """Publish the same output as a batch run over the directory, plus the rows of files since removed from it.

        Changed, hidden and unread files are read for this run only, so the stream's checkpoint is unaffected and files
        it picks up later are not duplicated. If the rows still do not account for every listed byte, this raises
        :class:`IncompleteReadError` before any CSV is written, and the previous run stays current.
        """
        spark = self.stored.sparkSession
        with small_file_read_settings(spark), working_data(spark):
            inventory = build_inventory(spark, self.input_dir, self.skip)
            synced, totals = self._brought_up_to(inventory)
            totals, counters = materialize_with_metrics(
                totals, "totals", **{name: total(name) for name in COUNTER_NAMES}
            )
            with Publication(
                spark, qualify_path(spark, output_dir)
            ).new_run() as run_dir:
                _write_inventory(inventory, totals, f"{run_dir}/{INVENTORY}")
                paths = synced._write_csvs(run_dir, ordered)
                write_dead_letters(synced.rejects(), run_dir, ordered=ordered)
                describe_run(spark, run_dir, paths, counters, ordered)
        return FeedRun(spark, run_dir)

    def _amounts(self) -> DataFrame:
        """Return each stored row's contribution to the totals of its file."""
        is_parent, is_child = (
            col("output") == output.name for output in self.feed.outputs
        )
        rows = self.stored.withColumn(
            "status", when(is_parent, ACCEPTED).otherwise(col(_REJECTS)["status"])
        )
        row_metrics = {
            CHILD_COUNTER: is_child.cast("bigint"),
            "line_bytes": when(isnotnull("status"), col("line_bytes")),
        }
        increments = (
            expr.alias(name)
            for name, expr in (line_counters(lit(0)) | row_metrics).items()
        )
        return rows.select("source_file", *_FILE_VERSION_COLUMNS, *increments)

    def _brought_up_to(self, inventory: Inventory) -> tuple["Ingested", DataFrame]:
        """Return this view with all out-of-sync files reprocessed, along with the per-file totals and ``state``."""
        spark = self.stored.sparkSession
        folder = inventory.folder
        is_stale = col("state").isin(*OUT_OF_SYNC_STATES)
        files = materialize(_join_file_states(inventory, self.file_totals()), "states")
        totals = files.filter(~is_stale & isnotnull("source_file"))
        stale_files, file_count, rows = self._read_anew(folder, files.filter(is_stale))
        if not file_count:
            return self, totals
        reprocessed = store(rows, work_folder(spark, "read-anew"), ["output"])
        unchanged = self.stored.join(stale_files, "source_file", "left_anti")
        new_totals = (
            replace(self, stored=reprocessed)
            .file_totals()
            .withColumn("state", lit(CURRENT))
        )
        return replace(self, stored=unchanged.unionByName(reprocessed)), totals.select(
            new_totals.columns
        ).union(new_totals)

    def _read_anew(
        self, folder: str, files: DataFrame
    ) -> tuple[DataFrame, int, DataFrame | None]:
        """Reprocess ``files`` and return the materialized file list, file count and output rows (None if no files)."""
        # Materializing the file list gives it a known size, so Spark broadcasts it when it is small.
        stale_files, metrics = materialize_with_metrics(
            files.select(*FILE_VERSION, "source_file"),
            "behind",
            files=count("*"),
            size=total("listed_bytes"),
            example=F.min("relative_path"),
        )
        if not metrics["files"]:
            return stale_files, 0, None
        if not TaskFolder.is_reachable(folder):
            raise IncompleteReadError(
                f"{metrics['files']} file(s) in {folder} are not ingested, such as {metrics['example']}"
            )

        non_empty_files = stale_files.filter(col("listed_bytes") > 0)
        lines = read_in_ranges(
            folder,
            non_empty_files,
            metrics["files"],
            metrics["size"],
            self.feed.max_line_bytes,
        )
        lines = lines.withColumns(
            dict.fromkeys(_FILE_VERSION_COLUMNS, lit(None).cast("bigint"))
        )
        return stale_files, metrics["files"], build_output_rows(lines, self.feed)

    def _write_csvs(self, run_dir: str, ordered: bool) -> dict[Output, str]:
        paths = {
            output: f"{run_dir}/{csv_name(output)}" for output in self.feed.outputs
        }
        write = (
            partial(write_csv_in_order, order=[*SCAN_ORDER, "child_index"])
            if ordered
            else write_csv
        )
        for output, path in paths.items():
            write(
                select_output(self.stored, output.name, SCAN_ORDER),
                output.csv_record(),
                output.header,
                path,
            )
        return paths


def _join_file_states(inventory: Inventory, totals: DataFrame) -> DataFrame:
    """Full outer join the inventory with the per-file totals and derive each file's ``state``."""
    size = col("listed_bytes")
    is_unchanged = (col("file_size") == size) & coalesce(
        col("file_modified") == col("modified"), lit(True)
    )
    state = (
        when(size.isNull(), REMOVED)
        .when(isnotnull("source_file"), when(is_unchanged, CURRENT).otherwise(CHANGED))
        .when(size == 0, CURRENT)
        .when(col("overlooked"), HIDDEN)
        .otherwise(UNREAD)
    )
    keyed_totals = totals.select(
        "*", relative_path_from_uri(inventory.folder, col("source_file"))
    )
    return with_modification_time(
        inventory.files.join(keyed_totals, "relative_path", "full"), inventory
    ).withColumn("state", state)


def _write_inventory(inventory: Inventory, totals: DataFrame, path: str) -> None:
    """Reconcile the listed files, then append the removed files, which have no listed size to reconcile against."""
    source_file = col("source_file")
    is_removed = col("state") == REMOVED
    counts = [col(column).alias(name) for name, column in _INVENTORY_COUNTS.items()]
    read_counts = totals.filter(~is_removed).select(
        file_key(source_file).alias("file_key"), *counts
    )
    reconciled = reconcile(inventory, read_counts, path)
    removed = totals.filter(is_removed).select(
        relative_path_from_uri(inventory.folder, source_file), *counts
    )
    reconciled.limit(0).unionByName(removed, allowMissingColumns=True).write.mode(
        "append"
    ).parquet(path)
