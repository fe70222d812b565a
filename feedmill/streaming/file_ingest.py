"""Ingest JSON Lines files as they arrive in a folder, resuming after a restart without data loss or duplicates."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from feedmill.clubs.feed import CLUB_FEED, CLUBS, PLAYERS
from feedmill.clubs.tables import read_table
from feedmill.operators.feed import Feed
from feedmill.sources.archive import unpack, unpacked_id
from feedmill.sources.filesystem import qualify_path
from feedmill.sources.inventory import build_inventory
from feedmill.sources.lines import STREAM_PLAN_CHECK, files_per_batch, stream_lines
from feedmill.sources.long_lines import (
    MAX_HELD_BYTES,
    ExcludedFiles,
    find_files_with_long_lines,
)
from feedmill.sources.publication import Publication
from feedmill.sources.task_files import TaskFolder
from feedmill.sources.workspace import temporary_folder, work_folder, working_data
from feedmill.streaming.amendments import Amendments
from feedmill.streaming.ingested import Ingested, build_output_rows
from feedmill.streaming.table import (
    AdaptiveBatchTable,
    StreamTable,
    split_at_id_midpoint,
)

# Approximate upper bound on the data reprocessed after a crash. A larger file gets its own batch.
MAX_BYTES_PER_BATCH = 64 * 2**30

logger = logging.getLogger(__name__)


class FileIngest:
    """Resumable streaming version of the batch job, for a single input folder.

    Outputs and checkpoints are stored under a hash of the input path, so another input's checkpoint is never reused.
    Large files are read in parallel splits. Line numbers depend on the preceding splits, so rows are stored with their
    position in the split and dead letters are numbered on read. ``skip`` lists patterns of hidden file names, such as
    in-progress uploads, to exclude from audits and published runs.

    The stream runs entirely in the JVM, which requires disabling ``STREAM_PLAN_CHECK`` while it starts. If the session
    explicitly sets the check to true, it stays enabled and a Python worker counts the lines, with identical results.

    If the folder contains many glob-like paths when the stream starts, fewer files are read per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        feed: Feed = CLUB_FEED,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
        skip: Sequence[str] = (),
    ):
        source = qualify_path(spark, input_dir)
        folder = (
            f"{output_dir}/input-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
        )
        if qualify_path(spark, folder).startswith(f"{source}/"):
            raise ValueError(
                f"the output of an ingest must lie outside {input_dir}, or it would be read as input"
            )
        in_jvm = spark.conf.get(STREAM_PLAN_CHECK, "false").lower() != "true"
        lines = partial(
            stream_lines,
            spark,
            source,
            max_bytes_per_batch,
            feed.max_line_bytes,
            count_in_jvm=in_jvm,
        )
        self.feed = feed
        self._source = source
        self._skip = tuple(skip)
        self._lines = lines
        self._max_bytes_per_batch = max_bytes_per_batch
        rows = build_output_rows(lines(), feed)
        settings = {STREAM_PLAN_CHECK: "false"}
        self.table = AdaptiveBatchTable(
            rows,
            folder,
            ("output",),
            settings=settings,
            fitted=self._in_smaller_batches,
        )
        self._amendments = Amendments(
            Publication(spark, f"{folder}/amendments"), source
        )

    def catch_up(self) -> int:
        """Process all available files, then run :meth:`amend` if tasks can access the folder.

        Return the number of amended files.
        """
        self.guarded().catch_up()
        return self.amend() if TaskFolder.is_reachable(self._source) else 0

    def amend(self) -> int:
        """Reprocess files that have changed or that the stream skipped, and return the number of amended files."""
        return self.committed().amend(self._amendments)

    def guarded(self) -> StreamTable:
        """Return the table with a stream that skips files which currently contain a line too long to buffer.

        Such a file would fail its batch on every restart, so it is left to an amendment or a published run.
        """
        spark = self.table.stream.sparkSession
        with working_data(spark):
            inventory = build_inventory(spark, self._source, self._skip)
            excluded = find_files_with_long_lines(
                inventory, max(MAX_HELD_BYTES, self.feed.max_line_bytes)
            )
        if excluded is None:
            return self.table
        logger.warning(
            "the stream passes over files with a line too long to hold, such as %s",
            excluded.named[0],
        )
        rows = build_output_rows(self._lines(withheld=excluded), self.feed)
        return replace(
            self.table, stream=rows, fitted=partial(self._in_smaller_batches, excluded)
        )

    def committed(self) -> Ingested:
        """Return the outputs of all batches and amendments committed so far."""
        return Ingested(
            self._amendments.applied_to(self.table.read()),
            self.feed,
            self._source,
            self._skip,
        )

    def overlooked(self) -> DataFrame:
        """Return the non-empty files that the stream skips. It treats hidden files as in-progress uploads."""
        files = build_inventory(
            self.table.stream.sparkSession, self._source, self._skip
        ).files
        return files.filter(col("overlooked") & (col("listed_bytes") > 0)).drop(
            "overlooked"
        )

    def _in_smaller_batches(
        self, excluded: ExcludedFiles | None = None
    ) -> DataFrame | None:
        """Return the stream with a files-per-batch limit, or None if the folder does not currently need one."""
        spark = self.table.stream.sparkSession
        with working_data(spark):
            limit = files_per_batch(
                build_inventory(spark, self._source, self._skip),
                self._max_bytes_per_batch,
            )
        return (
            build_output_rows(
                self._lines(withheld=excluded, max_files_per_batch=limit), self.feed
            )
            if limit
            else None
        )


def resume_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived feed files in two batches, restarting in between, and count the stored rows per file."""
    with temporary_folder(spark, "inbox") as input_dir:
        ingest = FileIngest(spark, input_dir, work_folder(spark, "ingest"))
        for file_batch in split_at_id_midpoint(
            read_table(spark, data_dir, "feed_files"), "file_id"
        ):
            unpack(file_batch, "file_id", ".jsonl", input_dir)
            ingest.table.catch_up()

    final = ingest.committed()
    outputs = {
        "club_rows": final.rows(CLUBS),
        "player_rows": final.rows(PLAYERS),
        "dead_letters": final.dead_letters(),
    }
    tagged = (rows.withColumn("output", lit(name)) for name, rows in outputs.items())
    all_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return all_rows.groupBy(unpacked_id(col("source_file")).alias("file_id")).agg(
        *(count_if(col("output") == name).alias(name) for name in outputs),
        F.max("line_number").alias("last_dead_line"),
    )
