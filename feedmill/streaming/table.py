"""Streams paired with their sink tables, and helpers for replaying stored rows through them."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.session import small_file_read_settings, preferred_settings
from feedmill.sources.parquet import is_small, spread
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import temporary_folder, work_folder

GENERATION = "generation"

# Without a watermark, state never expires and can outgrow the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTable:
    """Appends a stream to Parquet in ``<folder>/rows`` and checkpoints its progress and state in ``<folder>/progress``.

    The sink's metadata log commits each micro-batch atomically and skips batches replayed after a crash. Read the table
    through Spark, which honours that log, rather than file by file. ``settings`` are applied when the stream starts,
    except for those the user has set explicitly.
    """

    stream: DataFrame
    folder: str
    partition_by: tuple[str, ...] = ()
    settings: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer().option("checkpointLocation", f"{self.folder}/progress")
        with preferred_settings(
            self.stream.sparkSession, {**_STATE_SETTINGS, **self.settings}
        ):
            return writer.trigger(**trigger).start(f"{self.folder}/rows")

    def catch_up(self) -> None:
        """Process all new data since the last run, then stop."""
        with small_file_read_settings(self.stream.sparkSession):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def keep_up(self, poll_interval_seconds: float) -> NoReturn:
        """Run :meth:`catch_up` in a loop. Unlike :meth:`start`, this allows table maintenance between runs."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            f"{self.folder}/rows"
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").partitionBy(*self.partition_by)


@dataclass(frozen=True)
class AdaptiveBatchTable(StreamTable):
    """A stream table whose micro-batches are sized at each start.

    ``fitted`` returns the stream with adjusted batch limits, or None to keep the original limits.
    """

    fitted: Callable[[], DataFrame | None] = field(kw_only=True)

    def _writer(self) -> DataStreamWriter:
        adjusted_stream = self.fitted()
        stream = self.stream if adjusted_stream is None else adjusted_stream
        return stream.writeStream.format("parquet").partitionBy(*self.partition_by)


@dataclass(frozen=True)
class SnapshotTable(StreamTable):
    """A stream table whose rows are partitioned by the generation of the next snapshot, which will include them.

    Snapshots are taken only between runs of the stream, so each covers exactly the generations up to its own.
    """

    def snapshots(self) -> Publication:
        """Return the snapshots, numbered by generation."""
        return Publication(self.stream.sparkSession, f"{self.folder}/snapshots")

    def newer_than(self, generation: int) -> DataFrame:
        """Return the committed rows of generations after ``generation``. All other partitions are pruned."""
        schema = self.stream.withColumn(GENERATION, lit(generation)).schema
        committed = self.stream.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/rows"
        )
        return committed.filter(col(GENERATION) > generation)

    def _appended(self) -> DataFrame:
        return self.stream

    def _writer(self) -> DataStreamWriter:
        with_generation = self._appended().withColumn(
            GENERATION, lit(self.snapshots().current_number() + 1)
        )
        return with_generation.writeStream.format("parquet").partitionBy(GENERATION)


def split_at_id_midpoint(
    df: DataFrame, arrival_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows at the midpoint of their id range. Both parts are non-empty given at least two distinct ids."""
    min_id, max_id = df.agg(F.min(arrival_id_col), F.max(arrival_id_col)).first()
    is_earlier = col(arrival_id_col) <= (
        0 if min_id is None else (min_id + max_id) // 2
    )
    return df.filter(is_earlier), df.filter(~is_earlier)


def replay(
    df: DataFrame, arrival_id_col: str, job: Callable[[DataFrame, str], StreamTable]
) -> StreamTable:
    """Replay stored rows through a streaming job, simulating two scheduled runs, and return its table.

    ``job`` takes the stream and an output directory. The first run processes the earlier rows and stops. The second
    resumes from the checkpoint and processes the later rows. The staged input files are then deleted.
    """
    spark = df.sparkSession
    # AQE does not coalesce state partitions, so limit a small replay to one shuffle partition per core.
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_small(df)
        else {}
    )
    with temporary_folder(spark, "inbox") as input_dir, preferred_settings(
        spark, shuffle_settings
    ):
        table = job(
            spark.readStream.schema(df.schema).parquet(input_dir),
            work_folder(spark, "stream"),
        )
        for batch in split_at_id_midpoint(df, arrival_id_col):
            spread(batch).write.mode("append").parquet(input_dir)
            table.catch_up()
    return table
