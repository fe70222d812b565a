"""A merge-on-read table for streaming aggregates that must include late data.

Spark's file sink only accepts aggregates with a watermark, which drops late rows. These aggregates are mergeable
instead: tasks compute partial aggregates, the standard Parquet sink appends them exactly once, and readers merge them.
The stream is stateless and has no shuffle, so a hot key cannot cause skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, max_by, min_by, struct

from feedmill.streaming.table import GENERATION, SnapshotTable

# Compact into a new snapshot when a run ends with more than this many files outside the current one.
MAX_LOOSE_FILES = 32


@dataclass(frozen=True)
class AggregateMerge:
    """Merges rows by key, aggregating each column with ``sum``, ``min`` or ``max``."""

    keys: tuple[str, ...]
    functions: Mapping[str, str]

    def in_memory(self, rows: pa.Table) -> pa.Table:
        merged = rows.group_by(self.keys, use_threads=False).aggregate(
            list(self.functions.items())
        )
        return merged.rename_columns(
            {f"{name}_{function}": name for name, function in self.functions.items()}
        )

    def overall(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            call_function(function, col(name)).alias(name)
            for name, function in self.functions.items()
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class OrderedMerge:
    """Keeps the row with the greatest or least ``order`` values for each key. Nulls sort first."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    greatest: bool

    def in_memory(self, rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by(
            [(name, "ascending") for name in self.order], null_placement="at_start"
        )
        indexed_keys = sorted_rows.select(self.keys).append_column(
            "_place", pa.arange(0, len(sorted_rows))
        )
        agg_function = "max" if self.greatest else "min"
        selected = indexed_keys.group_by(self.keys, use_threads=False).aggregate(
            [("_place", agg_function)]
        )
        return sorted_rows.take(selected[f"_place_{agg_function}"])

    def overall(self, rows: DataFrame) -> DataFrame:
        agg_function = max_by if self.greatest else min_by
        return (
            rows.groupBy(*self.keys)
            .agg(agg_function(struct("*"), struct(*self.order)).alias("_row"))
            .select("_row.*")
        )


@dataclass(frozen=True, kw_only=True)
class MergingTable(SnapshotTable):
    """Exposes one row per key by combining the committed rows of ``stream`` with ``merge``, then applying ``present``.

    Partial results are filtered by ``admit`` before being appended. A read scans one snapshot plus any newer files.
    """

    merge: AggregateMerge | OrderedMerge
    present: Callable[[DataFrame], DataFrame] = lambda merged: merged
    admit: Callable[[DataFrame], DataFrame] = lambda partials: partials

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.present(self._merged())

    def catch_up(self) -> None:
        """Process all new data since the last run, then write a snapshot if too many files have accumulated."""
        super().catch_up()
        uncompacted_files = (
            self.newer_than(self.snapshots().current_number())
            .select("_metadata.file_path")
            .distinct()
        )
        if uncompacted_files.count() > MAX_LOOSE_FILES:
            self.snapshots().replace_table(self._merged())

    def _merged(self) -> DataFrame:
        snapshots = self.snapshots()
        run = snapshots.current()
        partials = self.newer_than(snapshots.number_of(run)).drop(GENERATION)
        combined = partials.unionByName(snapshots.table(run=run)) if run else partials
        return self.merge.overall(combined).select(*self.stream.columns)

    def _appended(self) -> DataFrame:
        merge = self.merge

        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from merge.in_memory(pa.table(batch)).select(
                    batch.schema.names
                ).to_batches()

        return self.admit(
            self.stream.mapInArrow(reduce_batches, self.stream.schema.toNullable())
        )
