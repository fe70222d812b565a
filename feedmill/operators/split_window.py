"""Window functions for skewed keys that may have too many rows for a single task."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from feedmill.session import get_shuffle_partitions
from feedmill.sources.workspace import materialize

SEGMENT = "_segment"

_SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class SplitWindow:
    """An equivalent of ``Window.partitionBy(key).orderBy(*order)`` that distributes a hot key across tasks.

    :meth:`split` range-partitions the rows by key and order into segments of roughly equal size. The other methods
    apply a regular window within each segment and combine it with state carried over from neighbouring segments. Only
    the key at a segment boundary can continue into the next segment, so that state is one row per shuffle partition
    regardless of data volume, and is safe to sort in a single task and to broadcast.

    The ordering must be unique within each key. Rows may be filtered between steps.
    """

    key: str
    order: tuple[str, ...]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign rows to segments and materialize them, because re-evaluation would sample different boundaries."""
        partitioned = df.repartitionByRange(self.key, *self.order)
        return materialize(
            partitioned.withColumn(SEGMENT, spark_partition_id()), "segments"
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the previous non-null value for the same key."""
        return self._with_nearest(df, name, value, earlier=True)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the next non-null value for the same key."""
        return self._with_nearest(df, name, value, earlier=False)

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        counts = df.groupBy(SEGMENT, col(self.key).alias("key")).count()
        last_keys = (
            counts.groupBy(SEGMENT)
            .agg(F.max(struct("key", "count")).alias("last"))
            .select(SEGMENT, "last.*")
        )
        running_total = F.sum("count").over(Window.partitionBy("key").orderBy(SEGMENT))
        boundaries = last_keys.select(
            SEGMENT, struct("key", running_total.alias("value")).alias("edge")
        )
        local_row_number = row_number().over(
            Window.partitionBy(SEGMENT, self.key).orderBy(*self.order)
        )
        joined, offset = self._carry(df, boundaries, asc)
        return joined.withColumn(
            name, local_row_number + coalesce(offset, lit(0))
        ).drop("_carry")

    def _with_nearest(
        self, df: DataFrame, name: str, value: Column, *, earlier: bool
    ) -> DataFrame:
        direction, boundary_agg = (asc, max_by) if earlier else (desc, min_by)
        entry = struct(col(self.key).alias("key"), value.alias("value"))
        sort_key = when(value.isNotNull(), struct(self.key, *self.order))
        boundaries = df.groupBy(SEGMENT).agg(
            boundary_agg(entry, sort_key).alias("edge")
        )
        local = _previous_non_null(
            value,
            Window.partitionBy(SEGMENT, self.key).orderBy(*map(direction, self.order)),
        )
        joined, carried = self._carry(df, boundaries, direction)
        return joined.withColumn(name, coalesce(local, carried)).drop("_carry")

    def _carry(
        self, df: DataFrame, boundaries: DataFrame, direction: _SortDirection
    ) -> tuple[DataFrame, Column]:
        """Return the rows joined to the nearest preceding segment boundary, and its value where the keys match."""
        previous = _previous_non_null(col("edge"), Window.orderBy(direction(SEGMENT)))
        # Use one task per segment. Hash partitioning could put several segments of a hot key back in the same task.
        partitioned = df.repartitionById(
            get_shuffle_partitions(df.sparkSession), SEGMENT
        )
        joined = partitioned.join(
            broadcast(boundaries.select(SEGMENT, previous.alias("_carry"))),
            SEGMENT,
            "left",
        )
        return joined, when(
            col("_carry.key").eqNullSafe(col(self.key)), col("_carry.value")
        )


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
