"""An as-of join that avoids a per-key Cartesian product of rows and versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from feedmill.operators.split_window import SplitWindow


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    version_id: str,
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's time; unmatched rows get nulls.

    Both sides must have the ``key`` and ``time_col`` columns. ``version_id`` breaks ties between versions, and null
    keys never match. The two sides are unioned into one sorted timeline and versions are forward-filled, so the work
    is linear even if a hot key dominates both. ``row_id`` lets rows with the same key and time span partitions too.
    """
    payload = struct(
        *(name for name in versions.columns if name not in (key, time_col))
    )
    changes = versions.filter(col(key).isNotNull()).select(
        key,
        time_col,
        lit(False).alias("_is_row"),
        col(version_id).alias("_id"),
        payload.alias("_version"),
    )
    probes = df.withColumns({"_is_row": lit(True), "_id": col(row_id)})
    window = SplitWindow(key, (time_col, "_is_row", "_id"))
    timeline = window.split(probes.unionByName(changes, allowMissingColumns=True))
    matched = window.with_previous(timeline, "_match", col("_version"))
    return matched.filter("_is_row").select(*df.columns, "_match.*")
