"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless a size is already configured. This does not affect results."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join or grouping key."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_row(df: DataFrame, without: str) -> Column:
    """Pack all columns into a struct to avoid name collisions, replacing the unneeded ``without`` with a placeholder."""
    return struct(
        *(
            lit(False).alias(name) if name == without else _quoted_column(name)
            for name in df.columns
        )
    )


def unpack_row(
    df: DataFrame, struct_col: str, updates: Mapping[str, Column]
) -> DataFrame:
    """Expand a struct into top-level columns, adding or replacing the fields in ``updates``."""
    row = col(struct_col)
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, key: Column, order_by: Column) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Each task shuffles at most one row per key."""
    packed_df = df.select(
        key.alias("key"), order_by.alias("preference"), struct("*").alias("row")
    )
    return (
        packed_df.groupBy("key")
        .agg(min_by("row", "preference").alias("row"))
        .select("row.*")
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
