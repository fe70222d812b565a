"""Discover JSON paths at any depth in nested records, as a basis for mapping additional child tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    when,
)

from feedmill.clubs.tables import read_messages
from feedmill.functions.json_values import json_type
from feedmill.operators.classify import members_in
from feedmill.operators.walk import JSON_PATH_NOTATION, walk_deep_nodes, with_nodes
from feedmill.sources.workspace import materialize


def count_shallow_fields(lines: DataFrame) -> DataFrame:
    """Count each ``field`` in the records' top nesting levels in the JVM, shuffling only partial counts.

    A record's ``deep`` containers, if any, are emitted as a separate row with the number of lines that contain them.
    """
    traversed = with_nodes(
        members_in(lines).select("members"), JSON_PATH_NOTATION, _encode_field_key
    )
    return _aggregate_field_counts(traversed.withColumn("line_count", lit(1)))


def profile_nested_paths(lines: DataFrame) -> DataFrame:
    """Count occurrences and lines per JSON path (e.g. ``$.players[].age``), depth and type."""
    shallow_counts = materialize(count_shallow_fields(lines), "paths")
    deep_nodes = walk_deep_nodes(
        col("deep"), JSON_PATH_NOTATION, _encode_field_key
    ).alias("nodes")
    empty_deep = F.slice("deep", 1, 0).alias("deep")
    deep_counts = _aggregate_field_counts(
        shallow_counts.filter(isnotnull("deep")).select(
            deep_nodes, empty_deep, "line_count"
        )
    )
    depth, value_type, path = (split("field", " ", 3)[index] for index in range(3))
    path_cols = (
        path.alias("json_path"),
        depth.cast("int").alias("path_depth"),
        value_type.alias("json_type"),
    )
    return (
        shallow_counts.union(deep_counts)
        .filter(isnotnull("field"))
        .select(*path_cols, "occurrences", "line_count")
    )


def discover_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested path of the received records with its types."""
    return profile_nested_paths(read_messages(spark, data_dir))


def _encode_field_key(node: Column) -> Column:
    """Encode depth, type and path as one string, since hash-based deduplication only applies to atomic types."""
    return concat_ws(
        " ", node["depth"], json_type(node["value"], numbers="number"), node["route"]
    )


def _aggregate_field_counts(traversed: DataFrame) -> DataFrame:
    fields = col("nodes")
    line_count = col("line_count")
    all_and_distinct_fields = concat(
        fields, array_distinct(fields), array(lit(None).cast("string"))
    )
    entries = traversed.select(
        "deep",
        line_count,
        size(fields).alias("values"),
        posexplode(all_and_distinct_fields),
    )
    deep = when(isnull("col") & (size("deep") > 0), col("deep")).alias("deep")
    is_occurrence = col("pos") < col("values")
    return entries.groupBy(col("col").alias("field"), deep).agg(
        F.sum(when(is_occurrence, line_count)).alias("occurrences"),
        F.sum(when(~is_occurrence, line_count)).alias("line_count"),
    )
