"""Normalize nested records into linked tables without a field mapping, so that unmapped fields are not lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    inline,
    isnotnull,
    length,
    lit,
    map_from_entries,
    map_values,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from feedmill.clubs.feed import has_members_in_scope
from feedmill.clubs.tables import unpacked_deliveries
from feedmill.functions.binding import bind
from feedmill.functions.json_values import scalar_text
from feedmill.operators.classify import with_members
from feedmill.operators.numbering import SCAN_ORDER, split_offsets, with_row_numbers
from feedmill.operators.walk import PathNotation, walk_deep_nodes, with_nodes
from feedmill.session import small_file_read_settings
from feedmill.sources.archive import unpacked_id
from feedmill.sources.lines import read_lines
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import materialize, work_folder, working_data

# RFC 6901 JSON Pointers, with array indexes marked to distinguish them from numeric object keys.
_ROUTE_NOTATION = PathNotation(
    "", "/", "/~i", positions=True, escapes=(("~", "~0"), ("/", "~1"))
)


def with_nested_rows(records: DataFrame) -> DataFrame:
    """Replace each record's ``members`` with a ``rows`` array: one row for the record and one per nested array element.

    Each row has a ``route`` and ``cells``, a map from the row-relative pointer of each string, number and boolean to
    its text. Null members produce null rows. No shuffle is required.
    """
    prepared_df = records.withColumns(
        {"is_record": isnotnull("members"), "members": coalesce("members", array())}
    )
    nodes_df = with_nodes(prepared_df, _ROUTE_NOTATION, _node_to_cell)
    root = _node_to_cell(struct(lit("").alias("route"), lit("{}").alias("value")))
    nodes = concat(
        array(root),
        "nodes",
        walk_deep_nodes(col("deep"), _ROUTE_NOTATION, _node_to_cell),
    )
    rows = when(col("is_record"), bind(sort_array(nodes), _group_nodes_into_rows))
    return nodes_df.withColumn("rows", rows).drop("is_record", "nodes", "deep")


def explode_linked_rows(lines: DataFrame) -> DataFrame:
    """Explode the ``rows`` array of each numbered line into linked table rows.

    A row belongs to the table named by its ``table_path``, such as ``$.players[]``. It is identified within its line
    by ``row_pointer`` and linked to its parent row by ``parent_pointer``.
    """
    route = col("route")
    parent_route = when(
        route != "", _enclosing_row_route(regexp_replace(route, r"/[^/]*+\z", ""))
    )
    return lines.select("source_file", "line_number", inline("rows")).select(
        "source_file",
        "line_number",
        _to_json_pointer(route).alias("row_pointer"),
        _path(route).alias("table_path"),
        _to_json_pointer(parent_route).alias("parent_pointer"),
        "cells",
    )


def publish_linked_tables(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Publish the linked rows of a feed's in-scope clubs, partitioned by table, with a ``catalog``; return all rows.

    The rows are rebalanced in a single shuffle, so that each table gets reasonably sized files.
    """
    with small_file_read_settings(spark), working_data(spark), Publication(
        spark, output_dir
    ).new_run() as run_dir:
        members = when(has_members_in_scope(), col("members")).alias("members")
        records = with_members(read_lines(spark, input_path)).select(
            *SCAN_ORDER, members
        )
        lines = materialize(with_nested_rows(records), "nested-rows")
        rows = explode_linked_rows(
            with_row_numbers(
                lines, materialize(split_offsets(lines), "offsets"), "line_number"
            )
        )
        rebalanced_df = rows.withColumn("table_id", _table_id(col("table_path"))).hint(
            "rebalance", "table_id"
        )
        stored_df = store(rebalanced_df, f"{run_dir}/tables", partition_by=["table_id"])
        stored_df.groupBy("table_path", "table_id").agg(
            count("*").alias("row_count")
        ).write.parquet(f"{run_dir}/catalog")
    return stored_df.drop("table_id")


def read_linked_table(
    spark: SparkSession, output_dir: str, table_path: str
) -> DataFrame:
    """Read one table published by :func:`publish_linked_tables`, scanning only its partition."""
    tables = Publication(spark, output_dir).table("tables")
    return tables.filter(col("table_id") == _table_id(lit(table_path))).drop("table_id")


def normalize_nested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table for the clubs of all archived deliveries and one per nested array, and summarize each row."""
    with unpacked_deliveries(spark, data_dir) as input_path:
        rows = publish_linked_tables(
            spark, input_path, work_folder(spark, "nested-tables")
        )
    cell_bytes = aggregate(
        map_values("cells"), lit(0), lambda acc, text: acc + octet_length(text)
    )
    return rows.select(
        unpacked_id(col("source_file")).alias("file_id"),
        "line_number",
        "row_pointer",
        "table_path",
        "parent_pointer",
        size("cells").cast("bigint").alias("cell_count"),
        cell_bytes.cast("bigint").alias("cell_bytes"),
    )


def _node_to_cell(node: Column) -> Column:
    """Return the ``route`` of a node's enclosing row, the node's ``name`` within that row, and its ``text`` if any."""

    def build_cell(row_route: Column) -> Column:
        name = substr(node["route"], length(row_route) + 1)
        return struct(
            row_route.alias("route"),
            name.alias("name"),
            scalar_text(node["value"]).alias("text"),
        )

    return bind(_enclosing_row_route(node["route"]), build_cell)


def _group_nodes_into_rows(nodes: Column) -> Column:
    """Group one record's sorted nodes into rows. Each row starts at its root node, whose name is empty."""

    def build_rows(row_starts: Column) -> Column:
        def build_row(start: Column, row_index: Column) -> Column:
            row_nodes = F.slice(
                nodes,
                start + 1,
                coalesce(get(row_starts, row_index + 1), size(nodes)) - start,
            )
            scalar_nodes = F.filter(row_nodes, lambda node: node["text"].isNotNull())
            cells = map_from_entries(
                transform(scalar_nodes, lambda node: struct(node["name"], node["text"]))
            )
            return struct(
                element_at(nodes, start + 1)["route"].alias("route"),
                cells.alias("cells"),
            )

        return transform(row_starts, build_row)

    return bind(
        array_compact(
            transform(nodes, lambda node, index: when(node["name"] == "", index))
        ),
        build_rows,
    )


def _to_json_pointer(route: Column) -> Column:
    return replace(route, lit(_ROUTE_NOTATION.array_step), lit("/"))


def _path(route: Column) -> Column:
    dotted_path = replace(
        regexp_replace(route, f"{_ROUTE_NOTATION.array_step}[0-9]++", "[]"),
        lit("/"),
        lit("."),
    )
    return concat(
        lit("$"),
        replace(replace(dotted_path, lit("~1"), lit("/")), lit("~0"), lit("~")),
    )


def _enclosing_row_route(route: Column) -> Column:
    """Truncate the route after its last array index. Return an empty route (the root record) if it has none."""
    return regexp_extract(route, rf"(?s)\A.*{_ROUTE_NOTATION.array_step}[0-9]++", 0)


def _table_id(table_path: Column) -> Column:
    """Hash the table path into an id, since the path may be too long for a directory name."""
    return concat(lit("t"), md5(table_path))
