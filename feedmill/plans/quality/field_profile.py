"""Profile a schemaless feed: its keys, their JSON types, mapping coverage and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    posexplode_outer,
    struct,
    transform,
    trunc,
    when,
)

from feedmill.clubs.feed import PLAYERS_KEY, parse_in_scope_clubs
from feedmill.clubs.tables import read_messages, read_table
from feedmill.functions.json_values import find_member, json_type, members_of_elements
from feedmill.operators.classify import members_in
from feedmill.operators.evaluate import evaluate_once
from feedmill.sources.workspace import materialize

_FIELD_KEY = ["key_level", "json_key"]


def explode_clubs_and_players(clubs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode :func:`members_in` output into one row per club or player object, with ``key_level`` and ``members``."""

    def tag_with_level(level: str, members: Column) -> Column:
        return struct(lit(level).alias("key_level"), members.alias("members"))

    squads = evaluate_once(clubs, "squad", find_member(col("members"), PLAYERS_KEY))
    players = transform(
        members_of_elements(col("squad")),
        lambda player: tag_with_level("player", player),
    )
    objects = array_append(
        coalesce(players, array()), tag_with_level("club", col("members"))
    )
    return squads.select(*keep_cols, inline(objects))


def explode_object_members(clubs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per key of each club and player object, with ``key_level``, ``json_key`` and ``value``.

    An empty object yields one row with a null key. ``opens_object`` is true for exactly one row per object.
    """
    return _explode_members(
        explode_clubs_and_players(clubs, *keep_cols), *keep_cols, "key_level"
    )


def field_types(lines: DataFrame) -> DataFrame:
    """Count occurrences and providers per key and JSON type, with the share of all objects at that level."""
    field_cols = [*_FIELD_KEY, "json_type"]
    members = explode_object_members(members_in(lines), "provider").withColumn(
        "json_type", json_type(col("value"))
    )
    counts = members.groupBy(*field_cols).agg(
        count("*").alias("occurrences"),
        count_distinct("provider").alias("provider_count"),
        count_if("opens_object").alias("opened"),
    )
    counts = materialize(counts, "field-types")
    level_totals = counts.groupBy("key_level").agg(F.sum("opened").alias("objects"))
    field_counts = counts.filter(col("json_key").isNotNull()).join(
        broadcast(level_totals), "key_level"
    )
    share = (col("occurrences") / col("objects")).alias("share")
    return field_counts.select(*field_cols, "occurrences", "provider_count", share)


def compute_key_coverage(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Classify each key in the mappings or in an accepted line as ``mapped``, ``unmapped`` or ``never_seen``."""
    members = explode_object_members(parse_in_scope_clubs(lines)).filter(
        col("json_key").isNotNull()
    )
    observed = members.groupBy(*_FIELD_KEY).agg(
        count("*").alias("present_count"), count("value").alias("filled_count")
    )
    mapping_keys = mappings.select(
        "key_level",
        explode(array_distinct(array_compact("json_keys"))).alias("json_key"),
    )
    mapped = mapping_keys.groupBy(*_FIELD_KEY).agg(count("*").alias("mapping_count"))
    finding = when(col("mapping_count") == 0, "unmapped").when(
        col("present_count") == 0, "never_seen"
    )
    return (
        mapped.join(observed, _FIELD_KEY, "full")
        .fillna(0)
        .withColumn("finding", finding.otherwise("mapped"))
    )


def detect_monthly_schema_drift(messages: DataFrame) -> DataFrame:
    """Find top-level fields whose share of lines changed by at least 0.5 since the provider's previous active month."""
    group_cols = ["provider", "month_start"]
    field_cols = ["json_key", "json_type"]
    monthly = members_in(messages).withColumn(
        "month_start", trunc(col("received_at").cast("date"), "month")
    )
    members = _explode_members(monthly, *group_cols).withColumn(
        "json_type", json_type(col("value"))
    )
    counts = members.groupBy(*group_cols, *field_cols).agg(
        count("*").alias("hits"), count_if("opens_object").alias("lines")
    )
    counts = materialize(counts, "monthly-fields")

    # The window runs on one row per provider and month, so high-volume providers cannot skew it.
    month_window = Window.partitionBy("provider").orderBy("month_start")
    monthly_totals = counts.groupBy(*group_cols).agg(F.sum("lines").alias("lines"))
    month_pairs = monthly_totals.withColumns(
        {
            "previous_month": lag("month_start").over(month_window),
            "previous_lines": lag("lines").over(month_window),
        }
    ).filter(col("previous_month").isNotNull())

    field_counts = (
        counts.filter(col("json_type") != "null")
        .withColumnRenamed("month_start", "month")
        .drop("lines")
    )
    is_current = col("month") == col("month_start")
    paired_counts = (
        month_pairs.withColumn("month", explode(array("previous_month", "month_start")))
        .join(field_counts, ["provider", "month"])
        .groupBy(*month_pairs.columns, *field_cols)
        .agg(
            F.sum(when(is_current, col("hits")).otherwise(0)).alias("hits"),
            F.sum(when(is_current, 0).otherwise(col("hits"))).alias("previous_hits"),
        )
    )
    # Compare shares as exact fractions; floating-point rounding could miss a change of exactly 0.5.
    hits, lines, previous_hits, previous_lines = (
        col(name).cast("decimal(18,0)")
        for name in ("hits", "lines", "previous_hits", "previous_lines")
    )
    scaled_delta = hits * previous_lines - previous_hits * lines
    return paired_counts.filter(
        F.abs(scaled_delta) * 2 >= lines * previous_lines
    ).select(
        *group_cols,
        *field_cols,
        "previous_month",
        (col("previous_hits") / col("previous_lines")).alias("previous_share"),
        (col("hits") / col("lines")).alias("share"),
        when(scaled_delta > 0, "appeared").otherwise("vanished").alias("drift"),
    )


def profile_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of all received clubs and players."""
    return field_types(read_messages(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped keys that never appear in an accepted line, and observed keys that are not mapped to a column."""
    return compute_key_coverage(
        read_messages(spark, data_dir), read_table(spark, data_dir, "field_mappings")
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a provider adding, dropping, renaming or retyping a club field, before an output column goes empty."""
    return detect_monthly_schema_drift(read_messages(spark, data_dir))


def _explode_members(objects: DataFrame, *keep_cols: str) -> DataFrame:
    members = objects.select(
        *keep_cols, posexplode_outer("members").alias("at", "entry")
    )
    is_first_row = coalesce("at", lit(0)) == 0
    return members.select(
        *keep_cols, "entry.json_key", "entry.value", is_first_row.alias("opens_object")
    )
