"""Detect key aliases: alternative JSON keys that providers use for a mapped column."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from feedmill.clubs.tables import to_message_lines, read_table
from feedmill.functions.json_values import find_member, scalar_text
from feedmill.functions.text import empty_to_null
from feedmill.operators.classify import members_in
from feedmill.operators.evaluate import evaluate_once
from feedmill.plans.quality.field_profile import explode_clubs_and_players

# Hashing and sorting the extracted values takes over 10x the size of the input text.
_TEXT_BYTES_PER_TASK = 16 << 20

_ENTITY_KEY = ["id", "key_level"]
_SUGGESTION_KEY = ["mapping_id", "json_key"]


def find_key_aliases(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """For each mapping and candidate key, count the clubs or players that have both and those with a matching value.

    Candidates with no matches are excluded. The partition count scales with the input size and each task deduplicates
    its values, so task memory does not grow with the feed size or with how often a club is resent.
    """
    (text_bytes,) = lines.agg(F.sum(octet_length("line_text"))).first()
    num_partitions = max(
        math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    level = (
        when(col("key_level") == "player", "player")
        .otherwise("club")
        .alias("key_level")
    )
    mapped_keys = mappings.select(
        "mapping_id", level, explode("json_keys").alias("json_key")
    )

    keys = _keys_with_mappings(
        _extract_key_values(lines.repartition(num_partitions)),
        mapped_keys,
        num_partitions,
    ).repartition(num_partitions, "id")
    keys = keys.withColumn("compared", _mappings_for_group(*_ENTITY_KEY))
    union_aggs = (
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in ("compared", "agreeing")
    )
    cooccurrences = (
        keys.groupBy("id", "json_key")
        .agg(*union_aggs)
        .withColumn("mapping_id", explode("compared"))
    )
    counts = cooccurrences.groupBy(*_SUGGESTION_KEY).agg(
        count("*").alias("compared_ids"),
        count_if(array_contains("agreeing", col("mapping_id"))).alias("agreeing_ids"),
    )
    candidates = counts.filter(col("agreeing_ids") > 0).join(
        broadcast(mapped_keys), _SUGGESTION_KEY, "left_anti"
    )
    agreement = col("agreeing_ids") / col("compared_ids")
    return candidates.withColumnRenamed("json_key", "candidate_key").withColumn(
        "agreement", agreement
    )


def suggest_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest key aliases for each column in ``field_mappings`` by comparing records of the same club or player."""
    lines = to_message_lines(read_table(spark, data_dir, "feed_lines"))
    return find_key_aliases(lines, read_table(spark, data_dir, "field_mappings"))


def _extract_key_values(lines: DataFrame) -> DataFrame:
    members = col("members")
    entity_id = when(
        col("key_level") == "club", find_member(members, "club_id")
    ).otherwise(find_member(members, "player_id"))
    objects = evaluate_once(
        explode_clubs_and_players(members_in(lines)), "id", _non_empty_text(entity_id)
    )
    entries = objects.filter(isnotnull("id")).select(*_ENTITY_KEY, inline(members))
    return entries.select(
        *_ENTITY_KEY, "json_key", _non_empty_text(col("value")).alias("text")
    ).dropna()


def _keys_with_mappings(
    key_values: DataFrame, mapped_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each id's keys with the mappings that read the key (``read_by``) or share a value with it (``agreeing``).

    An id's values are bucketed by hash and each bucket is reduced to its keys locally, so no single task has to
    process all values of a hot id.
    """
    mappings_by_key = mapped_keys.groupBy("key_level", "json_key").agg(
        sort_array(collect_set("mapping_id")).alias("read_by")
    )
    bucketed = key_values.withColumn(
        "lot", pmod(xxhash64("text"), lit(num_partitions))
    ).repartition(num_partitions, "id", "lot")
    joined = bucketed.distinct().join(
        broadcast(mappings_by_key), ["key_level", "json_key"], "left"
    )
    return (
        joined.withColumn("agreeing", _mappings_for_group(*_ENTITY_KEY, "lot", "text"))
        .drop("text")
        .distinct()
    )


def _mappings_for_group(*partition_cols: str) -> Column:
    """Collect the ids of the mappings that read any key in the row's window partition."""
    return flatten(collect_set("read_by").over(Window.partitionBy(*partition_cols)))


def _non_empty_text(value: Column) -> Column:
    return empty_to_null(scalar_text(value))
