"""Detect duplicate club registrations by fuzzy name matching and by linking ids that share a name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, upper

from feedmill.clubs.records import filter_with_club_id
from feedmill.clubs.tables import read_table
from feedmill.functions.text import empty_to_null
from feedmill.operators.components import connected_components
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.similarity import find_similar_pairs
from feedmill.sources.workspace import materialize

MAX_NAME_EDITS = 2

_MATCH_KEY = ["city", "club_name"]


def find_similar_names(
    records: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find all pairs of club names in the same city within edit distance ``max_edits``, ignoring case and padding."""
    names = records.select(*_normalized_match_key()).dropna().toDF("scope", "text")
    return find_similar_pairs(names, max_edits).toDF(
        "city", "name_a", "name_b", "edit_distance"
    )


def resolve_club_identities(records: DataFrame) -> DataFrame:
    """Return each club id with the canonical (smallest) id and the size of its connected component.

    Ids that share a name and city are each linked to the smallest of them instead of pairwise, so the edge count for a
    common name grows linearly with its number of ids.
    """
    club_keys = materialize(
        filter_with_club_id(records)
        .select("club_id", *_normalized_match_key())
        .distinct(),
        "signatures",
    )
    valid_keys = club_keys.dropna()
    min_ids = valid_keys.groupBy(*_MATCH_KEY).agg(F.min("club_id").alias("b"))
    edges = salted_lookup_join(
        valid_keys, min_ids, _MATCH_KEY, spread_by="club_id"
    ).select(col("club_id").alias("a"), "b")

    members = connected_components(edges).withColumnRenamed("node", "club_id")
    components = members.groupBy("component").agg(
        F.min("club_id").alias("smallest"), count("*").alias("size")
    )
    linked_ids = salted_lookup_join(
        members, components, ["component"], spread_by="club_id"
    )
    all_ids = club_keys.select("club_id").distinct().join(linked_ids, "club_id", "left")
    return all_ids.select(
        "club_id",
        coalesce("smallest", "club_id").alias("canonical_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def similar_club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings and duplicate club registrations across all typed records."""
    return find_similar_names(read_table(spark, data_dir, "club_records"))


def link_club_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that belong to the same club, across any number of renames and re-registrations."""
    return resolve_club_identities(read_table(spark, data_dir, "club_records"))


def _normalized_match_key() -> list[Column]:
    return [empty_to_null(upper(trim(name))).alias(name) for name in _MATCH_KEY]
