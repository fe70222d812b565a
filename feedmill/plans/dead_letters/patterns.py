"""Cluster the dead-letter log to discover recurring failure patterns without a predefined list of causes.

Each entry is reduced to a signature: a set of features (``traits``) that describe how it deviates from valid JSON,
independent of its content. Frequent, mutually dissimilar signatures become cluster centres, and each signature above
the similarity threshold is assigned to its nearest centre. This repeats on the unassigned signatures, so a new failure
pattern gets its own cluster no matter how rare it is.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    from_json,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedmill.clubs.tables import read_table
from feedmill.functions.masking import mask_text
from feedmill.functions.text import or_empty
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.lookup import salted_lookup_join
from feedmill.plans.dead_letters.log import parse_entries
from feedmill.sources.parquet import spread, store
from feedmill.sources.workspace import materialize, work_folder

# Jaccard similarity that a signature must exceed to be assigned to a cluster centre.
MIN_SIMILARITY = 0.5
# Each pass chooses centres from this many of the most frequent unassigned signatures, until all are assigned.
SHAPES_PER_PASS = 500

# Regex replacements that reduce a payload to its structure: 0 = scalar, a = bare words, s = string, ? = non-printable.
_SKELETON_STEPS = (
    (r"\[[A-Z]++_OCULTO\]", "masked"),
    (r"\b(?:true|false|null)\b|-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?", "0"),
    (r"\p{L}[\p{L}\p{M}0_ ]*+", "a"),
    (r'(?s)"(?:[^"\\]++|\\.?)*+("?)', '"$1'),
    ('""', "s"),
    (r"\s++", ""),
    (r"[^!-~]++", "?"),
)
# Matches pairs of adjacent skeleton tokens that cannot occur in valid JSON.
_UNEXPECTED_TOKEN_PAIR = r"(?![\[:,][s0{\[]|\{[s}]|\[\]|s:|[s0}\]][,}\]])(?=(..))"


def extract_entry_traits(log_df: DataFrame) -> DataFrame:
    """Mask each entry and add sorted ``traits``: reason, first and last token, bracket balance, invalid token pairs."""
    entries = parse_entries(
        evaluate_once(log_df, "entry_text", mask_text(col("entry_text")))
    )
    normalized = or_empty(coalesce("payload", "entry_text"))
    for pattern, replacement in _SKELETON_STEPS:
        normalized = regexp_replace(normalized, pattern, replacement)

    skeleton = col("skeleton")
    bracket_balance = regexp_count(skeleton, lit(r"[{\[]")) - regexp_count(
        skeleton, lit(r"[}\]]")
    )
    base_traits = array(
        coalesce("reason", lit("torn entry")),
        concat(lit("starts "), substring(skeleton, 1, 1)),
        concat(lit("ends "), substring(skeleton, -1, 1)),
        when(bracket_balance > 0, "unclosed").when(bracket_balance < 0, "unopened"),
    )
    invalid_pairs = array_distinct(
        regexp_extract_all(skeleton, lit(_UNEXPECTED_TOKEN_PAIR), 1)
    )
    traits = concat(
        array_compact(base_traits),
        transform(invalid_pairs, lambda x: concat(lit("has "), x)),
    )
    return evaluate_once(entries, "skeleton", normalized).select(
        *log_df.columns, sort_array(traits).alias("traits")
    )


def assign_clusters(log_df: DataFrame) -> DataFrame:
    """Return the masked entries with their ``cluster_id`` and the cluster centre's traits as ``pattern``."""
    entries = materialize(extract_entry_traits(log_df), "traits")
    unassigned = entries.groupBy("traits").count()
    assigned = []
    while (centres := _choose_cluster_centres(unassigned)) or not assigned:
        signatures = materialize(
            unassigned.withColumn("pattern", _nearest_pattern(centres)), "shapes"
        )
        assigned.append(
            signatures.filter(isnotnull("pattern")).select("traits", "pattern")
        )
        unassigned = signatures.filter(isnull("pattern"))
    clustered = salted_lookup_join(
        entries, reduce(DataFrame.union, assigned), ["traits"], spread_by="entry_id"
    )
    return clustered.select(
        *log_df.columns, xxhash64("pattern").alias("cluster_id"), "pattern"
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, share, provider count, first and last log times, and earliest entry."""
    first_entry = min_by(
        struct("entry_id", "entry_text"), struct("logged_at", "entry_id")
    )
    return clustered.groupBy("cluster_id", "pattern").agg(
        count("*").alias("entries"),
        (count("*") / clustered.count()).alias("share"),
        count_distinct("provider").alias("provider_count"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        first_entry["entry_id"].alias("example_entry_id"),
        first_entry["entry_text"].alias("masked_example"),
    )


def cluster_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster assignment of every dead letter and return a summary of the clusters."""
    clustered = assign_clusters(spread(read_table(spark, data_dir, "dead_letter_log")))
    return summarize_clusters(store(clustered, work_folder(spark, "clusters")))


def _nearest_pattern(centres: list[list[str]]) -> Column:
    """Return the nearest centre's traits as a string, or null if no similarity exceeds ``MIN_SIMILARITY``."""

    def score_centre(centre: Column) -> Column:
        similarity = size(array_intersect("traits", centre)) / size(
            array_union("traits", centre)
        )
        return when(
            similarity > MIN_SIMILARITY, struct(similarity, centre.alias("centre"))
        )

    centres_array = from_json(lit(json.dumps(centres)), "array<array<string>>")
    return array_join(
        array_max(transform(centres_array, score_centre))["centre"], " | "
    )


def _choose_cluster_centres(signatures: DataFrame) -> list[list[str]]:
    centres: list[set[str]] = []
    for row in signatures.orderBy(desc("count"), "traits").take(SHAPES_PER_PASS):
        signature = set(row.traits)
        if all(
            len(signature & centre) <= MIN_SIMILARITY * len(signature | centre)
            for centre in centres
        ):
            centres.append(signature)
    return [sorted(centre) for centre in centres]
