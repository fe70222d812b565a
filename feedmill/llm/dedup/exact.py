"""Exact deduplication by two-pass Bloom filtering, in SQL functions alone.

The first pass builds a filter of the hashes that may occur twice. In the second, the rows that it rules out are
certainly unique and pass straight through; only the others are shuffled and grouped by their SHA-256.

Texts are equal when they are identical without their ASCII white space, so null, empty and blank texts are all equal.
Of equal texts, the row with the most code points stays, then the one with the smallest id; a null id ranks last. Of
rows that tie in all this, exactly one stays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from feedmill.llm.support.bloom import MAX_WORDS, BloomFilter
from feedmill.llm.support.frames import document_id, deduplicate_by_key, text_or_empty
from feedmill.llm.support.words import WHITESPACE_PATTERN
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """One row per input row: ``doc_id``, the ``keep_id`` that stays for it, ``group_size``, ``kept``, ``text_sha256``.

    The texts are read once and never shuffled. Other columns are ignored, and an empty table gives an empty result.
    The module's description says how nulls, ties and repeated rows are treated.
    """
    row = monotonically_increasing_id().alias("row")
    digests = materialize(
        docs.select(
            document_id(),
            _normalized_text_digest().alias("text_sha256"),
            _dedup_sort_key(row),
        ),
        "digests",
    )
    digest = col("text_sha256")
    repeated = BloomFilter.of_repeated_keys(digests, digest, max_filter_words)

    suspects = repeated.perhaps(digests, digest)
    groups = suspects.groupBy(digest).agg(
        F.min("preference").alias("best"), count("*").alias("group_size")
    )
    grouped = salted_lookup_join(
        suspects, groups, ["text_sha256"], spread_by="preference", how="inner"
    )
    alone = repeated.surely_not(digests, digest).withColumns(
        {"best": col("preference"), "group_size": lit(1)}
    )
    kept = col("preference.row") == col("best.row")
    return grouped.unionByName(alone).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        kept.alias("kept"),
        digest,
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """The rows that :func:`mark_exact_duplicates` keeps, with all their columns, whatever these are named."""
    key = xxhash64(_normalized_text())
    hashes = materialize(docs.select(key.alias("key")), "hashes")
    repeated = BloomFilter.of_repeated_keys(hashes, col("key"), max_filter_words)
    chosen = deduplicate_by_key(
        repeated.perhaps(docs, key), _normalized_text_digest(), _dedup_sort_key()
    )
    return repeated.surely_not(docs, key).union(chosen)


def _normalized_text() -> Column:
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _normalized_text_digest() -> Column:
    return sha2(_normalized_text(), 256)


def _dedup_sort_key(*last_resort: Column) -> Column:
    shortness = (-length(text_or_empty())).alias("shortness")
    return struct(
        shortness, isnull("doc_id").alias("unnamed"), document_id(), *last_resort
    ).alias("preference")
