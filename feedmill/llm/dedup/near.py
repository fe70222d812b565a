"""Near-duplicate detection: circulant MinHash, LSH banding, and exact Jaccard similarity on the full shingle sets.

Identical texts are first collapsed into one node. The smallest set in a bucket is its pivot, and each node is compared
only with its most frequent pivot. This links a near-duplicate group of any size in linear time, and
:mod:`.open_buckets` resolves the remaining candidates. Every similar pair that shares a bucket therefore ends up in
the same connected component, and no dissimilar pair is ever linked directly.

Null texts and texts with no words are never linked, even to each other. Rows with null or duplicate ids are compared
by text like any other row. A component's id is its smallest document id, or null if all of its ids are null.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
)

from feedmill.llm.dedup.minhash import CirculantMinHash, build_shingle_sets
from feedmill.llm.dedup.open_buckets import find_remaining_links
from feedmill.llm.dedup.stars import find_connected_components
from feedmill.llm.dedup.tiles import BLOCK_SHINGLES, Tiling
from feedmill.llm.support.arrays import list_array, lengths_to_offsets, slice_texts
from feedmill.llm.support.bloom import BloomFilter, bloom_prefilter
from feedmill.llm.support.frames import (
    limit_arrow_batch_size,
    document_id,
    deduplicate_by_key,
    text_digest,
    text_or_empty,
)
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize, result_only


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 3e-6 at the threshold and 1e-8 at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0
    block_shingles: int = BLOCK_SHINGLES


DEFAULT_SIMILARITY = SimilarityConfig()


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``kept`` is true where the two ids are equal. Other columns are ignored, and empty input gives an empty result.
    See the module docstring for how nulls and duplicate rows are handled.
    """
    labelled = _label_components(docs, similarity)
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return labelled.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per component, preserving all columns regardless of their names.

    The row with the smallest id is kept, with ties broken by text digest. Only rows that a Bloom filter flags as
    possible duplicates are shuffled.
    """
    duplicates = _label_components(docs, similarity).filter("has_copies")
    canonical_digest = F.min(struct(isnull("doc_id"), "doc_id", "digest"))[
        "digest"
    ].alias("digest")
    representatives = (
        duplicates.groupBy("component")
        .agg(canonical_digest)
        .select("digest", lit(True).alias("stays"))
    )
    keep_flags = representatives.union(duplicates.select("digest", lit(False)))
    keep_flags = keep_flags.groupBy("digest").agg(F.max("stays").alias("stays"))

    duplicate_filter = BloomFilter.of_keys(duplicates, col("digest"))
    candidates = duplicate_filter.perhaps(docs, text_digest()).select(
        text_digest().alias("digest"), struct("*").alias("row")
    )
    flagged = salted_lookup_join(
        materialize(candidates, "suspects"),
        keep_flags,
        ["digest"],
        spread_by="row.doc_id",
    )
    sort_key = struct(isnull("doc_id"), "doc_id")
    deduplicated = deduplicate_by_key(
        flagged.filter("stays").select("row.*"), text_digest(), sort_key
    )
    return (
        duplicate_filter.surely_not(docs, text_digest())
        .union(flagged.filter(isnull("stays")).select("row.*"))
        .union(deduplicated)
    )


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles``, ``component``, ``component_id`` and ``has_copies``."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        document_id(), text_digest().alias("digest"), text_or_empty().alias("text")
    )
    with result_only(docs.sparkSession, "near-copies") as persist_result:
        sketches = materialize(
            _compute_sketches(texts, similarity).withColumn(
                "node", monotonically_increasing_id()
            ),
            "rows",
        )
        non_empty = sketches.filter(col("n_shingles") > 0)
        nodes = non_empty.groupBy("digest", "n_shingles").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("rows"),
        )
        nodes = materialize(nodes, "nodes")
        members = materialize(
            _find_bucket_candidates(non_empty.join(nodes, "node", "left_semi")),
            "members",
        )
        shingle_sets = materialize(
            _compute_node_shingles(
                texts,
                nodes.join(members, "node", "left_semi"),
                similarity.shingle_words,
            ),
            "sets",
        )

        components = find_connected_components(
            _link_to_pivots(members, shingle_sets, similarity.min_percent)
        )
        tiling = Tiling(similarity.min_percent, similarity.block_shingles)
        links = find_remaining_links(
            _with_component(members.drop("pivot", "pivot_size"), components),
            shingle_sets,
            tiling,
        )
        components = (
            components
            if links is None
            else find_connected_components(components.union(links))
        )

        labelled_nodes = materialize(_with_component(nodes, components), "placed")
        component_ids = labelled_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            (F.sum("rows") > 1).alias("has_copies"),
        )
        digest_labels = salted_lookup_join(
            labelled_nodes,
            component_ids.filter("has_copies"),
            ["component"],
            spread_by="node",
            how="inner",
        )
        digest_labels = digest_labels.select("digest", *component_ids.columns)
        rows = salted_lookup_join(
            sketches.drop("buckets"), digest_labels, ["digest"], spread_by="node"
        ).fillna(False, ["has_copies"])
        return persist_result(
            rows.withColumn("component_id", coalesce("component_id", "doc_id")).drop(
                "node"
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    minhash = CirculantMinHash(similarity.bands, similarity.rows, similarity.seed)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            shingles, offsets = build_shingle_sets(
                rows["text"], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            buckets = minhash.buckets(shingles, np.unique(offsets)).ravel()
            sketches = rows.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield sketches.append_column(
                "buckets",
                list_array(buckets, lengths_to_offsets((sizes > 0) * similarity.bands)),
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>",
    )


def _find_bucket_candidates(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles``, ``pivot`` and ``pivot_size`` for buckets with multiple members."""
    node_sketches = materialize(
        sketches.select("node", "n_shingles", "buckets"), "sketches"
    )
    members = node_sketches.select(
        explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    # Use the same ordering in every band so that a near-duplicate group usually gets the same pivot.
    sort_key = shiftleft("n_shingles", 32) + F.hash("node")
    pivots = members.groupBy("bucket").agg(
        min_by("node", sort_key).alias("pivot"),
        F.min("n_shingles").alias("pivot_size"),
        count("*").alias("members"),
    )
    pivots = materialize(pivots.filter(col("members") > 1).drop("members"), "pivots")
    return salted_lookup_join(
        bloom_prefilter(members, pivots, "bucket"),
        pivots,
        ["bucket"],
        spread_by="node",
        how="inner",
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full ``shingles`` of the given nodes by scanning their texts a second time."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            shingles, offsets = build_shingle_sets(rows["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "shingles": list_array(shingles.view(np.int64), offsets),
                }
            )

    node_digests = materialize(nodes.select("digest", "node"), "wanted")
    candidates = bloom_prefilter(texts.drop("doc_id"), node_digests, "digest")
    node_texts = (
        candidates.dropDuplicates(["digest"])
        .join(node_digests, "digest")
        .select("node", "text")
    )
    return node_texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")


def _link_to_pivots(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    passes_size_filter = 100 * col("pivot_size") >= min_percent * col("n_shingles")
    candidates = members.filter((col("node") != col("pivot")) & passes_size_filter)
    pairs = candidates.groupBy("node").agg(
        mode("pivot", deterministic=True).alias("pivot")
    )
    pairs = salted_lookup_join(
        materialize(pairs, "pairs"),
        shingle_sets.toDF("pivot", "theirs"),
        ["pivot"],
        spread_by="node",
        how="inner",
    )
    overlap = size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("theirs")
    return (
        pairs.join(shingle_sets, "node")
        .filter((100 + min_percent) * overlap >= min_percent * total_size)
        .select("node", "pivot")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("component", coalesce("centre", "node"))
        .drop("centre")
    )
