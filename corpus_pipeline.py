"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the input columns, regardless of their names, and all stages accept an empty DataFrame. IDs may be
null or duplicated, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, inline, size, struct

from feedmill.llm.dedup.exact import drop_exact_duplicates
from feedmill.llm.dedup.near import drop_near_duplicates
from feedmill.llm.jobs import (
    RANKS_FILE,
    read_documents,
    build_standard_mix,
    tokenizer_path,
)
from feedmill.llm.language.identify import filter_by_language_score, train_identifier
from feedmill.llm.support.frames import pack_row, unpack_row, text_or_empty
from feedmill.llm.tokens import byte_bpe
from feedmill.sources.workspace import result_only


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents, then drop documents with no letters or no matching language.

    Raises ValueError if some documents contain letters but none of those is labelled, since all would be dropped.
    """
    return filter_by_language_score(docs, train_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the production source mix, emitting each row 0, 1 or 2 times. Null counts as its own source."""
    mixed = build_standard_mix(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    return mixed.select(inline(array_repeat("document", col("copies"))))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    Null text is treated as empty. Existing columns with those three names are overwritten; all others pass through.
    """
    ranks = byte_bpe.read_ranks(tokenizer_path(RANKS_FILE))
    tokenized = byte_bpe.encode(
        docs.select("text", pack_row(docs, without="text").alias("given")),
        ranks,
        decoded=True,
    )
    round_trip = col("decoded") == text_or_empty().cast("binary")
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids"),
        "round_trip": round_trip,
    }
    return unpack_row(tokenized, "given", token_columns).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_by_source),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet. Only the final table is retained."""
    docs = read_documents(spark, data_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with result_only(spark, final_name) as materialize_final:
        for name, stage in intermediate_stages:
            with result_only(spark, name) as materialize:
                docs = materialize(stage(spark, docs, data_dir))
        return materialize_final(final_stage(spark, docs, data_dir))
