"""Job entry points that run each corpus operator on a directory of tables with the production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, length, lit, sha2
from tokenizers import Tokenizer

from feedmill.llm.conversations.repair import plan_repairs, apply_repairs
from feedmill.llm.dedup.exact import mark_exact_duplicates
from feedmill.llm.dedup.near import SimilarityConfig, mark_near_duplicates
from feedmill.llm.dedup.passages import find_repeated_passages
from feedmill.llm.language.identify import identify_languages, train_identifier
from feedmill.llm.mixing import mix_sources, word_count
from feedmill.llm.packing.sequences import tokenize_into_pieces, pack_pieces
from feedmill.llm.scoring.language_model import LanguageModel
from feedmill.llm.scoring.vocabulary import Vocabulary
from feedmill.llm.search.neighbours import Index
from feedmill.llm.sharding import shard_by_text
from feedmill.llm.support.ranking import with_sorted_rank
from feedmill.llm.tokens import byte_bpe
from feedmill.llm.tokens.token_files import read_token_files, write_token_files
from feedmill.llm.whitening.transform import Whitening
from feedmill.sources.filesystem import input_bytes
from feedmill.sources.workspace import materialize, work_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# End-of-document token ids for token files and packed sequences, respectively.
END_OF_DOCUMENT_ID = 2
PACKED_END_ID = 0
# Weights are assigned round-robin to the sources sorted by name. The total budget is 1.5 times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2
SHARDS = 24
REPORTED_SIMILARITY = SimilarityConfig(shingle_words=4)
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50

# A table below this size is likely a single row group, which would be processed by a single task.
_SINGLE_TASK_BYTES = 24 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = input_bytes(docs)
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if size and size < _SINGLE_TASK_BYTES
        else docs
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Mix documents using the production weights and budget. Sources are sorted by name, with nulls last."""
    sources = with_sorted_rank(
        docs.select("source").distinct(), "rank", asc_nulls_last("source")
    )
    weights = sources.withColumn(
        "weight", lit(list(SOURCE_WEIGHTS))[col("rank") % len(SOURCE_WEIGHTS)]
    )
    return mix_sources(
        docs,
        weights,
        budget_share=MIX_BUDGET_SHARE,
        max_epochs=MIX_MAX_EPOCHS,
        size=size,
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, and predict the language of all of them."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, folds=3))
    identifier = train_identifier(docs.filter(~col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents that share at least 80% of their four-word shingles."""
    return mark_near_duplicates(read_documents(spark, data_dir), REPORTED_SIMILARITY)


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all passages of at least 50 words that occur in multiple documents, marking each as original or copy."""
    return find_repeated_passages(read_documents(spark, data_dir))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on 90% of the documents, and use it to score all of them."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _in_fold(0, folds=10).alias("held_out"), "text"
    )
    vocabulary = Vocabulary.count(docs.filter(~col("held_out")))
    encoded = vocabulary.encode(docs)
    scored = LanguageModel.train(vocabulary, encoded.filter(~col("held_out"))).score(
        encoded
    )
    train_tokens = lit(vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all ``embeddings``, and find the five nearest neighbours of each row whose id is a multiple of 50.

    Self-matches are excluded.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return Index.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and digests of the ids and decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    decoded = byte_bpe.encode(
        read_documents(spark, data_dir), ranks, packed=True, decoded=True
    )
    return decoded.select(
        "doc_id",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using the production weights, and return the number of words each document contributes."""
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return build_standard_mix(sizes, col("size")).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into shards with equal row counts, co-locating identical texts where capacity allows.

    ``law`` names the metric that the shards are balanced on. Assignment is based on links between documents rather
    than on a key, so it cannot predict a document's shard after adding one more, and ``grown_shard`` is null.
    """
    sharded = shard_by_text(read_documents(spark, data_dir), SHARDS)
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and return each one's offset and checksum."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's position and token id checksum."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer, PACKED_END_ID, packed=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``conversations`` with blank and duplicate turns removed and user and assistant roles alternating."""
    return apply_repairs(
        plan_repairs(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the whitened vector (zero mean, identity covariance) to each row of ``embeddings``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return Whitening.fit(embeddings).apply(embeddings)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
