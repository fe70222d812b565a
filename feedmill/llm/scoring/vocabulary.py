"""Compute exact corpus word counts and encode texts as sequences of model units.

Texts are split into words, with ASCII letters lowercased, and an end token is appended; null or empty text yields only
the end token. Half of the units are reserved for the end token and the most frequent words. All other words, including
unseen ones, are hashed into the other half by their two-byte prefix, which still says a lot about language and word type.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    monotonically_increasing_id,
    substring,
)

from feedmill.llm.scoring.gru import END_UNIT
from feedmill.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    batch_by_size,
    list_array,
    run_indices,
    slice_texts,
)
from feedmill.llm.support.frames import limit_arrow_batch_size, text_or_empty
from feedmill.llm.support.words import mix64, split_words
from feedmill.sources.workspace import materialize

# Additive smoothing for every word count, including unseen words.
SMOOTHING = 0.1
NUM_CLASSES = 16
# Maximum number of words shipped to tasks with their counts. All other counts are looked up with a join.
MAX_FREQUENT_WORDS = 1 << 18

_END_TOKEN = ""
_COUNT_BLOCK_SIZE = 32 << 20
_ENCODE_BLOCK_SIZE = 8 << 20
_ENCODED_SCHEMA = "units binary, n_known bigint, log_counts double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """A bounded lookup table of frequent words with their counts and units, in descending order of frequency."""

    words: pa.Array
    counts: np.ndarray
    documents: int
    units: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``units`` and ``rare`` words, plus ``n_known`` and ``log_counts`` for non-rare tokens."""
        words, offsets = split_words(pc.ascii_lower(texts))
        word_ids = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        units = np.where(
            word_ids < self.own_units, word_ids + 1, self.shared_units(words)
        ).astype(np.uint16)
        rare_indices = np.flatnonzero(word_ids == len(self.words))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[word_ids]
        end_log_count = np.log10(self.documents + SMOOTHING) if self.documents else 0.0
        fields = {
            "units": binary_array(
                np.insert(units, offsets[1:], END_UNIT),
                offsets + np.arange(len(offsets)),
            ),
            "n_known": np.diff(offsets - rare_offsets) + (self.documents > 0),
            "log_counts": np.bincount(
                run_indices(np.diff(offsets)), log_counts, len(texts)
            )
            + end_log_count,
            "rare": list_array(words.take(rare_indices), rare_offsets),
        }
        return pa.record_batch(fields).to_struct_array()

    @property
    def own_units(self) -> int:
        """The number of words with a dedicated unit."""
        return min(self.units // 2 - 1, len(self.words))

    def shared_units(self, words: pa.Array) -> np.ndarray:
        """Hash each word's two-byte prefix to a shared unit, the fallback for words without a dedicated unit."""
        data, offsets = flatten_bytes(words)
        second_bytes = np.where(
            np.diff(offsets) > 1, data.take(offsets[:-1] + 1, mode="clip"), 0
        )
        unit_by_prefix = (
            self.units
            - 1
            - mix64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(self.units // 2)
        )
        return unit_by_prefix.astype(np.uint16)[
            data[offsets[:-1]].astype(np.uint16) << 8 | second_bytes
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of every ``word`` and its ``count``, with corpus totals and smoothed counts per unit."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    unit_counts: np.ndarray

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        classes: int = NUM_CLASSES,
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> "Vocabulary":
        """Count tokens in all rows, including duplicates, and build a vocabulary of ``classes * classes`` units."""
        limit_arrow_batch_size(docs.sparkSession)
        partial_counts_df = docs.select(text_or_empty()).mapInArrow(
            _count_tokens, "word string, count bigint"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )

        # Safe to collect: at most one row per two-byte prefix.
        prefix_groups = counts_df.groupBy(
            substring(col("word").cast("binary"), 1, 2).alias("beginning")
        )
        totals = prefix_groups.agg(
            F.sum("count").alias("tokens"), F.count("*").alias("words")
        ).toArrow()
        token_counts = totals["tokens"].to_numpy()
        distinct_counts = totals["words"].to_numpy()
        is_word = pc.binary_length(totals["beginning"]).to_numpy() > 0

        top_words = _select_frequent_words(
            counts_df.filter(col("word") != _END_TOKEN), frequent_words
        )
        words = top_words["word"].combine_chunks()
        num_docs = int(token_counts[~is_word].sum())
        lexicon = Lexicon(
            words, top_words["count"].to_numpy(), num_docs, classes * classes
        )

        dedicated_counts = lexicon.counts[: lexicon.own_units] + SMOOTHING
        unit_counts = np.full(lexicon.units, SMOOTHING)
        unit_counts[END_UNIT] += num_docs
        unit_counts[1 : len(dedicated_counts) + 1] = dedicated_counts
        shared_units = lexicon.shared_units(
            totals["beginning"].filter(is_word).combine_chunks()
        )
        np.add.at(
            unit_counts,
            shared_units,
            (token_counts + SMOOTHING * distinct_counts)[is_word],
        )
        np.subtract.at(
            unit_counts,
            lexicon.shared_units(words[: len(dedicated_counts)]),
            dedicated_counts,
        )
        return cls(
            counts_df,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            lexicon,
            unit_counts,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``encoded`` and materialize it, so training and scoring share one tokenization pass."""
        lexicon = self.lexicon

        @arrow_udf(_ENCODED_SCHEMA)
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunks = (
                texts[text_slice]
                for texts in batches
                for text_slice in slice_texts(texts)
            )
            for block in batch_by_size(
                chunks, lambda texts: texts.nbytes, _ENCODE_BLOCK_SIZE
            ):
                yield lexicon.encode(pa.concat_arrays(block))

        limit_arrow_batch_size(docs.sparkSession)
        encoded_df = docs.withColumn(
            "encoded", encode_texts.asNondeterministic()(text_or_empty())
        ).drop("text")
        keyed_df = encoded_df.withColumn(
            "encoded", col("encoded").withField("row", monotonically_increasing_id())
        )
        return materialize(keyed_df, "encoded")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts per block of texts, so even the most frequent word shuffles one row per block."""
    chunks = (
        split_words(pc.ascii_lower(batch[0][text_slice]))
        for batch in batches
        for text_slice in slice_texts(batch[0])
    )
    for block in batch_by_size(
        chunks, lambda chunk: chunk[0].nbytes + chunk[1].nbytes, _COUNT_BLOCK_SIZE
    ):
        counts = pa.chunked_array([words for words, _ in block]).value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])
        yield pa.record_batch(
            {
                "word": [_END_TOKEN],
                "count": [sum(len(offsets) - 1 for _, offsets in block)],
            }
        )


def _select_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top words by descending count, excluding all tied words if the tie spans the cutoff."""
    num_words, threshold = 0, 0
    for count, words_with_count in (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(limit + 1)
    ):
        num_words += words_with_count
        if num_words > limit:
            threshold = count
            break
    return (
        counts_df.filter(col("count") > threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
