"""Train a recurrent language model on a whole corpus and compute each document's log-likelihood.

::

    vocabulary = Vocabulary.count(training_docs)
    model = LanguageModel.train(vocabulary, vocabulary.encode(training_docs))
    model.score(vocabulary.encode(docs))

A word's probability is ``P(class) * P(unit | class) * P(word | unit)``. The first two factors are predicted from all
preceding text, and the last is estimated from corpus counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.scoring import gru
from feedmill.llm.scoring.vocabulary import SMOOTHING, Vocabulary
from feedmill.llm.support.adam import Adam, Weights
from feedmill.llm.support.arrays import (
    flatten_bytes,
    batch_by_size,
    run_offsets,
    slice_by_size,
)
from feedmill.llm.support.frames import pack_row, unpack_row
from feedmill.operators.counters import total
from feedmill.operators.lookup import salted_lookup_join

HIDDEN_SIZE = 16
# One learning rate per training stage. Each stage uses twice as many documents as the previous one.
STAGE_LEARNING_RATES = (0.1, 0.1, 0.08, 0.05, 0.02)
# About 100 updates. Replicas diverge if they train for longer between averaging steps.
TOKENS_PER_REPLICA = 800_000

_REPLICAS_PER_TASK = 64
_FRACTION_BITS = 32
_TRAIN_CHUNK_SIZE = 8 << 20
_UNIT_BLOCK_BYTES = 16 << 20
_SUM_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A corpus vocabulary and the GRU weights trained on that corpus."""

    vocabulary: Vocabulary
    weights: Weights

    @classmethod
    def train(
        cls,
        vocabulary: Vocabulary,
        encoded_df: DataFrame,
        hidden_size: int = HIDDEN_SIZE,
        epochs: int = 1,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on every token of every encoded row once per epoch.

        A seeded hash of ``doc_id`` and the tokens determines each row's stage, replica and order within the replica.
        Replicas start from the same weights and are then averaged, weighted by token count. The number of replicas is
        derived from the total token count, so the model is independent of file layout, partitioning and core count.
        Empty input yields a model based only on the word counts.
        """
        weights = gru.init_weights(vocabulary.unit_counts, hidden_size, seed)
        num_tokens = encoded_df.agg(total(length("encoded.units"))).first()[0] // 2
        num_buckets = 2 ** len(STAGE_LEARNING_RATES) - 1
        for epoch in range(epochs):
            row_hash = xxhash64(lit(seed), lit(epoch), "doc_id", "encoded.units")
            hashed_df = encoded_df.select(row_hash.alias("draw"), "encoded.units")
            for stage, learning_rate in enumerate(STAGE_LEARNING_RATES):
                stage_df = hashed_df.filter(
                    shiftright(pmod("draw", lit(num_buckets)) + 1, stage) == 1
                )
                weights = _train_and_average_replicas(
                    stage_df,
                    (num_tokens << stage) // num_buckets // TOKENS_PER_REPLICA + 1,
                    weights,
                    learning_rate,
                )
        return cls(vocabulary, weights)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the ``encoded`` column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the model's log10 probability of the untruncated text, and ``base_score`` is the smoothed unigram
        baseline. Rows are scored independently, regardless of ID. Existing columns with the four output names are
        overwritten, other columns pass through, and empty input yields an empty result. Documents are batched per time
        step, so once only the longest remains, each of its remaining tokens costs about 40 microseconds.
        """
        vocabulary = self.vocabulary
        log_unit_counts = np.log(self.vocabulary.unit_counts)
        # Use float64 because float32 rounding would make a score depend on the other documents in its batch.
        weights = {
            name: array.astype(np.float64) for name, array in self.weights.items()
        }

        @arrow_udf("double")
        def score_units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for units, offsets in _iter_unit_blocks(batches):
                scores = gru.log_likelihoods(weights, units, offsets)
                for chunk in slice_by_size(np.diff(offsets), _SUM_CHUNK_SIZE):
                    start = offsets[chunk.start]
                    end = offsets[chunk.stop]
                    scores[chunk] -= np.add.reduceat(
                        log_unit_counts[units[start:end]], offsets[chunk] - start
                    )
                yield pa.array(scores / math.log(10))

        rare_words_df = encoded_df.select(
            "encoded.row", explode("encoded.rare").alias("word")
        )
        rare_counts_df = salted_lookup_join(
            rare_words_df,
            vocabulary.counts.hint("shuffle_hash"),
            ["word"],
            spread_by="row",
            how="inner",
        )
        rare_totals_df = rare_counts_df.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
        scored_df = encoded_df.select(
            pack_row(encoded_df, without="encoded").alias("given"),
            *(
                col("encoded")[name].alias(name)
                for name in ("row", "n_known", "log_counts")
            ),
            (length("encoded.units") / 2).cast("bigint").alias("n_tokens"),
            score_units("encoded.units").alias("unit_score"),
        )
        num_known = col("n_known") + zeroifnull("rare_known")
        log_unseen = (col("n_tokens") - num_known) * math.log10(SMOOTHING)
        log_counts = col("log_counts") + zeroifnull("rare_log_counts") + log_unseen
        log_total = math.log10(
            vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
        )
        output_columns = {
            "n_tokens": col("n_tokens"),
            "n_known": num_known,
            "base_score": log_counts - col("n_tokens") * log_total,
            "score": log_counts + col("unit_score"),
        }
        return unpack_row(
            scored_df.join(rare_totals_df, "row", "left"), "given", output_columns
        ).drop("encoded")


def _iter_unit_blocks(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in batch_by_size(batches, lambda units: units.nbytes, _UNIT_BLOCK_BYTES):
        data, offsets = flatten_bytes(pa.concat_arrays(block))
        if len(data):
            yield data.view(np.uint16), offsets // 2


def _iter_replica_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each replica's concatenated units in fixed-size chunks, independent of Arrow batch boundaries."""

    def iter_runs() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            replica_ids = batch["replica"].to_numpy()
            for start, end in pairwise(run_offsets(replica_ids).tolist()):
                yield replica_ids[start], flatten_bytes(batch["units"][start:end])[
                    0
                ].view(np.uint16)

    for replica_id, replica_runs in groupby(iter_runs(), itemgetter(0)):
        buffer = np.empty(0, np.uint16)
        for _, units in replica_runs:
            buffer = np.append(buffer, units)
            while len(buffer) > _TRAIN_CHUNK_SIZE:
                yield replica_id, buffer[:_TRAIN_CHUNK_SIZE]
                buffer = buffer[_TRAIN_CHUNK_SIZE:]
        yield replica_id, buffer


def _train_and_average_replicas(
    rows: DataFrame, num_replicas: int, weights: Weights, learning_rate: float
) -> Weights:
    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, streams in groupby(_iter_replica_streams(batches), itemgetter(0)):
            replica_weights = {name: array.copy() for name, array in weights.items()}
            optimiser, num_tokens = Adam(replica_weights), 0
            for _, stream in streams:
                gru.train(replica_weights, optimiser, stream, learning_rate)
                num_tokens += len(stream)
            values = np.concatenate(
                [array.ravel() for array in replica_weights.values()]
            )
            yield pa.record_batch(
                {
                    "tokens": [num_tokens],
                    "values": [np.ldexp(values, _FRACTION_BITS).astype(np.int64)],
                }
            )

    num_partitions = min(
        num_replicas,
        max(
            num_replicas // _REPLICAS_PER_TASK,
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    partitioned_df = rows.withColumn(
        "replica", pmod(F.hash("draw"), lit(num_replicas))
    ).repartitionById(num_partitions, "replica")
    sorted_df = partitioned_df.sortWithinPartitions("replica", "draw", "units")
    weights_df = sorted_df.mapInArrow(
        train_replicas, "tokens bigint, values array<bigint>"
    )
    # Sum in fixed point for determinism: floating-point rounding depends on order, and training amplifies the difference.
    exact_sum = F.sum(
        col("col").cast("decimal(18)") * col("tokens").cast("decimal(14)")
    )
    mean = (exact_sum.cast("double") / F.sum("tokens") / 2**_FRACTION_BITS).alias(
        "mean"
    )
    # The driver collects one row per weight, regardless of the number of replicas.
    means = (
        weights_df.select("tokens", posexplode("values"))
        .groupBy("pos")
        .agg(mean)
        .toArrow()
        .sort_by("pos")
    )
    if not len(means):
        return weights
    chunks = np.split(
        means["mean"].to_numpy().astype(np.float32),
        np.cumsum([array.size for array in weights.values()]),
    )
    return {
        name: chunk.reshape(array.shape)
        for (name, array), chunk in zip(weights.items(), chunks)
    }
