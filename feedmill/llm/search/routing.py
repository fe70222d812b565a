"""Partition vectors into cells by cosine similarity, so that a query only needs to probe its nearest cells.

Cells larger than a shard are split level by level, using spherical k-means on a sample of their rows. A cell that
cannot be split this way is hash-partitioned across several shards, and a query that probes it searches all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, row_number

from feedmill.llm.search.vectors import normalize_vectors
from feedmill.llm.support.arrays import (
    flatten_values,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    run_offsets,
)

# Size limit for the centroids, which are sent to every task.
MAX_ROUTER_BYTES = 64 << 20
# Sample sizes for splitting a cell and for tuning the number of probes.
SAMPLE_ROWS = 4096
TRIAL_QUERIES = 256
TRIAL_NEIGHBOURS = 10

_MAX_BRANCHES = 64
# Cell sizes are uneven, so a split targets this fraction of a shard's capacity.
_FILL_FACTOR = 0.75
_K_MEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Router:
    """A k-means tree of unit ``centroids``, sorted by ``parents`` (-1 for the root). Only leaves have ``shards``.

    Each query is routed to its ``probes`` nearest cells.
    """

    centroids: np.ndarray
    parents: np.ndarray
    shards: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, df: DataFrame, num_rows: int, dim: int, shard_rows: int, recall: float
    ) -> "Router":
        """Fit a router to ``num_rows`` materialized rows with an ``embedding`` and a random ``draw``.

        ``probes`` is set to the smallest number of cells that reaches the target ``recall`` on sampled queries.
        """
        router = cls(np.zeros((1, dim)), np.array([-1]), np.ones(1, int))
        counts = np.array([num_rows])
        frontier = np.array([0])
        while len(oversized := frontier[counts[frontier] > shard_rows]):
            branches = np.minimum(
                np.ceil(counts[oversized] / (_FILL_FACTOR * shard_rows)), _MAX_BRANCHES
            ).astype(int)
            in_budget = (len(counts) + branches.cumsum()) * router.centroids[
                0
            ].nbytes <= MAX_ROUTER_BYTES
            router = router._split(
                df,
                oversized[in_budget],
                counts[oversized[in_budget]],
                branches[in_budget],
            )
            frontier = np.arange(len(counts), len(router.parents))
            prev_counts = counts
            counts = router._counts(df)
            frontier = frontier[
                counts[frontier] < 0.9 * prev_counts[router.parents[frontier]]
            ]
        router = replace(router, shards=-(-counts // shard_rows))
        return (
            replace(router, probes=router._needed_probes(df, recall))
            if np.count_nonzero(counts) > 1
            else router
        )

    def home_shards(self, unit_vectors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the shard that each vector is assigned to."""
        cells = self._cells(unit_vectors)
        return lengths_to_offsets(self.shards)[cells] + hashes % self.shards[cells]

    def visited_shards(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return, for each query, the list of shards in its ``probes`` nearest cells."""
        cells = np.concatenate(
            [ranking[:, : self.probes] for ranking in self._by_nearness(unit_vectors)]
        )
        counts = self.shards[cells]
        shards = np.repeat(
            lengths_to_offsets(self.shards)[cells], counts.ravel()
        ) + positions_in_runs(counts.ravel())
        return list_array(
            shards.astype(np.int32), lengths_to_offsets(counts.sum(axis=1))
        )

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Find each vector's leaf cell by following the nearest child from the root."""
        cells = np.zeros(len(unit_vectors), int)
        stack = [(0, np.arange(len(unit_vectors)))]
        while stack:
            node, members = stack.pop()
            start, end = np.searchsorted(self.parents, [node, node + 1])
            cells[members] = node
            if start < end:
                nearest = start + (
                    unit_vectors[members] @ self.centroids[start:end].T
                ).argmax(axis=1)
                stack += [
                    (child, members[nearest == child]) for child in np.unique(nearest)
                ]
        return cells

    def _by_nearness(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Rank the non-empty cells for each vector, in batches: its own cell first, then by centroid similarity."""
        non_empty = np.flatnonzero(self.shards)
        for batch in np.array_split(
            unit_vectors, len(unit_vectors) * len(non_empty) // _SCORES_PER_BATCH + 1
        ):
            scores = np.where(
                self._cells(batch)[:, None] == non_empty,
                np.inf,
                batch @ self.centroids[non_empty].T,
            )
            yield non_empty[np.argsort(-scores, axis=1, kind="stable")]

    def _with_cells(self, df: DataFrame) -> DataFrame:
        cell_udf = arrow_udf(
            lambda vectors: pa.array(self._cells(normalize_vectors(vectors))), "bigint"
        )
        return df.withColumn("cell", cell_udf.asNondeterministic()("embedding"))

    def _counts(self, df: DataFrame) -> np.ndarray:
        counts = self._with_cells(df).groupBy("cell").count().toArrow()
        return np.bincount(
            counts["cell"].to_numpy(), counts["count"].to_numpy(), len(self.parents)
        ).astype(int)

    def _split(
        self, df: DataFrame, cells: np.ndarray, counts: np.ndarray, branches: np.ndarray
    ) -> "Router":
        def fit_centroids(sample: pa.Table) -> pa.Table:
            centroids = _k_means(
                normalize_vectors(sample.sort_by("draw")["embedding"]),
                sample["branches"][0].as_py(),
            )
            return pa.table(
                {
                    "parent": pa.repeat(sample["cell"][0], len(centroids)),
                    "centroid": list(centroids),
                }
            )

        split_plan = pa.table(
            {"cell": cells, "every": -(-counts // SAMPLE_ROWS), "branches": branches}
        )
        rows_to_split = self._with_cells(df).join(
            broadcast(df.sparkSession.createDataFrame(split_plan)), "cell"
        )
        samples = rows_to_split.filter(col("draw") % col("every") == 0).groupBy("cell")
        fitted = (
            samples.applyInArrow(fit_centroids, "parent long, centroid array<double>")
            .toArrow()
            .sort_by("parent")
        )
        centroids = flatten_values(fitted["centroid"].combine_chunks())[0].reshape(
            -1, self.centroids.shape[1]
        )
        parents = np.append(self.parents, fitted["parent"].to_numpy())
        return Router(
            np.vstack([self.centroids, centroids]), parents, np.ones(len(parents), int)
        )

    def _needed_probes(self, df: DataFrame, recall: float) -> int:
        """Estimate the number of probes needed for ``recall``, using brute-force search of sampled queries."""
        sample = df.orderBy("draw").select("embedding").limit(TRIAL_QUERIES).toArrow()
        queries = normalize_vectors(sample["embedding"])
        # Fetch one extra neighbour because each query also matches itself.
        k = TRIAL_NEIGHBOURS + 1

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scores, cells = np.empty((len(queries), 0)), np.empty(
                (len(queries), 0), int
            )
            for unit_vectors in (
                normalize_vectors(batch["embedding"]) for batch in batches
            ):
                scores = np.hstack([scores, queries @ unit_vectors.T])
                cells = np.hstack(
                    [cells, np.tile(self._cells(unit_vectors), (len(queries), 1))]
                )
                top_k = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[
                    :, :k
                ]
                scores, cells = (
                    np.take_along_axis(values, top_k, axis=1)
                    for values in (scores, cells)
                )
            query_indices = np.repeat(np.arange(len(queries)), scores.shape[1])
            yield pa.record_batch(
                {"query": query_indices, "cell": cells.ravel(), "score": scores.ravel()}
            )

        hits = df.select("embedding").mapInArrow(
            search_partition, "query bigint, cell bigint, score double"
        )
        ranked = hits.withColumn(
            "rank",
            row_number().over(Window.partitionBy("query").orderBy(desc("score"))),
        )
        ground_truth = (
            ranked.filter(col("rank").between(2, k)).toArrow().sort_by("query")
        )
        true_cells = np.split(
            ground_truth["cell"].to_numpy(),
            run_offsets(ground_truth["query"].to_numpy())[1:-1],
        )
        orders = (order for chunk in self._by_nearness(queries) for order in chunk)
        ranks = np.concatenate(
            [
                (order == cells[:, None]).argmax(axis=1)
                for order, cells in zip(orders, true_cells)
            ]
        )
        return int(np.quantile(ranks, recall, method="inverted_cdf")) + 1


def _k_means(shuffled_unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means. Random initialization gives even a tight cluster a proportional number of centroids."""
    centroids = shuffled_unit_vectors[:num_clusters]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            (shuffled_unit_vectors @ centroids.T).argmax(axis=1),
            shuffled_unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids
