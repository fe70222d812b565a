"""Approximate nearest-neighbour search by cosine similarity: one HNSW graph per shard, with results merged per query.

Input tables have an integer ``vec_id`` and an ``embedding``. A row is dropped if its id or vector is null, or if the
vector is empty, zero, or has a null or non-finite component. Rows are deduplicated on id and vector. Only vectors of
the same dimensionality are compared. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedmill.llm.search.hnsw import NO_NODE, Graph
from feedmill.llm.search.routing import Router
from feedmill.llm.search.vectors import l2_norms, scale_vectors, normalize_vectors
from feedmill.llm.support.arrays import list_array
from feedmill.llm.support.bloom import bloom_prefilter
from feedmill.llm.support.frames import limit_arrow_batch_size
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.filesystem import escape_glob
from feedmill.sources.parquet import store
from feedmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    work_folder,
    working_data,
)

# Target shard size, covering the double-precision vectors and their graph edges.
SHARD_BYTES = 16 << 20
QUERIES_PER_BLOCK = 1 << 14
DEGREE = 16
BUILD_BEAM = 64
TARGET_RECALL = 0.96
ALL_CELLS = 2**62

_RESCORE_BATCH_SIZE = 256
_GRAPH_SCHEMA = (
    "dimensions int, shard int, beam bigint, recall double, layer_sizes array<int>, neighbours array<int>, "
    "vectors array<double>, ids array<bigint>, draws array<bigint>"
)
_CELLS_SCHEMA = pa.schema(
    dict.fromkeys(["dimensions", "probes", "cell", "parent", "shards"], pa.int64())
    | {"centroid": pa.list_(pa.float64())}
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "draw"], pa.int64()) | {"score": pa.float64()}
)


@dataclass(frozen=True)
class Index:
    """A sharded vector index: a stored ``table`` with one row of flat arrays per shard, and a router per dimension.

    Identical vectors are deduplicated into one node keyed by their smallest id; ``copies`` holds all of their ids.
    """

    table: DataFrame
    copies: DataFrame
    routers: dict[int, Router]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        *,
        recall: float = TARGET_RECALL,
        shard_rows: int | None = None,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
        seed: int = 0,
    ) -> "Index":
        """Build and store the index, tuning search parameters on bounded samples to reach the target ``recall``.

        The allowed recall loss is split evenly between routing (cells not probed) and each shard's beam search.
        Clustered vectors need few probes at any scale; uniformly distributed ones need many, as with any index.
        """

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("draw")
            graph, tuning = Graph.tuned(
                normalize_vectors(rows["embedding"]), degree, beam, recall**0.5
            )
            layer_sizes, neighbours = graph.flat()
            arrays = {
                "layer_sizes": np.array(layer_sizes, np.int32),
                "neighbours": neighbours,
                "vectors": scale_vectors(rows["embedding"]).ravel(),
                "ids": rows["vec_id"].to_numpy(),
                "draws": rows["draw"].to_numpy(),
            }
            list_columns = {
                name: list_array(values, np.array([0, len(values)]))
                for name, values in arrays.items()
            }
            key_columns = {name: rows[name][:1] for name in ("dimensions", "shard")}
            return pa.table(
                {
                    **key_columns,
                    "beam": [tuning.beam],
                    "recall": [tuning.recall],
                    **list_columns,
                }
            )

        def route_vectors(router: Router) -> Column:
            def find_shards(embeddings: pa.Array, hashes: pa.Array) -> pa.Array:
                return pa.array(
                    router.home_shards(
                        normalize_vectors(embeddings), hashes.to_numpy()
                    ),
                    pa.int32(),
                )

            return arrow_udf(find_shards, "int").asNondeterministic()(
                "embedding", "draw"
            )

        spark = vectors.sparkSession
        path = path or work_folder(vectors.sparkSession, "graphs")
        limit_arrow_batch_size(spark)
        with working_data(spark):
            valid_df = _filter_valid_vectors(vectors).withColumn(
                "draw", xxhash64(lit(seed), "embedding")
            )
            id_aggs = F.min("vec_id").alias("vec_id"), (
                F.min("vec_id") < F.max("vec_id")
            ).alias("repeated")
            nodes = valid_df.groupBy("dimensions", "draw", "embedding").agg(*id_aggs)
            nodes, metrics = materialize_with_metrics(
                nodes, "nodes", repeated=count_if("repeated")
            )
            routers = {}
            for dim, count in nodes.groupBy("dimensions").count().collect():
                rows_per_shard = (
                    shard_rows or SHARD_BYTES // (8 * (dim + degree + 2)) + 1
                )
                routers[dim] = Router.fit(
                    _filter_by_dimensions(nodes, dim),
                    count,
                    dim,
                    rows_per_shard,
                    recall**0.5,
                )
            num_partitions = max(
                (int(router.shards.sum()) for router in routers.values()), default=1
            )
            sharded = _assign_shards_by_router(
                nodes, routers, route_vectors
            ).repartitionById(num_partitions, "shard")
            store(
                sharded.groupBy("shard", "dimensions").applyInArrow(
                    build_shard, _GRAPH_SCHEMA
                ),
                f"{path}/graphs",
            )
            store(
                _duplicate_vector_ids(valid_df, nodes if metrics["repeated"] else None),
                f"{path}/copies",
            )
        store(spark.createDataFrame(_routers_to_cells(routers)), f"{path}/cells")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Index":
        """Load the index that :meth:`build` wrote to ``path``."""
        names = ("graphs", "copies", "cells")
        graphs, copies, cells = (
            spark.read.parquet(escape_glob(f"{path}/{name}")) for name in names
        )
        return cls(graphs, copies, _cells_to_routers(cells.toArrow()))

    def visits(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Return one row for each valid query and each ``shard`` it is routed to."""

        def route_queries(tuned_router: Router) -> Column:
            router = replace(tuned_router, probes=probes or tuned_router.probes)
            shards_udf = arrow_udf(
                lambda vectors: router.visited_shards(normalize_vectors(vectors)),
                "array<int>",
            )
            return explode(shards_udf.asNondeterministic()("embedding"))

        limit_arrow_batch_size(queries.sparkSession)
        return _assign_shards_by_router(
            materialize(_filter_valid_vectors(queries).distinct(), "queries"),
            self.routers,
            route_queries,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int | None = None,
        probes: int | None = None,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Rows with the query's own id are excluded. The score is the double-precision cosine similarity of the original
        vectors, with ties broken by the smaller id. Each task searches one shard for one block of queries. ``beam``
        overrides each shard's tuned beam width, and ``probes`` overrides the number of cells probed per query; pass
        :data:`ALL_CELLS` to search every shard.
        """

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(shard) and len(block)):
                return _SEARCH_RESULT_SCHEMA.empty_table()
            searcher = _Shard(shard)
            beam_width = max(beam or shard["beam"][0].as_py(), 2 * k)
            batches = (
                block.slice(start, _RESCORE_BATCH_SIZE)
                for start in range(0, len(block), _RESCORE_BATCH_SIZE)
            )
            return pa.concat_tables(
                searcher.nearest(batch, k, beam_width) for batch in batches
            )

        keys = ["dimensions", "shard"]
        routed_queries = self.visits(queries, probes)
        num_blocks = ceil(F.count("*") / queries_per_block).alias("blocks")
        block_counts = materialize(
            routed_queries.groupBy(*keys).agg(num_blocks), "blocks"
        )
        graphs = self.table.join(block_counts, keys).withColumn(
            "block", explode(sequence(lit(1), "blocks"))
        )
        query_df = salted_lookup_join(
            routed_queries, block_counts, keys, spread_by="vec_id", how="inner"
        )
        query_df = query_df.withColumn(
            "block", pmod(xxhash64("vec_id", "embedding"), "blocks") + 1
        )
        hits = (
            graphs.drop("blocks")
            .groupBy(*keys, "block")
            .cogroup(query_df.drop("blocks").groupBy(*keys, "block"))
        )
        hits = hits.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, draw bigint, score double"
        )
        candidates = self._with_copies(hits, k + 1).filter(
            col("vec_id") != col("query_id")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _with_copies(self, hits: DataFrame, max_ids: int) -> DataFrame:
        """Expand each deduplicated hit to its ``max_ids`` smallest ids. Larger ids cannot reach the top k."""
        if self.copies.isEmpty():
            return hits
        keys = ["vec_id", "draw"]
        ranked = self.copies.withColumn(
            "number", row_number().over(Window.partitionBy(*keys).orderBy("copy_id"))
        )
        id_lookup = (
            ranked.filter(col("number") <= max_ids)
            .groupBy(*keys)
            .agg(collect_list("copy_id").alias("ids"))
        )
        joined = salted_lookup_join(
            materialize(hits, "found"), id_lookup, keys, spread_by="query_id"
        )
        return joined.withColumn("vec_id", explode(coalesce("ids", array("vec_id"))))


class _Shard:
    def __init__(self, row: pa.Table):
        layer_sizes, neighbours, vectors, self._ids, self._draws = (
            row[name][0].values.to_numpy()
            for name in ("layer_sizes", "neighbours", "vectors", "ids", "draws")
        )
        self._vectors = vectors.reshape(len(self._ids), -1)
        self._lengths = l2_norms(self._vectors)
        self._graph = Graph.from_flat(
            self._vectors / self._lengths[:, None], layer_sizes.tolist(), neighbours
        )

    def nearest(self, queries: pa.Table, k: int, beam: int) -> pa.Table:
        """Search the graph, rescore the hits exactly, and keep each query's top ``k``, not counting self-matches."""
        vectors = scale_vectors(queries["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        hits = self._graph.search(normalize_vectors(queries["embedding"]), beam)
        dot_products = np.stack(
            [(vectors * self._vectors[nodes]).sum(axis=1) for nodes in hits.T], axis=1
        )
        scores = dot_products / (l2_norms(vectors)[:, None] * self._lengths[hits])
        order = np.lexsort([self._ids[hits], -scores, hits == NO_NODE])
        hits, scores = (
            np.take_along_axis(values, order, axis=1) for values in (hits, scores)
        )
        is_non_self = self._ids[hits] != query_ids[:, None]
        rows, cols = np.nonzero(
            (hits != NO_NODE) & (is_non_self.cumsum(axis=1) - is_non_self < k)
        )
        nodes = hits[rows, cols]
        return pa.table(
            [query_ids[rows], self._ids[nodes], self._draws[nodes], scores[rows, cols]],
            _SEARCH_RESULT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn("dimensions", size("embedding"))


def _filter_by_dimensions(df: DataFrame, dim: int) -> DataFrame:
    return df.filter(col("dimensions") == dim)


def _assign_shards_by_router(
    df: DataFrame, routers: dict[int, Router], shard_fn: Callable[[Router], Column]
) -> DataFrame:
    """Add a ``shard`` column using the router for each row's dimensionality. Rows without a router are dropped."""
    dfs = [
        _filter_by_dimensions(df, dim).withColumn("shard", shard_fn(router))
        for dim, router in routers.items()
    ]
    return (
        reduce(DataFrame.union, dfs) if dfs else df.limit(0).withColumn("shard", lit(0))
    )


def _duplicate_vector_ids(df: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """For vectors shared by several ids, map each id (``copy_id``) to the ``vec_id`` and ``draw`` of its node."""
    copies = df.withColumnRenamed("vec_id", "copy_id")
    if nodes is None:
        return copies.limit(0).select(col("copy_id").alias("vec_id"), "draw", "copy_id")
    duplicate_nodes = nodes.filter("repeated")
    candidates = bloom_prefilter(copies, duplicate_nodes, "draw")
    joined = salted_lookup_join(
        candidates,
        duplicate_nodes,
        ["draw", "embedding"],
        spread_by="copy_id",
        how="inner",
    )
    return joined.select("vec_id", "draw", "copy_id").distinct()


def _routers_to_cells(routers: dict[int, Router]) -> pa.Table:
    rows = [
        (dim, router.probes, cell, *values)
        for dim, router in routers.items()
        for cell, values in enumerate(
            zip(router.parents, router.shards, router.centroids)
        )
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_CELLS_SCHEMA)))


def _cells_to_routers(cells: pa.Table) -> dict[int, Router]:
    routers = {}
    for dim in cells["dimensions"].unique().to_pylist():
        router_cells = cells.filter(pc.field("dimensions") == dim).sort_by("cell")
        centroids = (
            pc.list_flatten(router_cells["centroid"]).to_numpy().reshape(-1, dim)
        )
        parents, shards, probes = (
            router_cells[name].to_numpy() for name in ("parent", "shards", "probes")
        )
        routers[dim] = Router(centroids, parents, shards, int(probes[0]))
    return routers
