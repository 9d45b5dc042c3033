"""Approximate nearest neighbour search with one HNSW graph per shard.

Vectors are hash-partitioned by id, so duplicate vectors do not cause skew. The index is a plain
table with one row per node. Queries are replicated to every shard in blocks. Each shard returns its
local top k with exact distances, and these are merged into the global top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import (
    rows_to_batch,
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
)
from starloom.llm.groups import count_group_sizes
from starloom.llm.hnsw import POINTS_PER_BATCH, Graph
from starloom.llm.workspace import Workspace, store_result, workspace
from starloom.operators.skew import get_shuffle_partitions

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192

NODE_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.list_(pa.int32())),
    }
)
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    ef_construction: int = 64,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Index every valid (`vec_id`, `embedding`) row. The result can be stored like any table.

    Rows with a null id are skipped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite value. Duplicate ids keep their lexicographically smallest vector. Identical
    vectors in a shard share one node. `ef_construction` is the candidate list size for insertion.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, degree, ef_construction)

    with workspace(vectors.sparkSession) as work:
        sharded = _partition_vectors(work, vectors, "shard", vectors_per_shard)
        # Shards are small but slow to build, so assign them to tasks round-robin, not by hash.
        repartitioned = sharded.repartitionById(
            get_shuffle_partitions(vectors.sparkSession), "shard"
        )
        return store_result(
            repartitioned.groupBy("dimensions", "shard").applyInArrow(
                build_shard, from_arrow_schema(NODE_SCHEMA)
            )
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ef_search: int = 128,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query (`vec_id`, `embedding`).

    Returns `query_id`, 1-based `rank`, `vec_id` and `score` (the exact Euclidean distance). The
    query's own id is excluded, and ties go to the smaller id. Queries are filtered and deduplicated
    like indexed rows, and only match vectors of the same dimension. Fewer than `k` candidates give
    fewer rows, and an empty index gives none. A larger `ef_search` improves recall.
    """
    keys = ["dimensions", "shard", "block"]

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        matches = _search_shard(nodes, block, k, max(ef_search, k + 1))
        return pa.table(rows_to_batch(list(matches), MATCH_SCHEMA))

    def replicate(
        rows: DataFrame, partition_col: str, other_side: DataFrame
    ) -> DataFrame:
        max_partition_ids = other_side.groupBy("dimensions").agg(
            F.max(partition_col).alias("last")
        )
        # Safe to broadcast: there is only one row per distinct vector length.
        joined = rows.join(broadcast(max_partition_ids), "dimensions")
        replicated = joined.withColumn(
            partition_col, explode(sequence(lit(0), "last"))
        ).drop("last")
        repartitioned = replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return repartitioned.toDF(*replicated.columns)

    with workspace(index.sparkSession) as work:
        blocks = work.store(
            _partition_vectors(work, queries, "block", queries_per_block)
        )
        matches = (
            replicate(index, "block", blocks)
            .groupBy(keys)
            .cogroup(replicate(blocks, "shard", index).groupBy(keys))
            .applyInArrow(search_shard, from_arrow_schema(MATCH_SCHEMA))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return store_result(ranked.where(col("rank") <= k))


def _partition_vectors(
    work: Workspace, vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> DataFrame:
    """Hash valid vectors by id into partitions of about the given size, adding `dimensions`."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    valid = typed.where("""vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))""")
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    stored = work.store(deduplicated.withColumn("dimensions", size("vector")))
    # Safe to broadcast: there is only one row per distinct vector length.
    with_counts = stored.join(
        broadcast(count_group_sizes(stored, "dimensions")), "dimensions"
    )
    num_partitions = ceil(col("members") / rows_per_partition)
    return with_counts.withColumn(
        partition_col, pmod(xxhash64("vec_id"), num_partitions).cast("int")
    ).drop("members")


def _build_shard(shard: pa.Table, degree: int, ef_construction: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    distinct, node_ids = np.unique(_to_matrix(shard), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    layers = Graph.build(vectors, degree, ef_construction).layers
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
    nodes = range(len(vectors))
    columns = [
        shard["dimensions"][: len(nodes)],
        shard["shard"][: len(nodes)],
        list(nodes),
        build_list_array(lengths_to_offsets(np.bincount(node_ids)), vec_ids),
        list(vectors),
        [[layer[node] for layer in layers if node < len(layer)] for node in nodes],
    ]
    return pa.table(columns, schema=NODE_SCHEMA)


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, ef_search: int
) -> Iterator[tuple]:
    nodes = nodes.sort_by("node")
    graph = _load_graph(nodes)
    id_lists = nodes["vec_ids"].combine_chunks()
    vec_ids = id_lists.flatten().to_numpy()
    sizes = id_lists.value_lengths().to_numpy()
    # A node's ids are sorted, so only its first k + 1 can be in a query's top k.
    offsets = lengths_to_offsets(sizes)
    sizes = np.minimum(sizes, k + 1)
    for start in range(0, len(block), POINTS_PER_BATCH):
        batch = block.slice(start, POINTS_PER_BATCH)
        queries = _to_matrix(batch)
        results = zip(
            batch["vec_id"].to_pylist(),
            queries,
            graph.search(queries, ef_search),
            strict=True,
        )
        for query_id, query, candidates in results:
            candidates = candidates[candidates >= 0]
            distances = np.sqrt(
                np.square(graph.vectors[candidates] - query).sum(axis=1)
            )
            ids = vec_ids[expand_ranges(offsets[candidates], sizes[candidates])]
            scores = np.repeat(distances, sizes[candidates])
            order = np.lexsort((ids, scores))
            yield from (
                (query_id, ids[i], scores[i]) for i in order[ids[order] != query_id][:k]
            )


def _load_graph(nodes: pa.Table) -> Graph:
    neighbours_by_node = nodes["neighbours"].combine_chunks()
    layer_counts = neighbours_by_node.value_lengths().to_numpy()
    adjacency_lists = neighbours_by_node.flatten()
    layers = []
    for level in range(layer_counts.max()):
        layer = adjacency_lists.take(
            lengths_to_offsets(layer_counts)[:-1][layer_counts > level] + level
        )
        layers.append(layer.flatten().to_numpy().reshape(len(layer), -1))
    return Graph(_to_matrix(nodes), layers)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
