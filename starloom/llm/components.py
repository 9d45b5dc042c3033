"""Connected components by randomized contraction, without collecting edges to the driver."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, when, xxhash64

from starloom.llm.groups import count_group_sizes, join_skewed_groups
from starloom.llm.workspace import Workspace

LINKS_PER_TASK = 250_000


def connected_components(scratch: Workspace, links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`node`, `other`) with its `component`, a member's id.

    In each iteration, every node is relabelled with the highest-ranked id among itself and its
    neighbours, and self-loops are dropped. Ranks are rehashed each iteration, which shrinks any
    graph by a constant factor. Before relabelling, each task contracts its local components into
    stars around their highest-ranked nodes, so a few iterations are usually enough.
    """
    label_maps = []
    links = links.select("node", "other")
    metrics = {"links": links.count()}
    for iteration in count():
        ranks = [xxhash64(lit(iteration), column) for column in ("node", "other")]
        ranked = links.select("*", *ranks).toDF(
            "node", "other", "node_rank", "other_rank"
        )
        repartitioned = ranked.repartition(metrics["links"] // LINKS_PER_TASK + 1)
        links, metrics = scratch.store_measured(
            repartitioned.mapInArrow(_contract_to_stars, "node bigint, other bigint"),
            links=F.count("*"),
        )
        if not metrics["links"]:
            break
        endpoints = links.selectExpr(
            "explode(array(node, other)) AS end", "node", "other"
        )
        higher_ranked = when(ranks[0] > ranks[1], col("node")).otherwise(col("other"))
        label_map = scratch.store(
            endpoints.groupBy("end").agg(
                max_by(higher_ranked, greatest(*ranks)).alias("name"),
                F.count("*").alias("members"),
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(links, "node", label_map, label_map),
            "other",
            label_map,
            label_map,
        )
        links = relabelled.filter("node != other").distinct()
        label_maps.append(label_map.selectExpr("end AS node", "name AS component"))
    components = label_maps.pop() if label_maps else links.toDF("node", "component")
    for previous_map in reversed(label_maps):
        components = scratch.store(merge_components(previous_map, components))
    return components


def merge_components(labelled: DataFrame, label_map: DataFrame) -> DataFrame:
    """Remap each row's `component` using the `node` to `component` mapping in `label_map`."""
    sizes = count_group_sizes(labelled, "component").withColumnRenamed(
        "component", "end"
    )
    return _relabel_nodes(
        labelled,
        "component",
        label_map.selectExpr("node AS end", "component AS name"),
        sizes,
    )


def _relabel_nodes(
    rows: DataFrame, column: str, label_map: DataFrame, sizes: DataFrame
) -> DataFrame:
    labels = label_map.select("end", "name")
    joined = join_skewed_groups(
        rows.withColumn("end", col(column)), labels, "end", rows.columns, "left", sizes
    )
    return joined.withColumn(column, coalesce("name", column)).select(rows.columns)


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each component within a partition as a star around its highest-ranked node."""
    if not (batches := list(batches)):
        return
    links = np.array(pa.Table.from_batches(batches).columns)
    nodes, first_indices, endpoints = np.unique(
        links[:2], return_index=True, return_inverse=True
    )
    rank_order = np.argsort(links[2:].ravel()[first_indices])[::-1]
    nodes, endpoints, parents = (
        nodes[rank_order],
        np.argsort(rank_order)[endpoints],
        np.arange(len(nodes)),
    )
    while (
        endpoints := parents[
            endpoints[:, parents[endpoints[0]] != parents[endpoints[1]]]
        ]
    ).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    is_leaf = parents != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "other": nodes[parents[is_leaf]]})
