"""Near-duplicate clustering using weighted MinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Each distinct text becomes a set of shingles with TF-IDF
weights, which downweights boilerplate. Texts with too much weight in unique shingles cannot reach
the threshold and are pruned. The rest get signatures by consistent weighted sampling, and share a
bucket when an entire band matches. Clusters are the connected components of the verified edges.

Buckets are never expanded into all pairs. Members are compared with one pivot, which connects most
groups of duplicates. If a bucket still spans several components, the overlaps with the pivot bound
the overlap of any two members, and only pairs that could still merge two components are verified.
The resulting clusters are the same as if every pair in every bucket had been verified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from starloom.llm.components import connected_components, merge_components
from starloom.llm.documents import (
    document_key,
    valid_utf8_text,
    select_documents,
    text_or_empty,
)
from starloom.llm.groups import count_group_sizes, join_skewed_groups
from starloom.llm.shingles import build_weighted_sets
from starloom.llm.weighted_minhash import compute_band_keys, weighted_overlap
from starloom.llm.workspace import Workspace, store_result, workspace

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9
# Grid resolution: the weights of a cell's members agree to about one part in GRID.
GRID = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s**rows)**bands. With the
    defaults, this false negative rate is 3 in a million at the threshold, and far lower above it.

    A shingle's IDF is capped at the median for its text, so duplicates keep their similarity as
    their cluster grows, up to half of all texts. An `idf_smoothing` such as 0.05 downweights
    boilerplate only once it appears in about that fraction of all texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 4
    idf_smoothing: float = 0.0

    def is_reached(self, overlap: Column, total: Column, other_total: Column) -> Column:
        """Check whether the weighted Jaccard similarity of two sets meets the threshold."""
        return overlap >= (self.threshold - TOLERANCE) * (total + other_total - overlap)


def find_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `class_size` and `kept` per row.

    `class_id` is the smallest id in the cluster (nulls last), and exactly one row with it is kept.
    Case and whitespace are ignored. A text shorter than a shingle only matches the same words, and
    null, empty and blank texts form one cluster. Identical texts, including duplicate rows, count
    once for document frequencies. Texts are not truncated, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as work:
        texts = work.store(_cluster_texts(work, docs, similarity))
        doc_digests = work.store(
            docs.select(
                _text_digest().alias("digest"),
                struct(document_key(), monotonically_increasing_id(), "doc_id").alias(
                    "own"
                ),
            )
        )
        members = work.store(
            join_skewed_groups(doc_digests, texts, "digest", ["own"]).select(
                "own", "component"
            )
        )
        clusters = work.store(
            members.groupBy("component").agg(
                F.min("own").alias("first"), count("*").alias("members")
            )
        )
        return store_result(
            join_skewed_groups(members, clusters, "component", ["own"]).select(
                "own.doc_id",
                col("first.doc_id").alias("class_id"),
                col("members").alias("class_size"),
                (col("own") == col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_copies` marks as `kept`, preserving all columns."""
    with workspace(docs.sparkSession) as work:
        clusters = _cluster_texts(work, docs, similarity).groupBy("component")
        representatives = store_result(
            clusters.agg(F.min("doc").alias("doc"), lit(1).alias("copies"))
        )
    return select_documents(docs, representatives)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _cluster_texts(
    work: Workspace, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's `digest`, first `doc`, row count (`members`) and `component`."""
    texts, corpus_stats = work.store_measured(
        docs.groupBy(_text_digest().alias("digest"))
        .agg(
            F.min(document_key()).alias("doc"),
            count("*").alias("members"),
            first(valid_utf8_text()).alias("text"),
        )
        .withColumn("serial", monotonically_increasing_id()),
        texts=count("*"),
        size=F.sum(octet_length("text")),
    )
    sets = work.store(
        build_weighted_sets(
            work,
            texts,
            corpus_stats["texts"],
            corpus_stats["size"],
            similarity.shingle_words,
            similarity.idf_smoothing,
            min_shared=similarity.threshold - TOLERANCE,
        )
    ).withColumnRenamed("serial", "node")
    labelled = texts.withColumnRenamed("serial", "node").join(
        _find_components(work, sets, similarity), "node", "left"
    )
    return labelled.select(
        "digest", "doc", "members", coalesce("component", "node").alias("component")
    )


def _find_components(
    work: Workspace, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` in the weighted sets."""
    entries = _build_lsh_buckets(work, sets, similarity)
    pivot_pairs = _verify_pairs(work, entries.filter("node != other"), sets, similarity)
    pivot_components = connected_components(work, pivot_pairs.filter("is_link"))
    nodes = work.store(
        sets.join(pivot_components, "node", "left").select(
            "node", "total", "shared", coalesce("component", "node").alias("component")
        )
    )
    # A pivot's overlap with itself is its entire shared weight.
    bucket_members = work.store(
        entries.join(pivot_pairs, ["node", "other"], "left")
        .join(nodes, "node")
        .withColumn("common", coalesce("common", "shared"))
        .drop("other", "is_link")
    )
    pairs = _find_candidate_pairs(
        work, _find_multi_component_buckets(work, bucket_members), similarity
    )
    cross_component_edges = _verify_pairs(work, pairs, sets, similarity).filter(
        "is_link"
    )
    merged = connected_components(work, cross_component_edges.select("ends.*"))
    return merge_components(nodes.select("node", "component"), merged)


def _build_lsh_buckets(
    work: Workspace, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` of each non-singleton `bucket`, with the bucket's pivot as `other`."""
    hash_bands = partial(_hash_bands, similarity.bands, similarity.rows)
    entries = work.store(
        sets.mapInArrow(hash_bands, "bucket bigint, node bigint, centrality double")
    )
    # The text with the least unique content is likely the original, so use it as the pivot.
    pivot = max_by("node", struct("centrality", "node")).alias("other")
    buckets = work.store(
        entries.groupBy("bucket")
        .agg(pivot, count("*").alias("members"))
        .filter("members > 1")
    )
    return work.store(
        join_skewed_groups(entries, buckets, "bucket", ["node"]).select(
            "bucket", "node", "other"
        )
    )


def _find_multi_component_buckets(
    work: Workspace, bucket_members: DataFrame
) -> DataFrame:
    """Return each member `a` of a multi-component bucket, binned by weight into a grid `cell`."""
    component_sizes = bucket_members.groupBy("bucket", "component").count()
    multi_component_buckets = work.store(
        component_sizes.groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("members"),
            count("*").alias("parts"),
        )
        .filter("parts > 1 AND members > 2")
    )
    return work.store(
        join_skewed_groups(
            bucket_members, multi_component_buckets, "bucket", ["node"]
        ).selectExpr(
            "struct(node, component, total, common, shared - common AS elsewhere) AS a",
            f"""struct(bucket, component = largest AS is_in_largest, floor({GRID} * ln(total)),
                floor({GRID} * common / total), floor({GRID} * shared / total)) AS cell""",
        )
    )


def _find_candidate_pairs(
    work: Workspace, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket and whose `ends` are in different components.

    At least one node is outside the bucket's largest component. A pair's overlap splits into weight
    inside and outside the pivot, and each part is bounded by the smaller of their two weights there.
    This upper bound first prunes pairs of cells, so members are joined only where a match is possible.
    """
    max_overlap = least("a.common", "b.common") + least("a.elsewhere", "b.elsewhere")
    is_candidate = similarity.is_reached(max_overlap, col("a.total"), col("b.total"))
    cell_bounds = "struct(min(a.total) total, max(a.common) common, max(a.elsewhere) elsewhere) AS a"
    cells = work.store(
        members.groupBy("cell").agg(expr(cell_bounds), count("*").alias("members"))
    )
    probe_cells = cells.filter("NOT cell.is_in_largest").selectExpr(
        "cell.bucket", "cell", "a AS b"
    )
    target_cells = cells.selectExpr("cell.bucket", "cell AS host", "a")
    cell_pairs = (
        target_cells.join(probe_cells, "bucket")
        .filter(is_candidate)
        .select("cell", "host")
    )
    probes = join_skewed_groups(members, cell_pairs, "cell", ["a.node"], sizes=cells)
    return (
        join_skewed_groups(
            members,
            probes.selectExpr("host AS cell", "a AS b"),
            "cell",
            ["a.node"],
            sizes=cells,
        )
        .filter("cell.is_in_largest OR a.component < b.component")
        .filter(is_candidate)
        .selectExpr(
            "least(a.node, b.node) AS node",
            "greatest(a.node, b.node) AS other",
            """struct(least(a.component, b.component) AS node,
                greatest(a.component, b.component) AS other) AS ends""",
        )
    )


def _verify_pairs(
    work: Workspace, pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the exact overlap (`common`) and `is_link` for each distinct (`node`, `other`) pair."""
    pairs = work.store(pairs.drop("bucket").distinct())
    joined = pairs
    for join_key in ("node", "other"):
        keyed_sets = sets.selectExpr(
            f"node AS {join_key}", f"struct(total, shingles, weights) AS {join_key}_set"
        )
        joined = join_skewed_groups(
            joined,
            keyed_sets,
            join_key,
            ["node", "other"],
            sizes=count_group_sizes(pairs, join_key),
        )
    overlap = arrow_udf(_compute_overlaps, "double")("node_set", "other_set")
    is_link = similarity.is_reached(
        col("common"), col("node_set.total"), col("other_set.total")
    )
    return work.store(
        joined.withColumn("common", overlap).select(
            *pairs.columns, "common", is_link.alias("is_link")
        )
    )


def _hash_bands(
    bands: int, rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [
            compute_band_keys(*_unpack_weighted_set(record), bands, rows)
            for record in batch.to_struct_array()
        ]
        centrality = batch["shared"].to_numpy() / batch["total"].to_numpy()
        yield pa.record_batch(
            {
                "bucket": np.array(keys, np.int64).ravel(),
                "node": np.repeat(batch["node"].to_numpy(), bands),
                "centrality": np.repeat(centrality, bands),
            }
        )


def _compute_overlaps(sets: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(sets, others, strict=True)
    return pa.array(
        [
            weighted_overlap(*_unpack_weighted_set(left), *_unpack_weighted_set(right))
            for left, right in pairs
        ],
        pa.float64(),
    )


def _unpack_weighted_set(
    weighted_set: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        weighted_set["shingles"].values.to_numpy(),
        weighted_set["weights"].values.to_numpy(),
    )
