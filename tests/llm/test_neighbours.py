"""Test sharded HNSW search against brute force."""

import math

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.hnsw import Graph
from starloom.llm.neighbours import build_index, search_index
from tests.llm.support import read_table_rows
from tests.support import bag, make_df


def vectors(spark, rows: list[tuple]):
    conflicting_cols = (
        f"'extra' AS {name}" for name in ("vector", "shard", "dimensions", "rank")
    )
    return make_df(spark, "vec_id bigint, embedding array<double>", rows).selectExpr(
        "*", *conflicting_cols
    )


def brute_force_neighbours(rows: list[tuple], query_ids) -> list[tuple]:
    points, result = dict(rows), []
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(points[query_id], p), i)
            for i, p in points.items()
            if i != query_id
        )
        result += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest[:10], 1)
        ]
    return result


def recall(actual: list, expected: list[tuple]) -> float:
    distances = {(query_id, i): distance for query_id, _, i, distance in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(expected)
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id]) for row in hits
    )
    return len(hits) / len(expected)


def test_layers_shrink_and_edges_stay_within_each_layer():
    graph = Graph.build(
        np.random.default_rng(0).normal(size=(1500, 8)), degree=8, breadth=32
    )
    assert len(graph.layers) >= 3 and graph.layers[0].shape == (1500, 16)
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row >= 0].tolist()
            assert len({node, *neighbours}) == len(neighbours) + 1 and row.max() < len(
                layer
            )


@pytest.mark.parametrize("spread", [0, 30], ids=["no structure", "tight clusters"])
def test_recall_across_multiple_shards_and_blocks(spark, spread):
    rng = np.random.default_rng(spread)
    points = rng.normal(size=(4000, 64)) + spread * rng.choice(
        rng.normal(size=(12, 64)), 4000
    )
    rows = list(enumerate(points.tolist()))
    df = vectors(spark, rows)
    index = build_index(df, vectors_per_shard=2000)
    actual = search_index(
        index, df.filter("vec_id % 40 = 0"), queries_per_block=40
    ).collect()
    assert recall(actual, brute_force_neighbours(rows, range(0, 4000, 40))) > 0.97


def test_ties_are_broken_by_lowest_id_with_many_duplicate_vectors(spark):
    rows = [(i, [float(i % 3 and i), 1.0]) for i in range(300)]
    df = vectors(spark, rows)
    result_df = search_index(
        build_index(df, vectors_per_shard=80), df.filter("vec_id % 10 = 0")
    )
    assert bag(result_df) == bag(brute_force_neighbours(rows, range(0, 300, 10)))


def test_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1e30]), (3, [2.0, 2.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (3, [5.0, 5.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_embeddings, 10),
        ],
    )
    assert bag(search_index(build_index(df), df)) == bag(
        brute_force_neighbours(valid_rows, [1, 2, 3])
    )
    assert search_index(build_index(df.limit(0)), df).isEmpty()
    assert search_index(build_index(df), df.limit(0)).isEmpty()


def test_recall_on_sample_embeddings(spark, medium_tables):
    rows = read_table_rows(medium_tables, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    assert (
        recall(queries.nearest_embeddings(spark, medium_tables).collect(), expected)
        > 0.97
    )
