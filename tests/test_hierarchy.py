"""Tests that compare hierarchy operators with a naive ancestor traversal."""

import random
from collections import Counter

import pytest

from starloom.operators.hierarchy import resolve_roots, sum_subtrees
from tests.support import bag, make_df


def tangle():
    rng = random.Random(5)
    parents = {node: rng.randrange(110) for node in range(100)}
    parents |= {node: node - 1 for node in range(201, 270)} | {200: None}
    parents |= {300 + i: 300 + (i + 1) % 37 for i in range(37)}
    parents |= {node: 305 for node in range(400, 420)}
    return parents | {500: 500, 501: 502, 502: 501}


GRAPHS = {
    "tangle": tangle(),
    "forest": {1: None, 2: 1, 3: 2, 4: 2, 5: 99},
    "ring": {1: 2, 2: 3, 3: 1},
}


def trace_ancestors(parents, node):
    """Return `node` and its distinct ancestors, and whether they end at a root, not a cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] != path[-1]:
        if parents[path[-1]] in path:
            return path, False
        path.append(parents[path[-1]])
    return path, True


def make_nodes_df(spark, parents):
    rows = [(node, parent, node % 7 - 2) for node, parent in parents.items()]
    return make_df(spark, "node bigint, parent bigint, value bigint", rows)


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_resolve_roots(spark, parents):
    expected = []
    for node in parents:
        path, is_rooted = trace_ancestors(parents, node)
        expected.append(
            (node, path[-1], len(path) - 1) if is_rooted else (node, None, None)
        )
    assert bag(resolve_roots(make_nodes_df(spark, parents))) == bag(expected)


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_sum_subtrees(spark, parents):
    sizes, totals = Counter(), Counter()
    for node in parents:
        for ancestor in trace_ancestors(parents, node)[0]:
            sizes[ancestor] += 1
            totals[ancestor] += node % 7 - 2
    expected = [(node, node % 7 - 2, sizes[node], totals[node]) for node in parents]
    assert bag(sum_subtrees(make_nodes_df(spark, parents))) == bag(expected)


def test_handles_skewed_parent_key(spark, as_if_large):
    df = make_nodes_df(spark, {0: None, 1: 0} | dict.fromkeys(range(2, 40), 1))
    assert bag(resolve_roots(df).select("root", "depth")) == {
        (0, 0): 1,
        (0, 1): 1,
        (0, 2): 38,
    }
    assert bag(sum_subtrees(df).select("size")) == {(40,): 1, (39,): 1, (1,): 38}
