"""Traverse parent-child hierarchies of any depth, allowing for missing parents and cycles.

Both operators use pointer jumping, doubling the jump distance in each iteration. A chain of length n
takes about log2(n) iterations with one row per node, without building the transitive closure.
`nodes` has one row per non-null `node`. A node whose `parent` is null, itself or unknown is a root.
"""

from functools import reduce

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns
from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize, materialize_with_metrics


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`. Both are null for nodes in or below a cycle."""
    state_df = _with_known_parents(nodes).selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS at_root",
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        state_df, counts = materialize_with_metrics(
            state_df, arrived="count_if(at_root)", climbing="count_if(NOT at_root)"
        )
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, state_df)
        # If an iteration resolves no nodes, the remaining ones can never reach a root.
        if not (counts["arrived"] and counts["climbing"]):
            return all_nodes_df.selectExpr(
                "node",
                "IF(at_root, ancestor, NULL) AS root",
                "IF(at_root, depth, NULL) AS depth",
            )
        resolved_dfs.append(state_df.filter("at_root"))
        ancestors_df = all_nodes_df.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, at_root) AS up"
        )
        state_df = salted_join(
            state_df.filter("NOT at_root"), ancestors_df, ["ancestor"]
        ).selectExpr("node", "up.ancestor", "depth + up.depth AS depth", "up.at_root")


def sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Return the node count (`size`) and sum of `value` (`total`) over each node and its descendants.

    Each node is counted once. Nodes in a cycle are mutually reachable, so they share the same sum.
    """
    # size and total cover the nodes less than one jump below a node. `lowest` is the minimum node
    # ID within one jump above it, which converges to the cycle ID for nodes in a cycle.
    state_df = materialize(
        _with_known_parents(nodes).selectExpr(
            "node",
            "value",
            "parent AS ancestor",
            "node AS lowest",
            "bigint(1) AS size",
            "value AS total",
        )
    )
    previous_reached_count = None
    while True:
        state_df, counts = materialize_with_metrics(
            _pointer_jump(state_df),
            climbing="count(ancestor)",
            reached="count_if(reached)",
            renamed="count_if(renamed)",
        )
        if not counts["climbing"]:
            return state_df.selectExpr("node", "value", "size", "total")
        if counts["reached"] == previous_reached_count and not counts["renamed"]:
            return _with_cycle_sums(state_df)
        previous_reached_count = counts["reached"]


def _with_known_parents(nodes: DataFrame) -> DataFrame:
    known_parents_df = nodes.selectExpr("node AS parent", "true AS _known")
    return salted_join(nodes, known_parents_df, ["parent"], "left").selectExpr(
        "* EXCEPT (parent, _known)",
        "IF(_known AND parent <> node, parent, NULL) AS parent",
    )


def _pointer_jump(state_df: DataFrame) -> DataFrame:
    ancestors_df = state_df.selectExpr(
        "node AS ancestor", "struct(ancestor, lowest) AS up"
    )
    by_ancestor = state_df.selectExpr("ancestor AS node", "size", "total").groupBy(
        "node"
    )
    descendant_sums_df = by_ancestor.agg(
        *to_columns("sum(size) AS size_in", "sum(total) AS total_in")
    )
    return (
        salted_join(state_df, ancestors_df, ["ancestor"], "left")
        .join(descendant_sums_df, "node", "left")
        .selectExpr(
            "node",
            "value",
            "up.ancestor",
            "least(lowest, up.lowest) AS lowest",
            "size + coalesce(size_in, 0) AS size",
            "total + coalesce(total_in, 0) AS total",
            "size_in IS NOT NULL AS reached",
            "up.lowest < lowest AS renamed",
        )
    )


def _with_cycle_sums(state_df: DataFrame) -> DataFrame:
    """Recompute sums for cycle nodes (those still `reached`), which repeated traversal overcounts."""
    cycle_ids_df = state_df.filter("reached").selectExpr(
        "node AS ancestor", "lowest AS cycle"
    )
    members_df = salted_join(
        state_df.selectExpr("ancestor", "value"), cycle_ids_df, ["ancestor"]
    )
    cycle_sums_df = members_df.groupBy(*to_columns("cycle AS lowest")).agg(
        *to_columns("count(*) AS cycle_size", "sum(value) AS cycle_total")
    )
    cycle_nodes_df = salted_join(
        state_df.filter("reached"), cycle_sums_df, ["lowest"]
    ).selectExpr("node", "value", "cycle_size AS size", "cycle_total AS total")
    return cycle_nodes_df.unionByName(
        state_df.filter("NOT reached").select(cycle_nodes_df.columns)
    )
