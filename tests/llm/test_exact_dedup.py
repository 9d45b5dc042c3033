"""Tests for tree-merge exact deduplication against brute-force and SQL references."""

import math
from collections import defaultdict
from hashlib import sha256

import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import bag


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append(
            (-len(text or ""), math.inf if doc_id is None else doc_id, doc_id)
        )
    return [
        (doc_id, min(group)[2], len(group), rank == 0, digest)
        for digest, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "a b"), (3, " a\tb"), (2, "a\r\nb"), (4, "a\u00a0b"), (5, "A b")]
    result_df = find_exact_copies(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert bag(result_df) == bag(
        [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]
    )


@pytest.mark.parametrize("partitions, bits_per_round", [(1, 3), (13, 1), (37, 2)])
def test_matches_brute_force_on_skewed_data_across_tree_shapes(
    spark, partitions, bits_per_round
):
    rows = [
        (i, generate_text(i % 200 if i % 3 else 0, 4) + " " * (i % 5))
        for i in range(1500)
    ]
    result_df = find_exact_copies(documents(spark, rows, partitions), bits_per_round)
    assert bag(result_df) == bag(brute_force_exact_dedup(rows))


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs_df = documents(spark, rows)
    expected = brute_force_exact_dedup(rows)
    assert bag(find_exact_copies(docs_df)) == bag(expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and bag(deduplicated_df) <= bag(
        docs_df
    )
    assert bag(deduplicated_df.select("doc_id")) == bag(
        row[:1] for row in expected if row[3]
    )


def test_report_matches_sql_on_sample_corpus(spark, medium_tables):
    assert_matches_sql(
        queries.exact_copies(spark, medium_tables),
        medium_tables,
        queries_sql.EXACT_DUPLICATES_SQL,
    )
