"""Test difference covers and substring deduplication against brute force."""

import math
import random
import re
from itertools import compress

import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import bag


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    docs = [
        (
            doc_id,
            math.inf if doc_id is None else doc_id,
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for doc_id, text in rows
    ]
    min_rank_by_passage = {}
    for _, rank, words in docs:
        for i in range(len(words) - window + 1):
            passage = " ".join(words[i : i + window])
            min_rank_by_passage[passage] = min(
                rank, min_rank_by_passage.get(passage, rank)
            )
    result = []
    for doc_id, rank, words in docs:
        keep_mask = [True] * len(words)
        for i in range(len(words) - window + 1):
            if min_rank_by_passage[" ".join(words[i : i + window])] < rank:
                keep_mask[i : i + window] = [False] * window
        result.append((doc_id, len(words), " ".join(compress(words, keep_mask))))
    return result


def assert_matches_brute_force(spark, rows: list[tuple], window: int = 50) -> None:
    result_df = remove_repeated_passages(documents(spark, rows), window).drop("removed")
    assert bag(result_df) == bag(brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_50_word_but_not_49_word_repeats_at_every_offset_pair(spark):
    rows, expected = [], []
    for pair in range(31 * 31):
        first_offset, second_offset = divmod(pair, 31)
        passage = generate_text(pair, 50)
        short_passage = generate_text(pair + 1000, 49)
        rows.append((2 * pair, f"{'A ' * first_offset}{passage} B {short_passage}"))
        rows.append(
            (2 * pair + 1, f"{'C ' * second_offset}{passage}\nD {short_passage}")
        )
        expected += [
            (2 * pair, []),
            (2 * pair + 1, [(second_offset, second_offset + 50)]),
        ]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    assert bag(result_df) == bag(expected)


def test_finds_later_duplicates_when_earliest_candidate_does_not_match(spark):
    words = generate_text(1, 50).split()
    rows = [(1, " ".join(["other", *words[1:]])), (2, " ".join([*words[:-1], "other"]))]
    rows += [(3, " ".join(words)), (4, " ".join(words))]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("window", [2, 12, 50])
def test_texts_with_shared_fragments_match_brute_force(spark, window):
    rng = random.Random(window)
    fragments = [generate_text(seed, rng.randint(1, 70)) for seed in range(10)] + [
        "x y " * 40,
        generate_text(11, 600),
    ]
    rows = [
        (i, "\n".join(rng.choices(fragments, k=rng.randint(0, 6)))) for i in range(120)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_deduplicates_high_frequency_passage(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 31)} {generate_text(1000, 70)} {generate_text(i + 2000, i % 9)}",
        )
        for i in range(700)
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_report_on_sample_corpus(spark, medium_tables):
    report = queries.repeated_passages(spark, medium_tables)
    assert_matches_sql(report, medium_tables, queries_sql.REPEATED_PASSAGES_SQL)
