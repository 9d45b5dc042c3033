"""Test suffix sorting and byte-level deduplication against brute force."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.suffix_array import shares_prefix, sort_suffixes
from starloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    documents,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import bag


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = False
        runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        result.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return result


def assert_suffixes_sorted(data: bytes, depth: int) -> None:
    text = np.frombuffer(data, np.uint8)
    suffixes = sort_suffixes(text, depth)
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected = [i > 0 and prefixes[i] == prefixes[i - 1] for i in range(len(data))]
    assert shares_prefix(text, suffixes, depth).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab" * 4]), min_size=1),
    st.integers(1, 60),
)
def test_suffixes_are_sorted_to_requested_depth(fragments, depth):
    assert_suffixes_sorted(b"".join(fragments), depth)


def test_pointer_refinement_within_a_pass_preserves_sort_order():
    rng = random.Random(1)
    phrases = [generate_text(seed, 20, "ab") for seed in range(30)]
    assert_suffixes_sorted("".join(rng.choices(phrases, k=900)).encode(), 150)


def test_removes_all_min_length_repeats_and_keeps_shorter_repeats(spark):
    passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    rows = [
        (1, f"<{passage}>{short_passage}"),
        (2, f"[{passage}]{short_passage}"),
        (3, passage[:200]),
        (4, passage[200:]),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    assert bag(result_df) == bag([(1, [(1, 401)]), (2, [(1, 401)]), (3, []), (4, [])])


@pytest.mark.parametrize("length, max_route_bytes", [(1, 100), (12, 2**19), (60, 150)])
def test_repetitive_texts_match_brute_force_including_skewed_routes(
    spark, length, max_route_bytes
):
    rng = random.Random(length)
    fragments = [
        generate_text(seed, rng.randint(1, 25), "abé") for seed in range(12)
    ] + ["xy" * 40, "z"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for i in range(150)
    ]
    rows += [(200, "q" * length), (201, "r" * (length + 1))]
    result_df = remove_repeated_bytes(documents(spark, rows), length, max_route_bytes)
    assert bag(result_df) == bag(brute_force_suffix_dedup(rows, length))


def test_removes_high_frequency_passage_and_duplicate_texts(spark):
    rows = [(i, generate_text(0, 90)) for i in range(300)] + [
        (i, generate_text(i, 90)) for i in range(300, 600)
    ]
    rows += [
        (i, generate_text(i, 30) + generate_text(1, 80) + generate_text(-i, 31))
        for i in range(600, 900)
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), max_route_bytes=20_000)
    assert bag(result_df) == bag(brute_force_suffix_dedup(rows, 400))


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows(spark, rows):
    assert bag(remove_repeated_bytes(documents(spark, rows))) == bag(
        brute_force_suffix_dedup(rows, 400)
    )


def test_report_on_sample_corpus(spark, small_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_suffix_dedup(
            read_table_rows(small_tables, "documents", "doc_id", "text"), 400
        )
    ]
    assert bag(queries.repeated_bytes(spark, small_tables)) == bag(expected)
