"""Test weighted MinHash, connected components and near-duplicate clusters against brute force."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise
from statistics import median

import numpy as np
import pytest

from starloom.llm import components, queries
from starloom.llm.components import connected_components
from starloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_copies,
)
from starloom.llm.shingles import compute_idf
from starloom.llm.weighted_minhash import compute_signature
from starloom.llm.workspace import workspace
from tests.llm.support import (
    documents,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import bag, make_df


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_dedup(rows: list[tuple], smoothing: float = 0) -> list[tuple]:
    counts = {}
    for _, text in rows:
        words = (text or "").lower().encode().split()
        counts[text or ""] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    pseudocount = 1 + smoothing * len(counts)

    def compute_tf_idf(term_freq: Counter) -> dict:
        min_freq = min(median(doc_freq[s] for s in term_freq), len(counts) / 2)
        return {
            s: n
            * (
                1
                + math.log(
                    (len(counts) + pseudocount)
                    / (max(doc_freq[s], min_freq) + pseudocount)
                )
            )
            for s, n in term_freq.items()
        }

    weights = {text: compute_tf_idf(term_freq) for text, term_freq in counts.items()}
    totals = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        a, b = weights[left], weights[right]
        intersection = sum(min(a[s], b[s]) for s in a.keys() & b.keys())
        return intersection / (totals[left] + totals[right] - intersection) >= 0.8

    result = []
    for texts in set(
        find_connected_components(
            counts, (p for p in combinations(counts, 2) if is_near_duplicate(*p))
        ).values()
    ):
        ids = [doc_id for doc_id, text in rows if (text or "") in texts]
        ids.sort(key=lambda doc_id: math.inf if doc_id is None else doc_id)
        result += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return result


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.randrange(10**9), 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 700])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles, (weights_a, weights_b) = rng.integers(2**63, size=size), rng.lognormal(
        0, 1, (2, size)
    )
    match_rate = np.mean(
        compute_signature(shingles, weights_a, 4000)
        == compute_signature(shingles, weights_b, 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 25)
    rng = random.Random(1)
    edges = [*pairwise(range(60)), *((100, leaf) for leaf in range(101, 700))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    with workspace(spark) as ws:
        actual = dict(
            connected_components(
                ws, make_df(spark, "node long, other long", edges)
            ).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_smoothed_idf_decreases_with_document_frequency_regardless_of_corpus_size():
    doc_fractions = np.array([1e-5, 0.01, 0.3, 1])
    small_corpus_idf, large_corpus_idf = (
        compute_idf(doc_fractions * count, count, 0.05) for count in (10**5, 10**11)
    )
    assert (
        small_corpus_idf == pytest.approx(large_corpus_idf, rel=1e-3)
        and (np.diff(small_corpus_idf) < 0).all()
    )
    assert compute_idf(np.ones(1), 10**11, 0.05) == pytest.approx(
        small_corpus_idf[0], rel=1e-3
    )


def test_smoothing_clusters_frequent_near_duplicates_but_not_shared_footers(spark):
    words = generate_text(0, 64).split()
    footer = generate_text(1, 40)
    near_duplicates = [
        " ".join([*words[: i % 64], f"word{i}", *words[i % 64 + 1 :]])
        for i in range(150)
    ]
    unrelated_texts = [generate_text(i, 4) for i in range(2, 6000)]
    rows = [
        (i, f"{text} {footer}")
        for i, text in enumerate(near_duplicates + unrelated_texts)
    ]
    result_df = find_near_copies(
        documents(spark, rows), SimilarityConfig(idf_smoothing=0.05)
    )
    clusters_df = result_df.select("doc_id", "class_id")
    assert bag(clusters_df) == bag(
        (i, 0 if i < len(near_duplicates) else i) for i, _ in rows
    )


def test_near_duplicates_are_grouped_regardless_of_cluster_size(spark):
    rng = random.Random(5)
    cluster_sizes = {10_000: 2, 20_000: 30, 30_000: 900}
    rows = [(i, generate_text(i, 20)) for i in range(2000)]
    expected = [(i, i) for i, _ in rows]
    for first_id, size in cluster_sizes.items():
        original = generate_text(first_id, 110)
        rows += [
            (first_id + i, apply_random_edits(original, 2 if i else 0, rng))
            for i in range(size)
        ]
        expected += [(first_id + i, first_id) for i in range(size)]
    result_df = find_near_copies(documents(spark, rows))
    assert bag(result_df.select("doc_id", "class_id")) == bag(expected)


@pytest.mark.parametrize("smoothing", [0.05, 0])
def test_clusters_and_chains_near_similarity_threshold(spark, smoothing):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(0, 120), rng.randint(0, 3), rng)
        for _ in range(400)
    ]
    texts += [
        generate_text(i, 60) + " " + generate_text(1, 30) for i in range(100, 200)
    ]
    for seed in range(2, 12):
        texts.append(generate_text(seed, 90))
        for _ in range(12):
            texts.append(
                apply_random_edits(rng.choice(texts[-2:]), rng.randint(1, 2), rng)
            )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_copies(
        documents(spark, rows), SimilarityConfig(idf_smoothing=smoothing)
    )
    assert bag(result_df) == bag(brute_force_near_dedup(rows, smoothing))


@pytest.mark.parametrize(
    "rows",
    [[*generate_edge_case_rows(), (30, "One two"), (31, "one\tTWO"), (32, "one")], []],
    ids=["odd", "empty"],
)
def test_edge_case_rows(spark, rows):
    docs = documents(spark, rows)
    expected = brute_force_near_dedup(rows)
    assert bag(find_near_copies(docs)) == bag(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and bag(deduped_df) <= bag(docs)
    assert bag(deduped_df.select("doc_id")) == bag(
        row[:1] for row in expected if row[3]
    )


def test_report_on_sample_corpus(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    assert bag(queries.near_copies(spark, small_tables)) == bag(
        brute_force_near_dedup(rows)
    )
