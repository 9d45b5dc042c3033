"""Test PII patterns against reference regexes and the tagger on held-out examples.

All addresses and numbers are synthetic.
"""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.pii import detect_pii, train_tagger
from starloom.llm.pii_examples import build_training_examples
from starloom.llm.pii_patterns import KINDS, PHONE, find_standard_entities
from starloom.llm.tagger import (
    STRIDE,
    Weights,
    viterbi_decode,
    compute_max_marginals,
    init_weights,
    compute_loss_and_gradients,
)
from tests.llm.support import (
    documents,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import bag

PII_FRAGMENTS = [
    *"0159.@+- ()a",
    "255",
    "256",
    "1.2.",
    "a@b.c",
    "4111111111111111",
    "+1 555 010",
    "٣",
]


def reference_entities(text: str) -> list[tuple]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in reversed(value) if digit.isdigit()]

    def is_ip(value: str) -> bool:
        return max(map(int, value.split("."))) <= 255

    def is_card(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(get_reversed_digits(value))
        ]
        return (
            14 <= len(luhn_terms) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": is_ip,
        r"[0-9]([\x20-]?[0-9])+": is_card,
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda value: 10
        <= len(get_reversed_digits(value))
        <= 15,
    }
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(start, end, kind) for start, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        documents(
            spark,
            generate_edge_case_rows()
            + [(i, generate_text(i, 40)) for i in range(2000)],
        )
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_standard_entities_match_reference_regexes(text):
    assert find_standard_entities(text) == reference_entities(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_standard_entities(
            "a" * 10**6 + " @ " + "9" * 10**6 + " 1.1.1." + "7" * 10**4
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(param.astype(float) for param in init_weights(3, rng)))
    symbols = rng.integers(5, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    loss, gradients = compute_loss_and_gradients(weights, symbols, tags)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-8, param.shape)
        perturbed_loss, _ = compute_loss_and_gradients(
            weights._replace(**{name: param + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-3
        )


def test_decoding_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    path_scores = {
        path: emissions[range(6), path].sum() + transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=6)
    }
    best_path = max(
        path_scores,
        key=lambda path: transitions[0, path[0]]
        + path_scores[path]
        + transitions[path[-1], 0],
    )
    assert tuple(viterbi_decode(emissions, transitions)) == best_path
    max_marginals = [
        max(v for path, v in path_scores.items() if path[t] == tag)
        for t, tag in np.ndindex(6, 3)
    ]
    assert compute_max_marginals(
        emissions[:, :, None], transitions
    ).ravel() == pytest.approx(max_marginals)


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    examples = build_training_examples(
        [generate_text(-i, 30) for i in range(3000, 3100)], 1500, seed=1
    )
    predictions = tagger.find([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predictions, examples, strict=True)
    )
    assert true_positives / sum(map(len, predictions)) > 0.93
    assert true_positives / sum(len(expected) for _, expected in examples) > 0.93


def test_tagger_only_recall_on_held_out_documents(spark, medium_tables):
    trained_tagger = train_tagger(
        queries.read_documents(spark, medium_tables).filter("doc_id % 2 = 0")
    )
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    train_texts = {text for doc_id, text in rows if doc_id % 2 == 0}
    test_texts = sorted({text for _, text in rows if text} - train_texts)
    expected = {
        (text, span) for text in test_texts for span in reference_entities(text)
    }
    tagged = zip(test_texts, trained_tagger.find(test_texts), strict=True)
    actual = {(text, span) for text, spans in tagged for span in spans}
    assert len(expected) > 20 and len(actual & expected) / len(expected) > 0.9


def test_spans_are_not_split_at_window_boundaries(tagger):
    starts = range(STRIDE - 20, STRIDE + 5)
    texts = [
        f"{generate_text(1, 200)[: start - 1]} (415) 555-0134 {generate_text(2, 20)}"
        for start in starts
    ]
    assert tagger.find(texts) == [[(start, start + 14, PHONE)] for start in starts]


def test_tagger_detects_nonstandard_formats_and_ignores_non_pii_numbers(spark, tagger):
    masked_by_text = {
        "write to ann.lee@example.org today": "write to <email> today",
        "write to annlee [at] example [dot] org today": "write to <email> today",
        "please call 415-555-0134 or try 192.0.2.17 soon": "please call <phone> or try <ip> soon",
    }
    non_pii_text = (
        "on 2024-03-15 order 4111111111111112 cost $1,299.00 in build 10.2.300.1"
    )
    rows = list(enumerate([*masked_by_text, non_pii_text]))
    actual = detect_pii(documents(spark, rows), tagger).orderBy("doc_id").collect()
    assert [row.masked for row in actual] == [*masked_by_text.values(), non_pii_text]
    assert [finding.is_standard for row in actual for finding in row.findings] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows(spark, tagger, rows):
    docs = documents(spark, rows)
    assert bag(detect_pii(docs, tagger)) == bag((i, [], text or "") for i, text in rows)
    assert len(train_tagger(docs, steps=2).find(["", "a"])) == 2


def test_report_on_sample_corpus(spark, medium_tables):
    texts = dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    report = queries.personal_data(spark, medium_tables).collect()
    assert len(report) == len(texts)
    for row in report:
        entities = reference_entities(texts[row.doc_id])
        spans = [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in entities]
        assert list(row[1:5]) == [
            sum(entity[2] == kind for entity in entities) for kind in range(4)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
