"""Test Kneser-Ney against a reference implementation and language ID on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import kneser_ney, queries
from starloom.llm.kneser_ney import ALPHABET, CharacterModel, iter_ngram_blocks
from starloom.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from tests.llm.support import (
    documents,
    generate_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import bag

# Synthetic languages with different alphabets.
ALPHABETS_BY_LANGUAGE = {"aa": "abcdefgh", "bb": "efghijkl"}


def extract_ngrams(text: str) -> np.ndarray:
    return np.concatenate([ngrams for ngrams, _, _ in iter_ngram_blocks([text])])


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not next_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(next_counts) * backoff_prob
    ) / sum(next_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 80, letters), lang)
        for lang, letters in ALPHABETS_BY_LANGUAGE.items()
        for i in range(150)
    ]
    return documents(spark, rows + generate_edge_case_rows())


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled)


def test_probabilities_match_reference_and_sum_to_one():
    train_text = generate_text(1, 200, "abcé")
    test_text = generate_text(2, 20, "abcéz")
    model = CharacterModel.estimate(
        *np.unique(extract_ngrams(train_text), return_counts=True)
    )
    counts = Counter(f"   {train_text}"[i : i + 4] for i in range(len(train_text)))
    expected = [
        reference_probability(counts, f"   {test_text}"[i : i + 4])
        for i in range(len(test_text))
    ]
    assert model.probabilities(extract_ngrams(test_text)) == pytest.approx(
        expected, rel=1e-5
    )
    for ngram in extract_ngrams(test_text)[:10]:
        all_continuations = (ngram >> 16 << 16) + np.arange(ALPHABET, dtype=np.uint64)
        assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_scores_are_independent_of_block_size(identifier, monkeypatch):
    texts = [generate_text(1, 300), "", "a", generate_text(2, 50)]
    expected = identifier.cross_entropies(texts)
    monkeypatch.setattr(kneser_ney, "CHARACTERS_PER_STEP", 97)
    assert identifier.cross_entropies(texts) == pytest.approx(expected)


def test_predict_uses_full_text_and_rejects_unknown_language(identifier):
    mixed_text = generate_text(1, 2000, ALPHABETS_BY_LANGUAGE["aa"]) + generate_text(
        2, 40_000, ALPHABETS_BY_LANGUAGE["bb"]
    )
    known, mixed, unknown = identifier.predict(
        [
            generate_text(999, 40, ALPHABETS_BY_LANGUAGE["aa"]),
            mixed_text,
            generate_text(3, 40, "uvwxyz"),
        ]
    ).to_pylist()
    assert (known["lang_pred"], known["rejected"]) == ("aa", False) and known[
        "score"
    ] > 0.99
    assert mixed["lang_pred"] == "bb"
    assert unknown["rejected"] and unknown["lang_pred"] in ALPHABETS_BY_LANGUAGE


def test_model_respects_max_ngrams(labelled):
    small_identifier = train_identifier(
        labelled, max_ngrams=1000, max_calibration_texts=10
    )
    assert (
        800
        < sum(len(model.orders[-1][0].hashes) for model in small_identifier.models)
        <= 1000
    )
    assert (
        small_identifier.predict(
            [generate_text(999, 40, ALPHABETS_BY_LANGUAGE["bb"])]
        ).to_pylist()[0]["lang_pred"]
        == "bb"
    )


def test_edge_case_rows(spark, identifier):
    docs = documents(spark, [*generate_edge_case_rows(), (20, "12 + 3 = 15 🙂")])
    predictions = identify_languages(docs, identifier).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert bag(undetermined) == bag(
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 20, None)
    )
    identified_df = drop_unidentified(
        docs.union(
            documents(spark, [(99, generate_text(9, 50, ALPHABETS_BY_LANGUAGE["aa"]))])
        ),
        identifier,
    )
    assert identified_df.dtypes == docs.dtypes
    assert bag(identified_df.select("doc_id")) == bag(
        [(99,), *(row[:1] for row in predictions if not row.rejected)]
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, "abc")], ["und"]),
        ([(1, "abc", "yy"), (2, "abc", "xx")], ["xx", "xx"]),
    ],
    ids=["empty", "unlabelled", "tied"],
)
def test_minimal_training_data(spark, rows, expected):
    docs = documents(spark, rows)
    assert [
        row.lang_pred
        for row in identify_languages(docs, train_identifier(docs)).collect()
    ] == expected


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.93
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02
