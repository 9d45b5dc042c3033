"""Test tokenization, chunking and packing with a reference tokenizer and round-trip checks."""

import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    bin_pack,
    pack_pieces,
)
from starloom.llm.tokenizing import WordEncoder, get_tokenizer_path
from tests.llm.support import (
    assert_contiguous_packing,
    documents,
    generate_edge_case_rows,
    read_table_rows,
)
from tests.support import bag

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0.7éß漢🙂",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, WordEncoder]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return tokenizer, WordEncoder(tokenizer.to_str())


def reference_packing(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for piece_idx, (start, end) in enumerate(
            pairwise(sorted({0, *range(len(ids), 0, -capacity)}))
        ):
            pieces.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=15).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_word_encoder_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = tokenizers(name)
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_bin_pack_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    bin_ids, offsets = bin_pack(np.array([60, 38, 45, 50, 70, 35, 5, 2, 30, 31]), 100)
    assert bin_ids.tolist() == [0, 0, 3, 3, 4, 5, 3, 0, 4, 5]
    assert offsets.tolist() == [0, 60, 50, 0, 0, 0, 95, 98, 70, 35]


@settings(deadline=None)
@given(st.lists(st.integers(34, 100), max_size=8))
def test_bin_pack_is_optimal_for_large_pieces(lengths):
    def count_min_bins(rest: list[int]) -> int:
        if not rest:
            return 0
        rest_after_pairing = [
            rest[1:i] + rest[i + 1 :]
            for i in range(1, len(rest))
            if rest[0] + rest[i] <= 100
        ]
        return 1 + min(map(count_min_bins, [rest[1:], *rest_after_pairing]))

    assert len(set(bin_pack(np.array(lengths, int), 100)[0])) == count_min_bins(lengths)


def test_bin_pack_rejects_oversized_piece():
    with pytest.raises(ValueError, match="from 1 to 10"):
        bin_pack(np.array([11]), 10)


@pytest.mark.parametrize(
    "rows",
    [[*generate_edge_case_rows(), (20, " a" * 255), (21, " a" * 256)], []],
    ids=["odd", "empty"],
)
def test_edge_case_rows_round_trip_through_packed_sequences(spark, rows):
    pieces_df = tokenize_and_split(
        documents(spark, rows), get_tokenizer_path(queries.TOKENIZER_FILE), 0, 256
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS serial", "'x' AS offset"), 256, 100
    )
    expected = reference_packing(rows, 256)
    assert bag(packed_df.select(pieces_df.columns)) == bag(expected)
    assert_contiguous_packing(packed_df.collect(), 256)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, 256]), strict=True
        )
    ]
    assert bag(unpacked) == bag((piece[0], piece[-1]) for piece in expected)


def test_report_on_sample_corpus_is_within_one_percent_of_lower_bound(
    spark, medium_tables
):
    expected = reference_packing(
        read_table_rows(medium_tables, "documents", "doc_id", "text"), 2048
    )
    packed = queries.packed_pieces(spark, medium_tables).collect()
    assert bag(row[:5] for row in packed) == bag(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert_contiguous_packing(packed, 2048)
    lower_bound = sum(row.length for row in packed) / 2048
    assert len({row.sequence_id for row in packed}) <= 1.01 * lower_bound
