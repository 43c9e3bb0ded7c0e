"""Test that tokens round-trip through sequence packing, and check the packing planner against brute force."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_documents
from shelfcast.llm.cutting_stock import (
    find_best_pattern,
    plan_patterns,
    plan_patterns_with_splits,
    solve_relaxation,
)
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.tokenizing import Encoder
from tests.llm.support import table
from tests.support import LARGE_DATA_CONF, assert_same_rows, session_settings

EDGE_CASE_FRAGMENTS = [
    *"aZéßİǅΣд漢😀1.,'<! \t\n\v\x1c\x85\xa0 ̸́\0",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_token_bytes(tokenizer, text, *suffix_ids):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.goes_by_word
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_at_letter_punctuation_boundaries(tokenizer, encoder):
    texts = [f"{chr(code_point)}: a{chr(code_point)}'s" for code_point in range(0x500)]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    text = "Two  words\n"
    assert Encoder(tokenizer.to_str()).encode(pa.array([text])).to_pylist() == [
        encode_token_bytes(tokenizer, text)
    ]


def assert_valid_packing(pieces, texts, tokenizer):
    assert set(pieces.doc_id) == set(texts)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        token_bytes, ends = (
            encode_token_bytes(tokenizer, texts[doc_id], 1),
            doc_pieces.length.cumsum(),
        )
        assert doc_pieces.start.equals(ends - doc_pieces.length) and {
            doc_pieces.length.sum()
        } == set(doc_pieces.doc_tokens) == {len(token_bytes) // 4}
        assert doc_pieces.ids_crc32.tolist() == [
            zlib.crc32(token_bytes[4 * start : 4 * end])
            for start, end in zip(doc_pieces.start, ends)
        ]
    sorted_pieces = pieces.sort_values("offset")
    ends = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pieces.offset.equals(ends - sorted_pieces.length) and ends.max() <= 2048
    )
    assert pieces.length.sum() / (2048 * (pieces.sequence_id.max() + 1)) > 0.985


def test_packs_sample_without_splitting_documents_that_fit_a_sequence(
    spark, larger_sample_dir, tokenizer
):
    pieces = queries.packed_pieces(spark, larger_sample_dir).toPandas()
    texts = dict(
        read_documents(spark, larger_sample_dir).select("doc_id", "text").collect()
    )
    assert_valid_packing(pieces, texts, tokenizer)
    assert not (pieces.start % 2048).any()


@pytest.mark.parametrize("n_tokens", [700, 1100, 2048 + 1500])
def test_splits_poorly_fitting_documents_instead_of_padding(spark, tokenizer, n_tokens):
    texts = {
        i: " ".join(
            map(str, np.random.default_rng(i).integers(10, size=n_tokens + i % 3))
        )
        for i in range(600)
    }
    pieces = queries.build_packing_manifest(table(spark, texts.items())).toPandas()
    assert_valid_packing(pieces, texts, tokenizer)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 18), st.integers(1, 10**11)))
def test_splitting_gives_near_optimal_bin_count_for_any_histogram(histogram):
    _, patterns = plan_patterns_with_splits(histogram, 18, 0.02)
    total_width = sum(width * count for width, count in histogram.items())
    assert (
        sum(
            width * count * p.repeats
            for p in patterns
            for width, count in p.pieces.items()
        )
        == total_width
    )
    assert 0.98 * sum(pattern.repeats for pattern in patterns) <= total_width / 18 + 1
    assert plan_patterns_with_splits(histogram, 18, 1) == (
        18,
        plan_patterns(histogram, 18),
    )


def test_sequences_preserve_tokens_of_edge_case_rows(
    odd_docs, tokenizer, tokenizer_dir
):
    packing = pack_documents(
        odd_docs,
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}",
        end_id=1,
        sequence_length=128,
    )
    sequences = {row.sequence_id: row for row in packing.sequences(pad_id=7).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (128 - row.n_tokens)
        for row in sequences.values()
    )

    actual, expected = Counter(), Counter()
    for piece in packing.pieces.join(packing.placements, "piece_id").collect():
        assert piece.offset in sequences[piece.sequence_id].offsets
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        actual.update(
            (piece.doc_id, *token)
            for token in enumerate(token_ids.tolist(), piece.start)
        )
    for row in odd_docs.collect():
        token_ids = np.frombuffer(encode_token_bytes(tokenizer, row.text, 1), "<u4")
        expected.update((row.doc_id, *token) for token in enumerate(token_ids.tolist()))
    assert actual == expected


def test_packing_is_independent_of_partitioning(spark, sample_dir):
    expected = queries.packed_pieces(spark, sample_dir).toArrow()
    with session_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            queries.build_packing_manifest(
                read_documents(spark, sample_dir).repartition(3)
            ),
            expected,
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**11)))
def test_patterns_respect_capacity_and_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, 24):
        assert 0 < sum(width * count for width, count in pattern.pieces.items()) <= 24
        packed_counts.update(
            {width: count * pattern.repeats for width, count in pattern.pieces.items()}
        )
    assert packed_counts == histogram


def test_column_generation_beats_first_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    _, pattern_counts = solve_relaxation(
        np.array(list(histogram)), np.array(list(histogram.values())), 100
    )
    assert pattern_counts.sum() == pytest.approx(900)
    assert sum(pattern.repeats for pattern in plan_patterns(histogram, 100)) == 900


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_highest_value_pattern(seed):
    widths = np.array([3, 5, 7, 11])
    prices = np.random.default_rng(seed).normal(0.5, 1, 4)
    best_value = max(
        prices @ counts
        for counts in product(range(8), repeat=4)
        if widths @ counts <= 23
    )
    pattern = find_best_pattern(widths, prices, 23)
    assert widths @ pattern <= 23 and prices @ pattern == pytest.approx(best_value)
