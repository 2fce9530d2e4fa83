"""Tests that pieces match the tokenizer's output and packing is valid and near-optimal."""

import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import linear_grouping, packing, queries, tokenization
from tallyhouse.llm.inputs import DOCUMENTS
from tallyhouse.llm.tokenization import SpanEncoder, resolve_tokenizer_path
from tests.builders import create_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u2003\u0301'.,!1aSΣİÅé中",
    "  ",
    "'s",
    " word",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def encode_token_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    bounds = encoded.id_offsets[encoded.span_offsets]
    return [
        encoded.ids[start:end].tolist()
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences have no gaps and fit within capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), SpanEncoder(tokenizer_json)


@settings(max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
@example(["a\n\n<|endoftext|>"])
def test_span_encoding_matches_full_text_encoding(both_encoders, texts):
    tokenizer, encoder = both_encoders
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_token_ids(encoder, texts) == [encoding.ids for encoding in expected]


def test_span_cache_eviction_preserves_token_ids(both_encoders, monkeypatch):
    tokenizer, encoder = both_encoders
    monkeypatch.setattr(tokenization, "_REMEMBERED_SPANS", 20)
    for text in (generate_prose(1, 200), generate_prose(2, 200)):
        assert encode_token_ids(encoder, [text]) == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]
        assert len(encoder._known) <= 20


def test_falls_back_to_full_text_when_pre_tokens_cross_word_boundaries():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    expected = tokenizer.encode("a few words", add_special_tokens=False).ids
    assert encode_token_ids(SpanEncoder(tokenizer.to_str()), ["a few words"]) == [
        expected
    ]


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**12), max_size=30
    ),
    st.sampled_from([0.1, 0.25, 0.5]),
    st.integers(1, 20),
)
def test_layouts_assign_each_piece_exactly_once(counts, large_share, num_groups):
    assigned_counts = Counter()
    for layout in linear_grouping.plan_layouts(counts, 60, large_share, num_groups):
        assert 0 < sum(length * copies for length, copies in layout.contents) <= 60
        for length, copies in layout.contents:
            assigned_counts[length] += copies * layout.sequences
    assert assigned_counts == counts


def brute_force_min_sequences(lengths, free_space=()):
    """Return the minimum number of 60-token sequences needed, using exhaustive search."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    feasible_bins = (i for i, free in enumerate(free_space) if free >= first)
    next_states = [
        (*free_space[:i], free_space[i] - first, *free_space[i + 1 :])
        for i in feasible_bins
    ]
    return min(
        brute_force_min_sequences(rest, state)
        for state in [*next_states, (*free_space, 60 - first)]
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 60), max_size=8))
def test_small_inputs_pack_within_one_sequence_of_optimum(lengths):
    layouts = linear_grouping.plan_layouts(
        Counter(lengths), 60, large_share=0.25, groups=8
    )
    assert linear_grouping.sequences_of(layouts) - brute_force_min_sequences(
        lengths
    ) in (0, 1)


def test_frequent_length_is_split_to_balance_group_sizes():
    groups = linear_grouping.split_into_equal_groups({9: 1, 8: 6, 5: 1}, 3)
    assert groups == [{9: 1, 8: 2}, {8: 3}, {8: 1, 5: 1}]


def test_planned_layouts_beat_best_fit_decreasing_on_its_worst_case():
    counts = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    greedy_layouts = linear_grouping.pack_best_fit_decreasing([], counts, 100)
    planned_layouts = linear_grouping.plan_layouts(
        counts, 100, large_share=0.2, groups=10
    )
    assert sum(layout.sequences for layout in greedy_layouts) == 11_000
    assert sum(layout.sequences for layout in planned_layouts) <= 9_003


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, EDGE_CASE_DOCS), tokenizer_path, 1, capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64)
    assert Counter(collect_sorted_rows(packed_df, *pieces_df.columns)) == Counter(
        compute_expected_chunks(EDGE_CASE_DOCS, 64)
    )
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = create_df(
        spark, "length int, offset string", *((n, "old") for n in (None, 0, 4, 4, 9))
    )
    packed_df = packing.pack_pieces(add_conflicting_columns(pieces_df), capacity=8)
    assert collect_sorted_rows(
        packed_df, "length", "sequence_id", "offset", "rank"
    ) == [
        (None, None, None, "extra"),
        (0, None, None, "extra"),
        (4, 0, 0, "extra"),
        (4, 0, 4, "extra"),
        (9, None, None, "extra"),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample_inputs):
    expected = list(
        compute_expected_chunks(
            collect_sorted_rows(DOCUMENTS.read(spark, sample_inputs)), 4096
        )
    )
    packed_df = queries.packed_pieces(spark, sample_inputs)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*piece, zlib.crc32(ids)) for *piece, ids in expected]
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= 1.01 * sum(piece[3] for piece in expected) / 4096
    )
