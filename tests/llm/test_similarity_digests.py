"""Tests for feature selection against brute force, and similarity on texts with known overlap."""

import math
import random
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import similarity_digests as digests
from tests.builders import create_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCS, EDGE_CASE_TEXTS, documents, generate_prose

UNRANKED = 1001


def compute_entropy(window):
    return -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values()) / 6 * 1000


@pytest.fixture(scope="module")
def ranks(spark):
    return digests.rank_entropy_levels(documents(spark, EDGE_CASE_DOCS))


@pytest.fixture
def compare(spark, ranks):
    def score_pairs(pairs):
        pairs_df = create_df(
            spark,
            "at int, a string, b string",
            *((i, *pair) for i, pair in enumerate(pairs)),
        )
        left, right = (digests.similarity_digest(name, ranks) for name in "ab")
        return [
            score
            for _, score in collect_sorted_rows(
                pairs_df.select("at", digests.digest_similarity(left, right))
            )
        ]

    return score_pairs


def test_rolling_entropy_matches_per_window_entropy():
    data = (
        b"a" * 70
        + bytes(range(100))
        + generate_prose(1, 60).encode()
        + random.Random(1).randbytes(99)
    )
    expected = np.array(
        [compute_entropy(data[i : i + 64]) for i in range(len(data) - 63)]
    )
    assert np.abs(digests.compute_entropy_levels(data) - expected - 0.5).max() < 0.51
    assert digests.compute_entropy_levels(bytes(64)).tolist() == [0]


def test_entropy_levels_are_ranked_by_ascending_frequency(ranks):
    texts = [
        digests.with_margins((text or "").encode()) for _, text, _ in EDGE_CASE_DOCS
    ]
    level_counts = Counter(
        level
        for text in texts
        for level in digests.compute_entropy_levels(text).tolist()
    )
    ranked_levels = sorted(
        (level for level in range(1001) if ranks[level] < UNRANKED),
        key=ranks.__getitem__,
    )
    assert [level_counts[level] for level in ranked_levels] == sorted(
        level_counts[level] for level in range(101, 991)
    )


@pytest.mark.parametrize("words", [13, 40, 7_000])
def test_selects_windows_meeting_vote_threshold_as_features(ranks, words):
    text = generate_prose(2, words).encode()
    ranked_windows = [
        (ranks[level], offset)
        for offset, level in enumerate(digests.compute_entropy_levels(text))
    ]
    votes = Counter(
        min(ranked_windows[max(start, 0) : start + 64])
        for start in range(-63, len(ranked_windows))
    )
    expected = sorted(
        offset
        for (rank, offset), count in votes.items()
        if count >= 16 and rank < UNRANKED
    )
    assert (
        list(digests.feature_positions(text, np.array(ranks, np.int32)))
        == expected
        != []
    )


def test_edge_case_texts_match_themselves_but_not_unrelated_text(compare):
    assert set(compare([(None, ""), *((text, text) for text in EDGE_CASE_TEXTS)])) == {
        1.0
    }
    assert (
        max(compare([(text, generate_prose(9, 300)) for text in EDGE_CASE_TEXTS]))
        < 0.25
    )


def test_short_texts_differing_by_one_byte_are_partially_similar(compare):
    texts = [
        generate_prose(seed, 20)[:length]
        for seed in range(10)
        for length in (45, 55, 65)
    ]
    assert all(
        0.2 < score < 1
        for score in compare([(text, f"{text[:-1]}#") for text in texts])
    )


def test_similarity_matches_set_based_bloom_filter_reference(compare, ranks):
    def build_bloom_filters(text):
        data = digests.with_margins(text.encode())
        starts = digests.feature_positions(data, np.array(ranks, np.int32))
        hashes = dict.fromkeys(
            xxh64_intdigest(data[start : start + 64]) for start in starts
        )
        batches = batched(hashes, 160)
        return [
            {h >> 11 * n & 2047 for h in batch for n in range(5)} for batch in batches
        ]

    def compute_overlap(left, right):
        expected_overlap = len(left) * len(right) / 2048
        stddev = math.sqrt(
            expected_overlap * (1 - len(left) / 2048) * (1 - len(right) / 2048)
        )
        excess = len(left & right) - expected_overlap
        return (
            excess / (min(len(left), len(right)) - expected_overlap)
            if excess > 4 * stddev
            else 0
        )

    texts = (
        f"{generate_prose(1, 3_000)} {generate_prose(2, 2_000)}",
        f"{generate_prose(3, 7_000)} {generate_prose(1, 3_000)}",
    )
    small_digest, large_digest = map(build_bloom_filters, texts)
    weighted_overlap = sum(
        len(left) * max(compute_overlap(left, right) for right in large_digest)
        for left in small_digest
    )
    assert len(small_digest) > 1 and compare([texts]) == [
        pytest.approx(weighted_overlap / sum(map(len, small_digest)))
    ]


@pytest.mark.parametrize("words", [300, 8_000])
def test_similarity_reflects_fraction_of_shared_text(compare, words):
    part_a, part_b, part_c, part_d = (generate_prose(seed, words) for seed in range(4))
    text = f"{part_a} {part_b}"
    candidates = [
        f"Shifted. {text}",
        part_b,
        f"{part_a} {part_c}",
        f"{part_c} {part_d}",
    ]
    scores = compare(
        [(text, candidate) for candidate in candidates]
        + [(candidate, text) for candidate in candidates]
    )
    shifted, contained, half_shared, unrelated = scores[:4]
    assert scores[:4] == scores[4:]
    assert (
        shifted > 0.9
        and contained > 0.5
        and 0.35 < half_shared < 0.65
        and unrelated < 0.05
    )


def test_empty_input_ranks_by_entropy_and_null_digest_has_null_similarity(spark):
    assert digests.rank_entropy_levels(documents(spark, []))[101:991] == list(
        range(889, -1, -1)
    )
    digests_df = create_df(spark, "a binary, b binary", (None, bytes(256)))
    assert collect_sorted_rows(
        digests_df.select(digests.digest_similarity("a", "b"))
    ) == [(None,)]
