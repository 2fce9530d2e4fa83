"""Test hard-negative mining against a brute-force reference that sorts all pairs."""

import math
from itertools import count, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.hard_negatives import (
    MiningConfig,
    emit_triplets,
    top_k_in_windows,
    mine_hard_negatives,
    pack_key,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import INVALID_VECTORS, embeddings


def compute_reference_triplets(anchor_ids, rows, mining):
    quantized = {
        vec_id: [math.floor(mining.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    for anchor in anchor_ids:
        scores = {
            vec_id: sum(map(int.__mul__, quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][: mining.positives]:
            low, high = (
                scores[positive] * p
                for p in (mining.least_percent, mining.most_percent)
            )
            negatives = (
                vec_id for vec_id in ranked if labels[vec_id] != labels[anchor]
            )
            hard_negatives = [
                vec_id for vec_id in negatives if low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: mining.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def generate_random_rows(size, coarseness):
    """Generate skewed rows: a third share one vector and about half share one label."""
    rng = np.random.default_rng(size)
    matrix = np.round(rng.normal(size=(size, 6)) * coarseness) / coarseness
    matrix[::3] = matrix[0]
    labels = np.maximum(rng.integers(-4, 6, size), 0)
    return list(
        zip(range(-50, size - 50), matrix.tolist(), labels.tolist(), strict=True)
    )


@pytest.mark.parametrize(
    ("coarseness", "mining", "sizes"),
    [
        (1024, MiningConfig(), {}),
        (1, MiningConfig(), {"shard_rows": 50, "block_anchors": 15}),
        (
            1,
            MiningConfig(60, 3, least_percent=0, most_percent=100, scale=1),
            {"shard_rows": 60},
        ),
    ],
)
def test_triplets_match_reference_for_any_tile_size(spark, coarseness, mining, sizes):
    rows = generate_random_rows(400, coarseness)
    df = embeddings(spark, rows)
    triplets_df = mine_hard_negatives(df.filter("vec_id % 10 = 0"), df, mining, **sizes)
    assert (
        collect_sorted_rows(triplets_df)
        == sorted(compute_reference_triplets(range(-50, 350, 10), rows, mining))
        != []
    )


def test_edge_case_rows_match_reference(spark):
    large_value = 2.0**21 + 1 / 256
    valid_rows = [
        (2**63 - 1, [1.0, 1.0], 0),
        (-(2**63), [1.0, 0.5, 9.0], 0),
        (1, [], 0),
        (2, [0.0, 0.0], 1),
        (3, [0.75], 1),
        (4, [-1.0, -1.0], 1),
        (5, [large_value, 1 / 256], 2),
        (6, [large_value, 2 / 256], 2),
        (7, [large_value - 2.0**20, 4 / 256], 3),
    ]
    ignored_rows = [
        *INVALID_VECTORS,
        valid_rows[0],
        (3, [2.0], 0),
        (8, [1.0], None),
        (9, [1e300], 0),
    ]
    df = embeddings(spark, [*ignored_rows, *valid_rows], "double")
    expected = sorted(
        compute_reference_triplets(
            [vec_id for vec_id, *_ in valid_rows], valid_rows, MiningConfig()
        )
    )
    assert collect_sorted_rows(mine_hard_negatives(df, df)) == expected
    assert any(row[4] == row[5] == 0 for row in expected)
    assert any(row[4] != float(row[4]) for row in expected)


def test_empty_anchors_or_candidates_return_no_triplets(spark):
    df = embeddings(spark, generate_random_rows(20, 4))
    empty_df = embeddings(spark, [])
    assert collect_sorted_rows(mine_hard_negatives(df, empty_df)) == []
    assert collect_sorted_rows(mine_hard_negatives(empty_df, df)) == []


def test_keys_sort_by_anchor_descending_score_role_and_id():
    boundary_ids = (-(2**63), -1, 0, 2**63 - 1)
    scores = (2**62, 1, 0, -(2**62))
    keys = [
        pack_key(anchor, score, is_negative, vec_id)
        for anchor in boundary_ids
        for score in scores
        for is_negative in (False, True)
        for vec_id in boundary_ids
    ]
    assert keys == sorted(keys)


def test_triplets_are_emitted_lazily_within_an_anchor():
    infinite_keys = (
        pack_key(1, 100 if vec_id == 0 else 50, vec_id > 0, vec_id)
        for vec_id in count()
    )
    triplets = list(islice(emit_triplets(infinite_keys, MiningConfig()), 10))
    assert triplets == [(1, 0, rank, rank, 100, 50) for rank in range(1, 11)]


@pytest.mark.parametrize(
    "settings", [{"positives": 0}, {"most_percent": 101}, {"most_percent": 9}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MiningConfig(**settings)


@settings(max_examples=500)
@given(
    st.lists(st.tuples(st.integers(-2, 12), st.booleans()), min_size=1, max_size=60),
    st.lists(st.builds(range, st.integers(-2, 8), st.integers(0, 13)), max_size=5),
    st.integers(1, 4),
)
def test_top_k_in_windows_matches_reference_with_ties(rows, windows, k):
    scores, eligible_mask = map(np.array, zip(*rows, strict=True))
    ranked = sorted(np.flatnonzero(eligible_mask), key=lambda i: (-scores[i], i))
    expected_per_window = (
        [i for i in ranked if scores[i] in window][:k] for window in windows
    )
    assert top_k_in_windows(scores, eligible_mask, windows, k) == set().union(
        *expected_per_window
    )
