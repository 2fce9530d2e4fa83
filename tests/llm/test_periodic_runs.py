"""Tests for periodic run detection, checked against brute force on synthetic texts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tallyhouse.llm.periodic_runs import find_runs, find_stable_segments
from tests.comparison import plan_of, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_prose, split_words


def brute_force_runs(words, min_length=12):
    """Return all runs as (start, length, period) by comparing the text with itself at each lag."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, word_ids[period:] == word_ids[:-period], False])
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + period
        for i in np.flatnonzero(ends - starts >= max(min_length, 2 * period)):
            run = words[starts[i] : ends[i]]
            if all(run[lag:] != run[:-lag] for lag in range(1, period)):
                runs.append((int(starts[i]), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs_reference(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def compute_expected_rows(rows, min_length=12):
    for doc_id, text, _ in rows:
        words = split_words(text)
        runs = brute_force_runs(words, min_length)
        yield doc_id, len(words), tuple(runs), collapse_runs_reference(words, runs)


def collect_actual_rows(docs_df, min_length=12):
    rows = collect_sorted_rows(find_runs(docs_df, min_length))
    return [
        (doc_id, word_count, tuple(runs), collapsed_text)
        for doc_id, word_count, runs, collapsed_text in rows
    ]


def nested_loops(seed):
    """Generate random text from a small vocabulary, with repeated passages that may be nested."""
    rng = random.Random(seed)
    words = rng.choices(
        "abcdefghijklmnopqrstuvwxyz"[: rng.randint(1, 26)], k=rng.randint(0, 60)
    )
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(0, len(words))
        passage = words[start : start + rng.randint(1, 30)] * 5
        words[start:start] = passage[: rng.randint(0, len(passage))]
    return " ".join(words)


def generate_fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_brute_force(spark, min_length):
    texts = [*map(nested_loops, range(400)), generate_fibonacci_word(700)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    assert collect_actual_rows(documents(spark, rows), min_length) == list(
        compute_expected_rows(rows, min_length)
    )


def test_handles_edge_case_documents_and_empty_input(spark):
    whitespace_rows = [(9, "go\t\vGo\r\n" * 6 + " end", None), (9, "x " * 20, None)]
    rows = [
        *EDGE_CASE_DOCS,
        *whitespace_rows,
        *[(10, "la " * 11, None)] * 2,
        (11, "la " * 12, None),
    ]
    assert Counter(collect_actual_rows(documents(spark, rows).coalesce(1))) == Counter(
        compute_expected_rows(rows)
    )
    assert collect_actual_rows(documents(spark, [(1, None, None)])) == [(1, 0, (), "")]
    assert collect_actual_rows(documents(spark, [])) == []


def test_splits_until_every_word_repeats_within_its_segment():
    def split_segments(words, positions):
        counts = Counter(words[i] for i in positions)
        groups = groupby(positions, lambda i: counts[words[i]] > 1)
        parts = [list(group) for is_repeated, group in groups if is_repeated]
        if parts == [positions]:
            return [[positions[0], positions[-1] + 1]] if len(positions) >= 4 else []
        return [segment for part in parts for segment in split_segments(words, part)]

    for seed in range(200):
        words = np.random.default_rng(seed).integers(0, 5 + seed % 20, 90)
        expected = split_segments(words, list(range(50))) + split_segments(
            words, list(range(50, 90))
        )
        assert (
            find_stable_segments(words, np.array([0, 50, 50, 90]), 4).tolist()
            == expected
        )


def test_handles_long_runs_and_worst_case_splitting_without_truncation(spark):
    # Each split of this text makes only one more word unique, causing 100,000 successive splits.
    worst_case_text = " ".join(f"w{n + 1} w{n}" for n in range(100_000))
    passage = generate_prose(4, 9_999) + " over"
    rows = [
        (1, "ha " * 200_000, None),
        (2, f"{passage} " * 20, None),
        (3, worst_case_text, None),
    ]
    assert collect_actual_rows(documents(spark, rows)) == [
        (1, 200_000, ((0, 200_000, 1),), "ha"),
        (2, 200_000, ((0, 200_000, 10_000),), passage),
        (3, 200_000, (), worst_case_text),
    ]


def test_plan_has_no_shuffle(spark):
    assert "Exchange" not in plan_of(find_runs(documents(spark, EDGE_CASE_DOCS)))
