"""Test source targets against SQL and samples against a pure-Python Pareto sampling reference."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries, queries_sql
from tallyhouse.llm.mixing import MixtureConfig, cycled_weights, named_weights
from tests.comparison import assert_matches_sql, plan_of, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, split_words

VARIABLE_LENGTH_DOCS = [
    (n, "w " * (1 + n % 7 * 10), "hot" if n < 6_000 else "rare") for n in range(6_100)
]


def assert_near_targets(assigned_df):
    rows_by_source = defaultdict(list)
    for row in assigned_df.collect():
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 3
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        tie_counts = Counter((row.doc_id, row["size"]) for row in rows)
        max_group_size = max(size * count for (_, size), count in tie_counts.items())
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target) <= max_group_size / 2
        )


@pytest.fixture(scope="module")
def skewed(spark):
    mixture = MixtureConfig(
        named_weights({"hot": 1, "rare": 1}), share=0.85, size_exponent=1
    )
    docs_df = documents(spark, VARIABLE_LENGTH_DOCS)
    draws = dict(
        collect_sorted_rows(
            mixing._build_sampling_units(docs_df, mixture, F.col("doc_id")),
            "doc_id",
            "draw",
        )
    )
    return mixing.assign_copies(docs_df.repartition(5), mixture).collect(), draws


def test_small_source_is_capped_at_three_copies_and_remainder_is_redistributed(skewed):
    rows, _ = skewed
    rare_size = sum(row["size"] for row in rows if row.source == "rare")
    assert {row.copies for row in rows if row.source == "rare"} == {3}
    [target] = {row.target for row in rows if row.source == "hot"}
    assert target == pytest.approx(
        0.85 * sum(row["size"] for row in rows) - 3 * rare_size
    )


def test_sample_is_pareto_order_prefix_closest_to_target(skewed):
    rows, draws = skewed
    hot_rows = [row for row in rows if row.source == "hot"]
    assert sum(row.expected_copies * row["size"] for row in hot_rows) == pytest.approx(
        hot_rows[0].target
    )
    uncapped_rates = [
        row.expected_copies / row["size"] for row in hot_rows if row.expected_copies < 1
    ]
    assert 0 < len(uncapped_rates) < len(hot_rows) and min(
        uncapped_rates
    ) == pytest.approx(max(uncapped_rates))

    def odds_ratio(row):
        draw = draws[row.doc_id]
        inclusion_probability = row.expected_copies
        return draw / (1 - draw) * (1 - inclusion_probability) / inclusion_probability

    cumulative_size = 0
    for row in sorted(hot_rows, key=odds_ratio):
        assert row.copies == (cumulative_size + row["size"] / 2 <= row.target)
        cumulative_size += row["size"]


def test_sampling_rate_matches_inclusion_probability_for_each_size(skewed):
    hot_rows = [row for row in skewed[0] if row.source == "hot"]
    for size, expected in {(row["size"], row.expected_copies) for row in hot_rows}:
        copies = [row.copies for row in hot_rows if row["size"] == size]
        assert sum(copies) / len(copies) == pytest.approx(expected, abs=0.05)


def test_edge_case_rows_are_replicated_as_assigned_regardless_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    mixture = MixtureConfig(cycled_weights(5, 2, 1), share=0.02)
    assigned_df = mixing.assign_copies(docs_df, mixture)
    mixed_df = mixing.mix_sources(docs_df.repartition(3), mixture)
    assert_near_targets(assigned_df)
    assignments = collect_sorted_rows(assigned_df, "copies", "doc_id", "size", "source")
    actual = collect_sorted_rows(mixed_df, "doc_id", "text", "source")
    assert len(assignments) == len(EDGE_CASE_DOCS) and mixed_df.dtypes == docs_df.dtypes
    assert Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in actual
    ) == (Counter(tuple(row) for copies, *row in assignments for _ in range(copies)))


def test_source_without_weight_or_words_is_not_sampled(spark):
    docs_df = documents(
        spark, [(1, "a b", None), (2, "c", "unnamed"), (3, "", "empty")]
    )
    assigned_df = mixing.assign_copies(
        docs_df, MixtureConfig(named_weights({None: 1, "empty": 9}), share=10)
    )
    assert collect_sorted_rows(assigned_df, "doc_id", "target", "taken") == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mixing.assign_copies(documents(spark, []), queries.MIXTURE).collect() == []


def test_source_mix_meets_sql_targets_without_python_udfs(spark, sample_inputs):
    assigned_df = queries.source_mix(spark, sample_inputs)
    assert not re.search("Python|Arrow", plan_of(assigned_df))
    targets_df = assigned_df.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets_df, queries_sql.SOURCE_TARGETS, sample_inputs)
    assert_near_targets(assigned_df)
