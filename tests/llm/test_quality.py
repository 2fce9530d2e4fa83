"""Tests for quality metrics against brute force, and for rule ordering and short-circuiting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.llm.quality import PROSE_RULES, QualityRule, CascadeStep
from tests.comparison import plan_of, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_prose, split_words

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in PROSE_RULES]

# Synthetic low-quality texts, keyed by the first rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 19),
    "repeated_passages": f"{generate_prose(2, 20)} {generate_prose(3, 40)} {generate_prose(2, 20)}",
    "repeated_lines": "".join(
        f"{generate_prose(n, 5)}\nHome\nBack\n" for n in range(9)
    ),
    "many_symbols": generate_prose(4, 60).replace(".", " ###"),
    "odd_word_length": generate_prose(5, 400).replace(" ", "").replace(".", " "),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": generate_prose(6, 60).upper(),
}


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "#é\t", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (doc_id, text, None)
            for doc_id, text in enumerate([*texts, "a " * 8, "a " * 9])
        ),
    ]
    verdicts_df = quality.evaluate_quality(
        documents(spark, rows), DEFAULT_ORDER_STEPS, METRIC_COLUMNS
    )
    expected = Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text, _ in rows
    )
    assert (
        Counter(collect_sorted_rows(verdicts_df, "doc_id", *METRIC_COLUMNS)) == expected
    )


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_prose(7, 20),
        generate_prose(8, 30_000),
    ]
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    reasons = [
        reason
        for _, reason, _ in collect_sorted_rows(
            quality.evaluate_quality(docs_df, DEFAULT_ORDER_STEPS)
        )
    ]
    assert reasons == [*LOW_QUALITY_TEXTS, None, None]


def test_filter_result_is_independent_of_rule_order(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCS, *((7, text, None) for text in LOW_QUALITY_TEXTS.values())],
    )
    expected = Counter(row for row in EDGE_CASE_DOCS if len(split_words(row[1])) >= 60)
    for cascade in (quality.plan_cascade(docs_df), DEFAULT_ORDER_STEPS[::-1]):
        filtered_df = quality.filter_by_quality(docs_df, cascade)
        assert filtered_df.columns == docs_df.columns
        assert (
            Counter(collect_sorted_rows(filtered_df, "doc_id", "text", "source"))
            == expected
        )


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: F.raise_error(metrics["text"]).cast("boolean")
    )
    cascade = [CascadeStep(quality.TOO_SHORT, 0, 0), CascadeStep(raising_rule, 0, 0)]
    docs_df = documents(spark, [(1, "short", None)]).repartition(1)
    assert collect_sorted_rows(quality.evaluate_quality(docs_df, cascade)) == [
        (1, "too_short", False)
    ]
    assert collect_sorted_rows(quality.filter_by_quality(docs_df, cascade)) == []


def test_filtering_verdicts_does_not_recompute_metrics(spark, sample_inputs):
    verdicts_df = queries.quality_verdicts(spark, sample_inputs)
    base_plan = plan_of(verdicts_df)
    filtered_plan = plan_of(verdicts_df.filter("kept AND NOT base_failed"))
    assert filtered_plan.count("regexp_extract_all") == 1
    assert filtered_plan.count("xxhash64") == base_plan.count("xxhash64") == 1


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    redundant, best, expensive, noop = (QualityRule(name, F.lit) for name in "abcd")
    outcomes = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False,) * 4: 40,
    }
    steps = quality.order_rules(
        [redundant, best, expensive, noop], [20, 10, 500, 5], outcomes
    )
    assert steps == [
        CascadeStep(best, 10, 0.5),
        CascadeStep(expensive, 500, 0.2),
        CascadeStep(noop, 5, 0),
        CascadeStep(redundant, 20, 0),
    ]


def test_faster_rule_runs_first_when_selectivity_is_equal(spark):
    def is_too_short_slow(metrics):
        return F.sha2(F.repeat(metrics["text"], 3000), 512).isin(
            ""
        ) | quality.TOO_SHORT.rejects(metrics)

    slow_rule = QualityRule("slow", is_too_short_slow)
    docs_df = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id, 10 + doc_id % 20), None)
            for doc_id in range(400)
        ],
    )
    first, second = quality.plan_cascade(
        docs_df, [slow_rule, quality.TOO_SHORT], sample_rows=300
    )
    assert (first.rule, second.rule) == (quality.TOO_SHORT, slow_rule)
    assert first.rejection_rate == pytest.approx(0.5, abs=0.1)


def test_empty_input_preserves_default_rule_order(spark):
    cascade = quality.plan_cascade(documents(spark, []))
    assert cascade == DEFAULT_ORDER_STEPS
    assert (
        quality.evaluate_quality(
            documents(spark, []), cascade, METRIC_COLUMNS
        ).collect()
        == []
    )


def test_verdicts_agree_with_labels_without_python_udfs_or_shuffle(
    spark, sample_inputs
):
    verdicts_df = queries.quality_verdicts(spark, sample_inputs)
    assert not re.search("Python|Arrow|Exchange", plan_of(verdicts_df))
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_inputs}/labels.parquet"), "doc_id"
    )
    counts = Counter(collect_sorted_rows(labelled_df, "base_failed", "quality", "kept"))
    assert (
        counts[True, 0, True] == counts[True, 1, True] == counts[False, 1, False] == 0
    )
    assert counts[False, 0, False] > 10 * counts[False, 0, True]
