"""Tests for rule-based URL filtering with a character n-gram model as the fallback."""

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.builders import create_df
from tests.comparison import plan_of, collect_sorted_rows
from tests.llm.corpora import VOCABULARY, pages

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]
BLOCK_ALL_MODEL = UrlModel([0.0], 5.0)

# Each case is a URL followed by its expected host, path, matched rule and verdict.
CASES = [
    (
        "http://WWW.Example.COM/en/A?x=/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.b.example.com/en/#/x",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("https://example.com?to=http://a.com/", "example.com", "", None, BLOCK),
    ("x://É.com:80/\n", "É.com:80", "/\n", None, BLOCK),
    ("://tie.test", "tie.test", "", "tie.test", BLOCK),
    ("http://a.com/" + "p" * 200_000, "a.com", "/" + "p" * 200_000, "com/", ALLOW),
    ("example.com/en/", "", "", None, BLOCK),
    ("", "", "", None, BLOCK),
    (None, "", "", None, BLOCK),
    (None, "", "", None, BLOCK),
]


def generate_synthetic_urls(seed, count):
    """Yield labelled URLs under a reserved TLD; blocked ones have a spam keyword in the host or path."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.sample(VOCABULARY, 2)
        path = rng.sample(VOCABULARY, 2)
        if blocked := rng.random() < 0.3:
            part = rng.choice([host, path])
            part.insert(rng.randrange(3), rng.choice(["casino", "pills"]))
        yield f"https://{''.join(host)}.test/{'-'.join(path)}/{rng.randrange(999)}", blocked


def create_labelled_df(spark, rows):
    return create_df(spark, "url string, blocked boolean", *rows)


def test_applies_longest_matching_rule_or_falls_back_to_model(spark):
    pages_df = pages(
        spark, [(page_id, url, None) for page_id, (url, *_) in enumerate(CASES)]
    )
    classified_df = classify_urls(pages_df, BLOCK_ALL_MODEL, RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert actual == [(page_id, *case) for page_id, case in enumerate(CASES)]


def test_model_is_accurate_on_held_out_urls(spark):
    train_df = create_labelled_df(
        spark, [*generate_synthetic_urls(1, 900), (None, True), ("http://a.test", None)]
    )
    model = train_url_model(train_df, max_examples=600)
    classified_df = classify_urls(
        create_labelled_df(spark, generate_synthetic_urls(2, 300)), model
    )
    predictions = collect_sorted_rows(classified_df, "blocked", "verdict")
    assert sum(blocked == (verdict == BLOCK) for blocked, verdict in predictions) >= 295


def test_allows_held_out_urls_with_spam_keyword_inside_benign_word(spark):
    benign_words = {"crack": "nutcracker", "bets": "alphabets", "pills": "spillsway"}

    def generate_lookalike_urls(seed, count):
        """Yield labelled URLs with either a spam keyword or a benign word that contains it."""
        rng = random.Random(seed)
        for _ in range(count):
            keyword = rng.choice(list(benign_words))
            blocked = rng.random() < 0.5
            host_words = [
                *rng.sample(VOCABULARY, 2),
                keyword if blocked else benign_words[keyword],
            ]
            yield f"https://{'-'.join(rng.sample(host_words, 3))}.test/", blocked

    train_rows = set(generate_lookalike_urls(1, 600))
    held_out_rows = set(generate_lookalike_urls(2, 200))
    model = train_url_model(create_labelled_df(spark, sorted(train_rows)))
    classified_df = classify_urls(
        create_labelled_df(spark, sorted(held_out_rows - train_rows)), model
    )
    predictions = collect_sorted_rows(classified_df, "blocked", "verdict")
    for is_blocked, expected_verdict in ((True, BLOCK), (False, ALLOW)):
        verdicts = [
            verdict for blocked, verdict in predictions if blocked == is_blocked
        ]
        assert verdicts.count(expected_verdict) >= 0.95 * len(verdicts) > 0


@pytest.mark.parametrize("examples", [4, 150])
def test_model_matches_l2_logistic_regression_on_ngrams_of_all_examples(
    spark, examples
):
    def extract_ngrams(url):
        parts = re.fullmatch("https://([^/]*)(.*)", re.sub("[0-9]+", "0", url)).groups()
        return {
            (part_index, f"^{part}$"[start : start + length])
            for part_index, part in enumerate(parts)
            for length in (3, 4, 5)
            for start in range(len(part) + 3 - length)
        }

    rows = sorted(generate_synthetic_urls(1, examples))
    ngram_vocab = sorted(set().union(*(extract_ngrams(url) for url, _ in rows)))
    features = np.array(
        [[1, *map(extract_ngrams(url).__contains__, ngram_vocab)] for url, _ in rows],
        float,
    )
    labels = np.array([blocked for _, blocked in rows])
    weights = np.zeros(1 + len(ngram_vocab))
    for _ in range(3_000):
        expected = 1 / (1 + np.exp(-features @ weights))
        weights -= 0.1 * (
            (expected - labels) @ features / examples + 0.1 * np.r_[0, weights[1:]]
        )
    model = train_url_model(
        create_labelled_df(spark, rows), buckets=1 << 18, penalties=[0.1]
    )
    actual = collect_sorted_rows(
        classify_urls(create_labelled_df(spark, rows), model),
        "url",
        "block_probability",
    )
    assert 0 < labels.sum() < examples
    assert [probability for _, probability in actual] == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (0.5, ALLOW)), ([("a", True)] * 2, (0.75, BLOCK))]
)
def test_model_is_constant_for_empty_or_single_class_training_data(
    spark, rows, expected
):
    model = train_url_model(create_labelled_df(spark, rows))
    classified_df = classify_urls(pages(spark, [(1, "http://a.test/", "")]), model)
    assert collect_sorted_rows(classified_df, "block_probability", "verdict") == [
        pytest.approx(expected)
    ]


def test_classification_uses_no_python_udfs_or_shuffle(spark, sample_inputs):
    classified_df = classify_urls(
        spark.read.parquet(f"{sample_inputs}/pages.parquet"), BLOCK_ALL_MODEL, RULES
    )
    assert not re.search(
        "Python|Arrow|Exchange|html", plan_of(classified_df.select("verdict"))
    )
    assert classify_urls(pages(spark, []), BLOCK_ALL_MODEL).collect() == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "com")
