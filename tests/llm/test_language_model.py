"""Test n-gram counts, weights and scores against a dictionary-based reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language_model, queries, queries_sql
from tallyhouse.llm.ngram_counts import CountedCorpus, HashGroups
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    VOCABULARY,
    ascii_lower,
    documents,
    split_words,
)


def extract_trigrams(text):
    """Return one trigram per token. None pads the start and an empty string marks the end."""
    tokens = [None, None, *split_words(ascii_lower(text)), ""]
    return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]


def count(texts):
    ngrams = Counter(
        trigram[start:]
        for text in texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    contexts = Counter()
    for ngram, frequency in ngrams.items():
        contexts[ngram[:-1]] += frequency
    return ngrams, contexts


def compute_component_probabilities(trigram, ngrams, contexts, vocabulary_size):
    """Return a token's bucket and its uniform, unigram, bigram and trigram probabilities."""
    suffixes = [trigram[2:], trigram[1:], trigram]
    seen_contexts = [
        (len(g) - 1, contexts[g[:-1]]) for g in suffixes[1:] if contexts[g[:-1]]
    ]
    context_length, context_count = seen_contexts[-1] if seen_contexts else (0, 0)
    estimates = [ngrams[ngram] / max(contexts[ngram[:-1]], 1) for ngram in suffixes]
    return 64 * context_length + context_count.bit_length(), [
        1 / (vocabulary_size + 1),
        *estimates,
    ]


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [0, 1]
    for _ in range(40):
        next_state = (3 * states[-2] + states[-1]) % 12
        states.append(next_state if rng.random() < 0.85 else rng.randrange(30))
    return " ".join(VOCABULARY[state] for state in states)


ROWS = [
    *EDGE_CASE_DOCS,
    *(
        (100 + n, generate_markov_text(n), "B" if n % 5 == 0 else "a")
        for n in range(60)
    ),
]
TRAINING_TEXTS = [text for _, text, source in ROWS if source == "a"]
VOCABULARY_SIZE = len(
    {trigram[2] for text in TRAINING_TEXTS for trigram in extract_trigrams(text)}
)


@pytest.fixture(scope="module")
def weights(spark):
    corpus = CountedCorpus(
        documents(spark, ROWS).repartition(3), F.col("source") == "a", 3
    )
    return language_model.fit_interpolation_weights(corpus)


def test_weights_maximize_leave_one_out_likelihood(weights):
    ngrams, contexts = count(TRAINING_TEXTS)
    held_out = defaultdict(list)
    for text in TRAINING_TEXTS:
        doc_ngrams, doc_contexts = count([text])
        remaining_counts = ngrams - doc_ngrams, contexts - doc_contexts
        for trigram in extract_trigrams(text):
            bucket, probabilities = compute_component_probabilities(
                trigram, *remaining_counts, VOCABULARY_SIZE
            )
            held_out[bucket].append(probabilities[: bucket // 64 + 2])
    assert weights.sum(axis=1) == pytest.approx(1)
    assert len(held_out) > 8
    for bucket, rows in held_out.items():
        expected = language_model.maximize_likelihood(
            np.array(rows), np.ones(len(rows))
        )
        assert weights[bucket, : len(expected)] == pytest.approx(expected, abs=0.05)


def test_distinguishes_hashes_differing_only_in_low_bits():
    groups = HashGroups(
        np.array([2**63 + 1, 2**63, 5, 2**63 + 1, 2**63, 2**63 + 1], np.uint64)
    )
    totals = groups.sums(np.ones(6, np.int64))
    assert groups.spread(totals).tolist() == [3, 2, 1, 3, 2, 3]
    assert groups.spread(totals, owners=np.array([0, 0, 0, 0, 1, 1])).tolist() == [
        1,
        1,
        0,
        1,
        1,
        2,
    ]


def test_expectation_maximization_recovers_mixture_weights():
    probabilities = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    actual = language_model.maximize_likelihood(
        probabilities, 1e6 * probabilities @ [0.25, 0.75]
    )
    assert actual == pytest.approx([0.25, 0.75], abs=0.005)


def test_scores_match_brute_force_regardless_of_partitioning(spark, weights):
    ngrams, contexts = count(TRAINING_TEXTS)
    scored_df = language_model.score_documents(
        documents(spark, ROWS), F.col("source") == "a"
    )
    actual = collect_sorted_rows(
        scored_df, "score", "doc_id", "training", "n_tokens", "n_known", "train_tokens"
    )
    expected = []
    for doc_id, text, source in ROWS:
        components = [
            compute_component_probabilities(trigram, ngrams, contexts, VOCABULARY_SIZE)
            for trigram in extract_trigrams(text)
        ]
        score = sum(
            math.log10(weights[bucket] @ probabilities)
            for bucket, probabilities in components
        )
        n_known = sum(ngrams[trigram[2:]] > 0 for trigram in extract_trigrams(text))
        expected.append(
            (score, doc_id, source == "a", len(components), n_known, contexts[()])
        )
    assert Counter((round(score, 4), *rest) for score, *rest in actual) == Counter(
        (round(score, 4), *rest) for score, *rest in expected
    )


def test_unseen_score_uses_leave_one_out_counts(spark, weights):
    ngrams, contexts = count(TRAINING_TEXTS)
    scored_df = language_model.score_documents(
        documents(spark, ROWS), F.col("source") == "a"
    )
    expected = []
    for _, text, source in ROWS:
        doc_ngrams, doc_contexts = count([text] * (source == "a"))
        remaining_counts = ngrams - doc_ngrams, contexts - doc_contexts
        components = [
            compute_component_probabilities(trigram, *remaining_counts, VOCABULARY_SIZE)
            for trigram in extract_trigrams(text)
        ]
        expected.append(
            sum(
                math.log10(weights[bucket] @ probabilities)
                for bucket, probabilities in components
            )
        )
    actual = [score for (score,) in collect_sorted_rows(scored_df, "unseen_score")]
    assert actual == pytest.approx(sorted(expected))


@pytest.mark.parametrize(
    "context", [(None, None), ("baba", "bade"), ("new", "bade"), ("a", "b")]
)
def test_probabilities_sum_to_one_for_any_context(weights, context):
    ngrams, contexts = count(TRAINING_TEXTS)
    outcomes = [*(ngram[0] for ngram in ngrams if len(ngram) == 1), "unknown"]
    components = (
        compute_component_probabilities(
            (*context, word), ngrams, contexts, VOCABULARY_SIZE
        )
        for word in outcomes
    )
    assert sum(
        weights[bucket] @ probabilities for bucket, probabilities in components
    ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from", None)]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    scored_df = language_model.score_documents(
        documents(spark, rows), F.lit(False), order=2
    )
    assert collect_sorted_rows(scored_df, "n_known", "base_score", "score") == [
        (0, 0, 0)
    ] * len(rows)


def test_baseline_matches_sql_and_model_outperforms_it(spark, sample_inputs):
    scored_df = spark.createDataFrame(
        queries.language_model_scores(spark, sample_inputs).toArrow()
    )
    baseline_df = scored_df.drop("score", "unseen_score", "perplexity")
    assert_matches_sql(baseline_df, queries_sql.ADD_ONE_SCORES, sample_inputs)
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
