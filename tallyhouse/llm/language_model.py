"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each order. The mixture weights are bucketed by the longest context seen in training and its
frequency, in powers of two. They are fitted by leave-one-out estimation: each training document is
removed from the counts and predicted from the rest, and expectation-maximisation (EM) finds the
weights that maximise the likelihood of all held-out tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ngram_counts import (
    TokenBlock,
    NgramCounts,
    CountedCorpus,
    CorpusStats,
)
from tallyhouse.sources.scratch import sparing_disk

_MAX_ORDER = 4
_FREQUENCY_BUCKETS = 64
# Held-out tokens are aggregated by their quantized estimates, one byte per order, so the input
# to EM stays bounded regardless of corpus size.
_STEPS_PER_HALVING = 4
_ZERO_PROBABILITY_STEP = 255
_MIN_PROBABILITY = 0.5 ** (_ZERO_PROBABILITY_STEP / _STEPS_PER_HALVING)
_MIN_GAIN_PER_TOKEN = 1e-7

_SCORES_DDL = """doc_id long, training boolean, n_tokens long, n_known long, base_score double,
    score double, unseen_score double"""


def _estimate_probabilities(
    block: TokenBlock,
    counts: Iterable[np.ndarray],
    n_documents: int,
    n_tokens: np.ndarray | int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every word is followed by a token, so an n-gram's count as a context equals its total count.
    """
    bucket = np.zeros(block.lengths.sum(), np.int32)
    estimates = []
    context_count = n_tokens
    for context_length, count in enumerate(counts):
        estimates.append(count / np.maximum(context_count, 1))
        if context_length:
            frequency_class = np.frexp(context_count)[1]
            candidate_bucket = context_length * _FREQUENCY_BUCKETS + frequency_class
            bucket = np.maximum(bucket, candidate_bucket * (context_count > 0))
        context_count = block.previous(count, n_documents)
    return bucket, estimates


def _estimate_leave_one_out(
    block: TokenBlock, ngram_counts: Iterable[NgramCounts], stats: CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run :func:`_estimate_probabilities` on training tokens, excluding their document's counts."""
    doc_indices = block.per_token(np.arange(len(block.lengths), dtype=np.int32))
    other_counts = (
        ngrams.spread(counts, owners=doc_indices).clip(0)
        for ngrams, counts in ngram_counts
    )
    n_other_tokens = block.per_token(stats.tokens - block.lengths)
    return _estimate_probabilities(
        block, other_counts, stats.documents - 1, n_other_tokens
    )


def _count_held_out_estimates(
    block: TokenBlock, ngram_counts: Iterator[NgramCounts], stats: CorpusStats
) -> pa.Table:
    """Count training tokens by bucket and quantized :func:`_estimate_leave_one_out` estimates."""
    bucket, estimates = _estimate_leave_one_out(block, ngram_counts, stats)
    is_training = block.per_token(block.training)
    cell = bucket[is_training].astype(np.int64)
    for estimate in estimates:
        clipped = np.maximum(estimate[is_training], _MIN_PROBABILITY, dtype=np.float32)
        cell = cell << 8 | np.rint(-_STEPS_PER_HALVING * np.log2(clipped)).astype(
            np.uint8
        )
    cells, token_counts = np.unique(cell, return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def maximize_likelihood(
    probabilities: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM to rows of component probabilities weighted by ``token_counts``.

    Each component gets a pseudocount of one, so no weight reaches 0.
    """
    weights = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    prev_log_likelihood = -np.inf
    while True:
        mixture = probabilities @ weights
        log_likelihood = token_counts @ np.log(mixture) + np.log(weights).sum()
        if (
            log_likelihood - prev_log_likelihood
            < _MIN_GAIN_PER_TOKEN * token_counts.sum()
        ):
            return weights
        expected_counts = weights * ((token_counts / mixture) @ probabilities) + 1
        weights = expected_counts / expected_counts.sum()
        prev_log_likelihood = log_likelihood


def _fit_bucket_weights(cells: pa.Table, stats: CorpusStats) -> pa.Table:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    orders = np.arange(1, bucket // _FREQUENCY_BUCKETS + 2)
    steps = cells["cell"].to_numpy()[:, None] >> 8 * (stats.order - orders) & 0xFF
    estimates = np.where(
        steps < _ZERO_PROBABILITY_STEP, 0.5 ** (steps / _STEPS_PER_HALVING), 0
    )
    uniform = np.full(len(cells), 1 / (stats.vocabulary + 1))
    weights = maximize_likelihood(
        np.column_stack([uniform, estimates]), cells["tokens"].to_numpy()
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and each n-gram order, summing to 1.

    Orders with an unseen context get zero weight. A bucket with no held-out tokens falls back to
    the weights of the next lower-frequency bucket, or to equal weights if there is none.
    """
    stats = corpus.totals
    cells_df = corpus.map_blocks(
        lambda block, counts: _count_held_out_estimates(block, counts, stats),
        "cell long, tokens long",
    )
    with sparing_disk(cells_df.sparkSession):
        weights_by_bucket = dict(
            cells_df.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("bucket", F.shiftright("cell", 8 * stats.order))
            .groupBy("bucket")
            .applyInArrow(
                lambda cells: _fit_bucket_weights(cells, stats),
                "bucket long, weights array<double>",
            )
            .collect()
        )
    if not stats.tokens:
        weights_by_bucket[0] = [1.0]
    weight_matrix = np.zeros((stats.order * _FREQUENCY_BUCKETS, stats.order + 1))
    for context_length in range(stats.order):
        weights = [1 / (context_length + 2)] * (context_length + 2)
        for frequency_class in range(_FREQUENCY_BUCKETS):
            bucket = context_length * _FREQUENCY_BUCKETS + frequency_class
            weights = weights_by_bucket.get(bucket, weights)
            weight_matrix[bucket, : len(weights)] = weights
    return weight_matrix


def _score_block(
    block: TokenBlock,
    ngram_counts: Iterator[NgramCounts],
    stats: CorpusStats,
    weights: np.ndarray,
) -> pa.Table:
    def compute_log_prob(bucket: np.ndarray, estimates: list[np.ndarray]) -> np.ndarray:
        mixture = weights[:, 0].take(bucket) / (stats.vocabulary + 1)
        for n, estimate in enumerate(estimates, 1):
            mixture += weights[:, n].take(bucket) * estimate
        return block.per_document(np.log10(mixture))

    ngram_counts = list(ngram_counts)
    counts = [ngrams.spread(counts) for ngrams, counts in ngram_counts]
    score = compute_log_prob(
        *_estimate_probabilities(block, counts, stats.documents, stats.tokens)
    )
    held_out_score = compute_log_prob(
        *_estimate_leave_one_out(block, ngram_counts, stats)
    )
    add_one_probs = (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": block.per_document(np.sign(counts[0])),
            "base_score": block.per_document(np.log10(add_one_probs)),
            "score": score,
            "unseen_score": np.where(block.training, held_out_score, score),
        }
    )


def score_documents(
    docs_df: DataFrame, is_training: Column, order: int = 3
) -> DataFrame:
    """Score each ``text`` with an unpruned n-gram model fitted on rows matching ``is_training``.

    The result has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (training set size), ``score`` (log10 probability) and ``base_score`` (an
    add-one unigram baseline). The model overfits its training texts, so rank a corpus by
    ``unseen_score`` or its ``perplexity``, which leave each text out of the counts. To score one
    corpus against another, union them and flag the one to train on.

    A null or empty text contains only the end token, and long texts are never truncated. A null
    ``is_training`` is treated as false. With no training data, every token maps to the unknown
    token and has probability 1. Every input row is counted and yields one output row, including
    duplicates and null ids, so empty input gives empty output. Extra columns are ignored.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    corpus = CountedCorpus(docs_df, is_training, order)
    stats = corpus.totals
    weights = fit_interpolation_weights(corpus)
    scores_df = corpus.map_blocks(
        lambda block, counts: _score_block(block, counts, stats, weights), _SCORES_DDL
    )
    return scores_df.withColumns(
        {
            "train_tokens": F.lit(stats.tokens).cast("long"),
            "perplexity": F.pow(10.0, -F.col("unseen_score") / F.col("n_tokens")),
        }
    )
