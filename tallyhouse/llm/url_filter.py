"""URL filtering with hand-written allow/block rules and a logistic regression fallback.

The features are hashed character n-grams of the host and path. The weights are embedded in the
plan as a fixed-size array, so classification is a single projection with no shuffle or Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.llm.expressions import let, numeric_array_literal, url_host, url_path
from tallyhouse.sources.scratch import temporary

ALLOW, BLOCK = "allow", "block"
_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log odds of blocking a URL, with one weight per hash bucket."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        features = _hash_url_features(host, path, len(self.weights))
        intercept = F.lit(float(self.intercept))
        log_odds = let(
            numeric_array_literal(self.weights, "double"),
            lambda weights: F.aggregate(
                features, intercept, lambda acc, idx: acc + weights[idx]
            ),
        )
        return 1 / (1 + F.exp(-log_odds))


def _hash_url_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, hashing host and path separately."""

    def hash_ngrams(name: str, part: Column, length: int) -> Column:
        padded = F.concat(
            F.lit("^"), F.regexp_replace(F.lower(part), "[0-9]+", "0"), F.lit("$")
        )
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(buckets))
        )

    parts = {"host": host, "path": path}
    hashes = (
        hash_ngrams(name, part, n)
        for name, part in parts.items()
        for n in _NGRAM_LENGTHS
    )
    return F.array_distinct(F.concat(*hashes))


def _fit_model(examples: DataFrame, buckets: int, penalty: float) -> UrlModel:
    num_blocked, num_allowed = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if (
        not (num_blocked and num_allowed)
        or examples.filter(F.size("grams") > 0).isEmpty()
    ):
        return UrlModel(
            [0.0] * buckets, math.log((num_blocked + 1) / (num_allowed + 1))
        )
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=buckets
    )
    vectorizer_model = vectorizer.fit(examples)
    regression = LogisticRegression(regParam=penalty, maxIter=40, standardization=False)
    model = regression.fit(vectorizer_model.transform(examples))
    weights = [0.0] * buckets
    for bucket, weight in zip(
        vectorizer_model.vocabulary, model.coefficients.toArray(), strict=True
    ):
        weights[int(bucket)] = round(float(weight), 6)
    return UrlModel(weights, round(model.intercept, 6))


def _select_best_penalty(
    examples: DataFrame, buckets: int, penalties: Sequence[float]
) -> float:
    """Return the penalty with the lowest squared error on a 20% holdout; ties go to the first."""
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    fit_tasks = (
        partial(_fit_model, examples.filter(~is_holdout), buckets, penalty)
        for penalty in penalties
    )
    models = run_concurrently(examples.sparkSession, *fit_tasks)
    holdout_rows = (
        examples.filter(is_holdout)
        .select("label", F.col("grams").cast("array<int>"))
        .collect()
    )

    def squared_error(model: UrlModel) -> float:
        def residual(label: float, ngram_buckets: list[int]) -> float:
            log_odds = model.intercept + sum(
                model.weights[bucket] for bucket in ngram_buckets
            )
            return (1 + math.tanh(log_odds / 2)) / 2 - label

        return sum(residual(*row) ** 2 for row in holdout_rows)

    return penalties[models.index(min(models, key=squared_error))]


def train_url_model(
    labelled_urls: DataFrame,
    buckets: int = 1 << 16,
    penalties: Sequence[float] = (0.01, 0.001, 0.0001),
    max_examples: int = 200_000,
) -> UrlModel:
    """Fit the logistic regression on a small table of ``url`` and ``blocked`` (boolean).

    The L2 penalty is selected from ``penalties`` on a 20% holdout of the URLs, then the model is
    refitted on all examples. Larger tables are sampled down to ``max_examples`` rows by URL hash.
    Rows with a null are dropped, and duplicate rows add weight. Unless both classes are present,
    the model predicts the smoothed fraction of blocked examples for every URL, which is 0.5 for
    an empty table.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
        .withColumn(
            "grams", _hash_url_features(url_host("url"), url_path("url"), buckets)
        )
        .select("url", "label", F.col("grams").cast("array<string>"))
    )
    with temporary(examples) as (training_df, _):
        return _fit_model(
            training_df, buckets, _select_best_penalty(training_df, buckets, penalties)
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence. Ties go to the longer host, then to the block rule.
    If no rule matches, ``rule`` is null and the URL is blocked if its probability exceeds
    ``threshold``. The rules compile to a single expression, which scales to hundreds, not millions.

    A URL that is null or lacks ``://`` is classified with an empty host and path. Long URLs are
    not truncated. All rows are kept, including duplicates, and existing columns with the same
    names as the added ones are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )

    def get_matched_rule_field(field: str, default: Column) -> Column:
        matches = (
            F.when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        )
        return F.coalesce(*matches, default)

    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", get_matched_rule_field("name", F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", get_matched_rule_field("verdict", model_verdict))
    )
