"""Quality rules, applied as a cascade that short-circuits at the first rejection.

:func:`plan_cascade` profiles the rules on a sample and orders them by rejections per second. The
order affects the cost and the reported rejection reason, but never whether a document is kept.
All rules are built-in row-level expressions, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import WORD_PATTERN, let, text_or_empty, words

Metrics = Mapping[str, Column]

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PASSAGE_WORDS = 8


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over the text metrics from :func:`measures`."""

    name: str
    rejects: Callable[[Metrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its time per document and its rejection rate among documents that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
PROSE_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("odd_word_length", lambda m: ~m["mean_word_length"].between(3, 10)),
    QualityRule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    QualityRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def measures(text: Column, word_list: Column) -> dict[str, Column]:
    """Return the metrics available to rules for a non-null text. Each is computed only where used.

    ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts those among them that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word 8-gram that
    occurs more than once.
    """

    def count_chars(character_class: str) -> Column:
        return F.length(text) - F.length(
            F.regexp_replace(text, f"{character_class}+", "")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(word_list),
        "word_chars": F.length(F.concat_ws("", word_list)),
        "n_symbols": count_chars(_SYMBOL_PATTERN),
        "n_letters": count_chars(r"[\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(word_list),
    }
    return {
        **{name: count.cast("long") for name, count in counts.items()},
        "mean_word_length": F.try_divide(counts["word_chars"], counts["n_words"]),
        "text": text,
        "words": word_list,
    }


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(word_list: Column) -> Column:
    """Count words in repeated n-grams. A hash check lets most texts skip sorting the n-grams."""
    starts = F.sequence(F.lit(1), F.size(word_list) - (_PASSAGE_WORDS - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(word_list, start, _PASSAGE_WORDS)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["text"] == prev_entry["text"]) | (
                entry["text"] == next_entry["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(repeat_starts, index - 1), F.lit(_PASSAGE_WORDS)
            )

        return F.aggregate(
            F.transform(repeat_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    return (
        F.when(F.size(word_list) <= _PASSAGE_WORDS, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram_entry)),
                    find_repeat_starts,
                ),
                count_covered_words,
            )
        )
    )


def _with_text_metrics(build_expr: Callable[[Metrics], Column]) -> Column:
    """Build an expression over the metrics of ``text``, splitting it into words only once."""
    return let(
        words("text"),
        lambda word_list: build_expr(measures(text_or_empty("text"), word_list)),
    )


def _time_condition(condition: Column) -> Column:
    def get_nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    rejected = F.coalesce(condition, F.lit(False)).alias("rejected")
    return let(
        get_nano_time(),
        lambda start_ns: F.struct(
            rejected, (get_nano_time() - start_ns).alias("nanoseconds")
        ),
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    sample_rows: int = 2_000,
) -> list[CascadeStep]:
    """Order one or more rules by rejections per unit cost, measured on about ``sample_rows`` texts.

    Each rule is timed per sampled text on the executors, so timings exclude I/O and scheduling.
    Empty input leaves the rules in their original order.
    """
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    trials = _with_text_metrics(
        lambda m: F.array(*(_time_condition(rule.rejects(m)) for rule in rules))
    )
    costs = (
        F.sum(F.col("trials")[index]["nanoseconds"]) for index in range(len(rules))
    )
    outcomes = (
        docs.sample(fraction, seed=0)
        .select(trials.alias("trials"))
        .groupBy(F.col("trials.rejected").alias("rejected"))
        .agg(F.count("*").alias("texts"), F.array(*costs).alias("costs"))
        .collect()
    )
    sample_size = max(sum(row.texts for row in outcomes), 1)
    mean_costs = [
        sum(row.costs[index] for row in outcomes) / sample_size
        for index in range(len(rules))
    ]
    return order_rules(
        rules, mean_costs, {tuple(row.rejected): row.texts for row in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    nanoseconds: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by the number of remaining texts they reject per unit cost.

    ``outcomes`` counts the sampled texts by which rules reject them, so a rule gets no credit for
    texts an earlier rule already rejected. Ties are broken by lower cost, then by input order.
    """
    steps = []
    pending = sorted(range(len(rules)), key=nanoseconds.__getitem__)
    while pending:
        rejection_counts = {
            i: sum(n for rejected, n in outcomes.items() if rejected[i])
            for i in pending
        }
        scores = {i: rejection_counts[i] / max(nanoseconds[i], 1) for i in pending}
        best = max(pending, key=scores.__getitem__)
        input_count = max(sum(outcomes.values()), 1)
        steps.append(
            CascadeStep(
                rules[best], nanoseconds[best], rejection_counts[best] / input_count
            )
        )
        pending.remove(best)
        outcomes = {
            rejected: n for rejected, n in outcomes.items() if not rejected[best]
        }
    return steps


def _first_failed_rule(cascade: Sequence[CascadeStep], metrics: Metrics) -> Column:
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in cascade:
        reason = reason.when(step.rule.rejects(metrics), step.rule.name)
    return reason


def _evaluate_once(**values: Column) -> Column:
    """Emit columns via a generator, since Spark would inline a projection into a later filter."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    )


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, requested metrics, ``rejected_by`` (or null) and ``kept``.

    Metrics in ``metric_names`` are computed for every text, the others only if the cascade reaches
    them. A null or empty text has no words, texts are never truncated, and a rule that evaluates to
    null does not reject. Duplicate rows and null ids are evaluated like any other row. Empty input
    produces empty output, and extra columns are ignored.
    """
    tokenized = docs.select(
        "doc_id",
        text_or_empty("text").alias("_text"),
        _evaluate_once(_words=words("text")),
    )
    metrics = measures(F.col("_text"), F.col("_words"))
    reason = _first_failed_rule(
        cascade, metrics | {name: F.col(name) for name in metric_names}
    )
    if metric_names:
        tokenized = tokenized.select(
            "*", _evaluate_once(**{name: metrics[name] for name in metric_names})
        )
    evaluated = tokenized.select(
        "doc_id", *metric_names, _evaluate_once(rejected_by=reason)
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def filter_by_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns and duplicates."""
    return docs.filter(
        F.isnull(
            _with_text_metrics(lambda metrics: _first_failed_rule(cascade, metrics))
        )
    )
