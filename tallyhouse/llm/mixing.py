"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count and is first replicated as many whole times as fit in
that target. The remainder is sampled with an inclusion probability that increases with document
size. Documents with probability 1 always get an extra copy. The rest are ranked by random odds
divided by inclusion odds, and selected in rank order until the sample size is reached. Sample size
is measured in words, because a fixed document count would miss the target.

Only document sizes are shuffled, never the text. To avoid sorting a whole source in one task, word
counts are aggregated into rank bins and only the bin containing the cutoff is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import numeric_array_literal, words
from tallyhouse.operators.skew import add_row_numbers, skew_join
from tallyhouse.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Sentinel ranks. Real ranks are log odds ratios and stay well within these bounds.
_CERTAIN, _NEVER = -1000.0, 1000.0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cycled_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", F.lit(0))
        numbered = add_row_numbers(
            single_group, ["all"], [F.asc_nulls_last("source")], "place"
        )
        weight = numeric_array_literal(weights, "double")[
            (F.col("place") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Mixing settings. A budget of ``share`` times the total word count is split by source weight.

    Each source is capped at ``max_copies`` copies, and its excess is redistributed to the others by
    weight. Sources with a null or non-positive weight are excluded. Inclusion probabilities scale
    with document size raised to ``size_exponent``, so 0 gives uniform sampling within a source.
    """

    weights: WeightFunction
    share: float = 1.0
    max_copies: int = 3
    size_exponent: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.size_exponent < 0:
            raise ValueError("share and size_exponent start at 0, and max_copies at 1")


def _build_sampling_units(
    docs: DataFrame, config: MixtureConfig, passthrough_col: Column
) -> DataFrame:
    """Compute each row's ``size``, random ``draw`` and ``stratum`` (a null-safe source key)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    return docs.select(
        passthrough_col,
        F.struct("source").alias("stratum"),
        F.size(words("text")).cast("long").alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    )


def _compute_targets(size_histogram: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each stratum's ``source_size`` and allocate its ``target`` by water-filling."""
    totals = size_histogram.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    weighted = config.weights(totals.withColumn("source", F.col("stratum.source")))
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    max_words = config.max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = words_per_weight * weight >= max_words
        stats = sources.agg(
            F.count_if(is_capped).alias("full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, max_words).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.full <= prev_capped_count or not stats.open_weight:
            target = F.least(words_per_weight * weight, max_words.cast("double"))
            return sources.select("stratum", "source_size", target.alias("target"))
        words_per_weight = (
            config.share * stats.words - stats.placed
        ) / stats.open_weight
        prev_capped_count = stats.full


def _allocate_strata(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each stratum's target, ``whole`` copies, ``remainder`` in words and ``scale``.

    The scale converts sizes to inclusion probabilities whose expected word count equals the
    remainder. Assuming that all documents above a size threshold are selected gives a lower bound
    on the scale, and the largest such bound is exact.
    """
    size_histogram = materialize(
        units.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    )
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = _compute_targets(size_histogram, config).withColumns(
        {
            "whole": full_copies,
            "remainder": F.col("target") - full_copies * F.col("source_size"),
        }
    )
    size_window = Window.partitionBy("stratum").orderBy("size")
    larger_doc_words = F.col("source_size") - F.sum("words").over(size_window)
    mass = F.sum(F.pow("size", config.size_exponent) * F.col("words")).over(size_window)
    return materialize(
        size_histogram.join(quotas, "stratum")
        .withColumn("bound", F.try_divide(F.col("remainder") - larger_doc_words, mass))
        .groupBy(*quotas.columns)
        .agg(F.greatest(F.max("bound"), F.lit(0.0)).alias("scale"))
    )


def _rank_units(
    units: DataFrame, strata: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Join units to their strata and add the ``inclusion`` probability and ``rank``."""

    def log_odds(col_name: str) -> Column:
        return F.log(F.col(col_name) / (1 - F.col(col_name)))

    inclusion_prob = F.least(
        F.col("scale") * F.pow("size", config.size_exponent), F.lit(1.0)
    )
    rank = (
        F.when(F.col("inclusion") == 1, _CERTAIN)
        .when(F.col("inclusion") == 0, _NEVER)
        .otherwise(log_odds("draw") - log_odds("inclusion"))
    )
    joined = skew_join(units, strata, ["stratum"])
    return joined.withColumn("inclusion", inclusion_prob).withColumn("rank", rank)


def _build_sampling_plan(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each stratum's allocation and ``stop``, the lowest rank excluded from its sample."""
    strata = _allocate_strata(units, config)
    # Bins per source and documents per bin both scale with the square root of the source size.
    ranked = _rank_units(units, strata, config).withColumn(
        "bin", F.floor(F.col("rank") * F.sqrt("source_size") / 100)
    )
    bin_window = Window.partitionBy("stratum").orderBy("bin")
    cutoff_bins = materialize(
        ranked.groupBy("stratum", "remainder", "bin")
        .agg(F.sum("size").alias("words"), F.min("rank").alias("lowest"))
        .withColumn(
            "room",
            F.col("remainder") - (F.sum("words").over(bin_window) - F.col("words")),
        )
        .withColumn("next_rank", F.lead("lowest").over(bin_window))
        .filter("room >= 0 AND room < words")
        .select("stratum", "bin", "room", "next_rank")
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("stratum").orderBy("rank")
    )
    cutoffs = (
        skew_join(ranked, cutoff_bins, ["stratum", "bin"])
        .groupBy("stratum", "room", "next_rank", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("overshoots", cumulative_words - F.col("words") / 2 > F.col("room"))
        .groupBy("stratum")
        .agg(F.expr("min(if(overshoots, rank, next_rank)) AS stop"))
    )
    return materialize(strata.join(cutoffs, "stratum", "left").fillna(_NEVER, "stop"))


def _with_copies(units: DataFrame, plan: DataFrame, config: MixtureConfig) -> DataFrame:
    extra_copy = (F.col("rank") < F.col("stop")).cast("long")
    return _rank_units(units, plan, config).withColumn(
        "copies", F.col("whole") + extra_copy
    )


def assign_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of copies for each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, the source's ``target``,
    ``expected_copies``, ``copies`` and ``taken`` (words). Each source is within half a document of
    its target. Random draws are hashes of the id and text, so results are deterministic regardless
    of partitioning.

    A null source is treated as a separate source, and null or empty text has size 0. Rows with the
    same source, id and text get the same rank and are sampled together as one document. Text is
    never truncated, empty input gives an empty result, and extra columns are ignored.
    """
    units = materialize(_build_sampling_units(docs, config, F.col("doc_id")))
    return _with_copies(units, _build_sampling_plan(units, config), config).selectExpr(
        "doc_id",
        "stratum.source AS source",
        "size",
        "source_size",
        "target",
        "whole + inclusion AS expected_copies",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row by its :func:`assign_copies` count, preserving all columns."""
    plan = _build_sampling_plan(
        materialize(_build_sampling_units(docs, config, F.col("doc_id"))), config
    )
    with_copies = _with_copies(
        _build_sampling_units(docs, config, F.struct("*").alias("row")), plan, config
    )
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies.select("row", explode_copies).select("row.*")
