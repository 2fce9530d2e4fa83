"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the input directory.
All stages except the last preserve the input columns, including any extra ones. Null text is
treated as empty, long text is never truncated, and every stage returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import mixing, packing, quality, simhash
from tallyhouse.llm.inputs import DOCUMENTS
from tallyhouse.llm.queries import MIXTURE, token_pieces
from tallyhouse.sources.scratch import IterationState, sparing_disk


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including empty ones. Duplicates are kept."""
    return quality.filter_by_quality(docs, quality.plan_cascade(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times with its original ID.

    A null source is treated as a separate source.
    """
    return mixing.mix_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenized chunk a position in a sequence, keeping copies of a chunk separate."""
    chunk_key = ("doc_id", "piece", "ids_crc32")
    with sparing_disk(spark):
        return packing.pack_pieces(
            token_pieces(docs), copies_by=chunk_key, epochs=MIXTURE.max_copies
        )


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_path: str | None = None
) -> DataFrame:
    """Run all stages on the input documents and return each chunk with its token IDs and position.

    Each stage's output is materialized as Parquet. If ``sequences_path`` (a new directory) is
    given, the chunks are also assembled into one row per training sequence and written there.
    """
    state = IterationState(DOCUMENTS.read(spark, sf_dir))
    for _, stage in STAGES:
        state.advance(stage(spark, state.rows, sf_dir))
    if sequences_path is not None:
        packing.assemble_sequences(state.rows).write.parquet(sequences_path)
    return state.rows
