"""Queries that run the corpus operators with default settings on a session and an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    language_model,
    mixing,
    nearest_neighbours,
    packing,
    quality,
    revisits,
    simhash,
    site_style,
    warc,
)
from tallyhouse.llm.inputs import DOCUMENTS, EMBEDDINGS, PAGES
from tallyhouse.llm.tokenization import resolve_tokenizer_path
from tallyhouse.sources.scratch import materialize, create_scratch_folder

MIXTURE = mixing.MixtureConfig(mixing.cycled_weights(5, 2, 1), share=1.0, max_copies=3)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Placeholder, since the input pages have no capture timestamp.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.read(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, a too-short-or-repetitive flag, and whether it is kept."""
    docs = DOCUMENTS.read(spark, folder)
    evaluated = quality.evaluate_quality(
        docs, quality.plan_cascade(docs), _REPORTED_METRICS
    )
    metrics = {name: F.col(name) for name in _REPORTED_METRICS}
    base_failed = quality.TOO_SHORT.rejects(
        metrics
    ) | quality.REPEATED_PASSAGES.rejects(metrics)
    return evaluated.select(
        "doc_id", *_REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = language_model.score_documents(DOCUMENTS.read(spark, folder), ~held_out)
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "unseen_score",
        "perplexity",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = site_style.extract_main_text(PAGES.read(spark, folder))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with its token ``ids`` and their CRC32 checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_manifest(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the packed position of each piece, with a checksum instead of its token ids."""
    return packing.pack_pieces(token_pieces(docs, tokenizer_folder).drop("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    return packing_manifest(DOCUMENTS.read(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights of 5, 2 and 1."""
    assigned = mixing.assign_copies(DOCUMENTS.read(spark, folder), MIXTURE)
    return assigned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, read them back, and resolve their revisits."""
    archive_path = create_scratch_folder(spark, "archives").path
    responses = warc.build_response_records(PAGES.read(spark, folder), _UNKNOWN_DATE)
    warc.write_archives(revisits.deduplicate(responses), archive_path)
    return revisits.resolve_revisits(
        warc.read_archives(spark, archive_path)
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest for each id divisible by ``query_stride``."""
    embeddings = EMBEDDINGS.read(spark, folder)
    index = materialize(nearest_neighbours.build_index(embeddings))
    return nearest_neighbours.search(
        index, embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )
