"""Deduplicate WARC payloads using revisit records, and resolve revisits to their originals.

Only headers are shuffled to select the originals, with partial aggregation in each task, so one
payload can safely account for any fraction of the crawl. A Bloom filter of the records to rewrite
then lets all others skip the shuffle. See :mod:`tallyhouse.llm.warc` for the record schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.warc import FIELDS, RESPONSE, REVISIT, record_id
from tallyhouse.operators.key_filters import split
from tallyhouse.operators.skew import add_row_numbers, skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics, temporary


def select_headers(records: DataFrame) -> DataFrame:
    """Select each record's header fields and ``payload_bytes``, dropping its content."""
    return records.select(
        *FIELDS, F.length("payload").cast("long").alias("payload_bytes")
    )


def _find_originals(headers: DataFrame) -> DataFrame:
    """Select the ``original`` response for each digest shared by multiple records."""
    response = F.struct("page_id", "record_id", "target_uri", "date", "payload_bytes")
    original = F.max(F.when(F.col("record_type") == RESPONSE, response)).alias(
        "original"
    )
    return (
        headers.groupBy("payload_digest")
        .agg(original, F.count("*").alias("records"))
        .filter("records > 1 AND original IS NOT NULL")
        .drop("records")
    )


def _number_duplicates(records: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add ``copy``, a one-based row number among records with the same id."""
    materialized_ids, metrics = materialize_with_metrics(
        duplicate_ids, ids=F.count("*")
    )
    if not metrics["ids"]:
        return records.withColumn("copy", F.lit(1))
    unique_records = skew_join(
        records, materialized_ids, ["record_id"], "left_anti"
    ).withColumn("copy", F.lit(1))
    duplicates = skew_join(records, materialized_ids, ["record_id"], "left_semi")
    return unique_records.unionByName(
        add_row_numbers(duplicates, ["record_id"], [F.asc("http_head")], "copy")
    )


def deduplicate(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep one response per payload and convert the other records to revisits of it.

    The response with the largest ``page_id`` is kept, with nulls last and ties broken by a header
    hash. Payloads under ``min_payload_bytes`` are not deduplicated. Existing revisits are updated
    to refer to the retained response, or left as is if there is none. Each row produces one record
    with a new unique id, so duplicates of a row become revisits of it. Payloads are compared in
    full regardless of size. Empty input produces empty output, and extra columns are dropped.
    """
    keyed = records.select(*FIELDS, "http_head", "payload").withColumn(
        "record_id", record_id(*FIELDS)
    )
    is_original = F.expr("record_id = original.record_id")
    with temporary(select_headers(keyed)) as (headers, _):
        meets_min_size = F.col("original.payload_bytes") >= min_payload_bytes
        originals = materialize(_find_originals(headers).filter(meets_min_size))
        duplicate_ids = (
            headers.groupBy("record_id").count().filter("count > 1").select("record_id")
        )
        non_originals = skew_join(headers, originals, ["payload_digest"]).filter(
            ~is_original
        )
        ids_to_rewrite = materialize(
            duplicate_ids.union(non_originals.select("record_id"))
        )
        candidates, unchanged = split(keyed, ids_to_rewrite, ["record_id"])
        numbered = _number_duplicates(candidates, duplicate_ids)
    is_first = F.col("copy") == 1
    needs_revisit = F.isnotnull("original") & ~(is_first & is_original)
    revisit_values = {
        "record_type": F.lit(REVISIT),
        "refers_to_id": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    updates = {
        name: F.when(needs_revisit, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    unique_id = F.when(is_first, F.col("record_id")).otherwise(
        record_id("record_id", "copy")
    )
    joined = skew_join(numbered, originals, ["payload_digest"], "left")
    rewritten = joined.withColumns(updates | {"record_id": unique_id})
    return unchanged.union(rewritten.select(*keyed.columns))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return :func:`select_headers` output, with each revisit's ``original`` and its payload size.

    The ``original`` struct holds the ``page_id``, ``record_id``, ``target_uri``, ``date`` and
    ``payload_bytes`` of the response with the same digest, using the largest page id if several
    match. It is null for responses. If a revisit has no matching response in the input, both its
    ``original`` and its ``payload_bytes`` are null.
    """
    headers = materialize(select_headers(records))
    is_revisit = F.col("record_type") == REVISIT
    payload_size = F.when(is_revisit, F.col("original.payload_bytes")).otherwise(
        F.col("payload_bytes")
    )
    joined = skew_join(headers, _find_originals(headers), ["payload_digest"], "left")
    return joined.withColumns(
        {
            "payload_bytes": payload_size,
            "original": F.when(is_revisit, F.col("original")),
        }
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, or with null if no response matches."""
    is_revisit = F.col("record_type") == REVISIT
    responses = records.filter(~is_revisit)
    revisits = materialize(records.filter(is_revisit))
    referenced = skew_join(
        responses, revisits.select("payload_digest").distinct(), ["payload_digest"]
    )
    payloads = referenced.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return responses.unionByName(
        skew_join(revisits.drop("payload"), payloads, ["payload_digest"], "left")
    )
