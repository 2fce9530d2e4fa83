"""Pack documents into as few training sequences as possible, splitting only those over capacity.

Spark builds a histogram of piece lengths, :mod:`tallyhouse.llm.linear_grouping` turns it into a
packing plan, and each piece is joined to its placement by its rank among pieces of the same length.
This solves one global bin packing problem without any task or process holding more than a small
part of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import numeric_array_literal, text_or_empty
from tallyhouse.llm.linear_grouping import Layout, plan_layouts
from tallyhouse.llm.tasks import sizes_to_offsets, split_by_size, to_binary
from tallyhouse.llm.tokenization import shared_encoder
from tallyhouse.operators.skew import add_row_numbers
from tallyhouse.sources.scratch import materialize

CAPACITY = 4096

_TEXT_BYTES_PER_BATCH = 2 << 20
_PLACEMENT_COLUMNS = (
    "for_kind",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    encoded as little-endian uint32. Null or empty text gives one piece containing only ``eos_id``.
    Text is never truncated, and empty input gives an empty result. Duplicate rows and null ids are
    processed normally, and extra columns are ignored.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoded = get_encoder().encode(batch["text"])
            offsets = encoded.id_offsets[encoded.span_offsets]
            ids = np.insert(encoded.ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - sizes_to_offsets(piece_counts)[row_idx]
            )
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": to_binary(ids, sizes_to_offsets(piece_lengths)),
                }
            )

    text = F.make_valid_utf8(text_or_empty("text")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_placements(
    spark: SparkSession, plans: Sequence[Sequence[Layout]], capacity: int
) -> DataFrame:
    """Build one row per layout and length, with the ``kind`` and rank range assigned to it."""
    rows, next_rank, sequence_id = [], {}, 0
    for epoch, layout in (
        (n, layout) for n, layouts in enumerate(plans) for layout in layouts
    ):
        offset = 0
        for length, copies in layout.contents:
            first_rank = next_rank.get(kind := epoch * capacity + length, 0)
            next_rank[kind] = first_rank + copies * layout.sequences
            rows.append(
                (kind, first_rank, next_rank[kind], sequence_id, copies, offset)
            )
            offset += length * copies
        sequence_id += layout.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))
    )


def _rank_pieces(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its ``kind``, a key encoding epoch and length.

    The n pieces of a kind are salted into about sqrt(n) buckets. Ranks are computed per bucket and
    offset by the size of the preceding buckets, so neither step sorts more than sqrt(n) rows.
    """
    kinds = range(max(counts, default=0) + 1)
    num_buckets = numeric_array_literal(
        (math.isqrt(counts.get(kind, 1)) for kind in kinds), "long"
    )
    salt = F.pmod(F.xxhash64("serial"), num_buckets[F.col("kind").cast("int")])
    salted = pieces.withColumn("salt", salt)
    cumulative_count = F.sum("pieces").over(Window.partitionBy("kind").orderBy("salt"))
    bucket_offsets = (
        salted.groupBy("kind", "salt")
        .agg(F.count("*").alias("pieces"))
        .select("kind", "salt", (cumulative_count - F.col("pieces")).alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("kind", "salt").orderBy("serial")
    )
    return salted.join(bucket_offsets, ["kind", "salt"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    large_fraction: float = 0.25,
    num_groups: int = 128,
    copies_by: Sequence[str] = (),
    epochs: int = 1,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are interchangeable, and every row gets its own placement, including duplicates.
    Rows with the same ``copies_by`` key also get a zero-based ``copy`` index and are distributed
    round-robin across ``epochs``. A sequence never spans epochs.

    Rows whose length is null or outside 1 to ``capacity`` are kept with a null placement, and empty
    input gives an empty result. Existing columns named like the added ones are replaced. All other
    columns are passed through and shuffled at most once.
    """
    length = F.col("length").cast("long")
    added_cols = ["sequence_id", "offset"]
    added_cols += ["copy"] if copies_by else []
    # Materialize the generated row ids before use so that task retries cannot change them.
    materialized = materialize(
        pieces.drop(*added_cols).select(
            F.when(length.between(1, capacity), length).alias("length"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    copy_key = F.struct(*(F.col("row")[name] for name in copies_by)).alias("original")
    valid_pieces = materialized.filter(F.isnotnull("length")).select(
        "length", "serial", copy_key
    )
    if copies_by:
        valid_pieces = add_row_numbers(
            valid_pieces, ["original"], [F.asc("serial")], "number"
        )
    copy_idx = F.col("number") - 1 if copies_by else F.lit(0)
    keyed_pieces = valid_pieces.withColumns(
        {"copy": copy_idx, "kind": copy_idx % epochs * capacity + length}
    )
    counts = dict(keyed_pieces.groupBy("kind").count().collect())
    epoch_histograms: list[dict[int, int]] = [{} for _ in range(epochs)]
    for kind, count in counts.items():
        epoch_histograms[(kind - 1) // capacity][(kind - 1) % capacity + 1] = count
    plans = [
        plan_layouts(histogram, capacity, large_fraction, num_groups)
        for histogram in epoch_histograms
    ]
    # Safe to broadcast: only a few rows per epoch and length, regardless of the number of pieces.
    placements = F.broadcast(_build_placements(pieces.sparkSession, plans, capacity))
    assignments = (
        _rank_pieces(keyed_pieces, counts)
        .join(
            placements,
            F.expr("kind = for_kind AND rank >= first_rank AND rank < end_rank"),
        )
        .selectExpr(
            "serial",
            "copy",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return materialized.join(assignments, "serial", "left").select("row.*", *added_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one row per sequence with ``ids``, ``length``, and piece ``doc_ids`` and ``offsets``.

    Pieces with a null ``sequence_id`` are dropped, so no row exceeds the sequence capacity. All
    other pieces are kept, including duplicates and null ids. Empty input gives an empty result.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
