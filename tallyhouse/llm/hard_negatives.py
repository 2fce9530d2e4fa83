"""Mine hard negatives for contrastive training: other-label rows that score just below a positive.

Each scored (anchor, row) pair is encoded as a binary key that sorts by anchor, descending score
and id. A single shuffle partitions the keys by anchor and sorts them (secondary sort). An iterator
then streams over them: each positive opens a score window, and each negative is emitted for the
open windows that contain it. Only those windows are held in memory, regardless of the key count.

Every pair is scored, but few need to be shuffled. A first pass over the tiles finds the positives.
In the second, each tile emits only its top-k rows per window, since no others can be selected.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import vectors
from tallyhouse.llm.tasks import as_matrix
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

SHARD_ROWS = 65_536
BLOCK_ANCHORS = 8_192

_TRIPLETS_DDL = """anchor_id long, positive_id long, rank int, negative_id long,
    positive_score long, negative_score long"""
_PAIRS_SCHEMA = pa.schema(dict.fromkeys(("vec_id", "positive_id", "score"), pa.int64()))
_KEYS_SCHEMA = pa.schema({"key": pa.binary()})

# Key fields: anchor id, negated score, is_negative flag, row id. The bias makes signed integers
# sort correctly as bytes. The flag sorts a positive first on ties, so its window is already open.
_KEY_FORMAT = ">QQ?Q"
_BIAS = 1 << 63
_ANCHOR_BYTES = 8

_KEYS_PER_TASK = 2_000_000
_SCORES_PER_BATCH = 1 << 22
# A score is bounded by the product of the two vector norms. Below these limits it is exact as a
# double and fits in a long, respectively.
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_SQUARED_NORM = 2.0**62


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score:
    higher ones are likely mislabelled positives, and lower ones give little training signal.
    Components are multiplied by ``scale`` and floored, so scores are exact integers on any machine.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("ask for at least one positive and one negative")
        if not 0 <= self.least_percent < self.most_percent <= 100:
            raise ValueError(
                "the percentages must rise, from 0 at least to 100 at most"
            )

    def window(self, positive_score: int) -> range:
        """Return the score range for a positive's negatives; empty if its score is below zero."""
        min_score = -(-self.least_percent * positive_score // 100)
        return range(min_score, self.most_percent * positive_score // 100 + 1)


def _quantize_vectors(rows: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Filter, deduplicate and quantize vectors. Return the materialized rows and their count."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter_finite_vectors(rows, "label").filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    quantized = F.transform(scaled, lambda component: F.floor(component))
    quantized_df, metrics = materialize_with_metrics(
        vectors.deduplicate_by_id(valid_df).withColumn("embedding", quantized),
        rows=F.count("*"),
    )
    return quantized_df, metrics["rows"]


def _score_anchors(
    shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each anchor's dot products with the shard's rows, and a mask of same-label rows."""
    rows = as_matrix(shard["embedding"])
    anchors = as_matrix(block["embedding"], rows.shape[1])
    if (
        np.prod([np.linalg.norm(side, axis=1).max() for side in (rows, anchors)])
        < _EXACT_DOUBLE_LIMIT
    ):
        rows, anchors = rows.astype(np.float64), anchors.astype(np.float64)
    labels = pa.concat_arrays([*shard["label"].chunks, *block["label"].chunks])
    row_labels, anchor_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(rows)]
    )
    batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        products = anchors[start : start + batch_size] @ rows.T
        for scores, label in zip(
            products, anchor_labels[start : start + batch_size], strict=True
        ):
            yield scores.astype(np.int64), row_labels == label


def _first(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores selected by ``mask``; lower indices win ties."""
    indices = np.flatnonzero(mask)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _find_tile_positives(
    shard: pa.Table, block: pa.Table, mining: MiningConfig
) -> pa.Table:
    shard, pairs = shard.sort_by("vec_id"), []
    ids = shard["vec_id"].to_numpy()
    anchor_ids = block["vec_id"].to_pylist()
    for anchor, (scores, same_label) in zip(
        anchor_ids, _score_anchors(shard, block), strict=True
    ):
        top_indices = _first(scores, same_label & (ids != anchor), mining.positives)
        pairs.append(
            (np.full(len(top_indices), anchor), ids[top_indices], scores[top_indices])
        )
    return pa.table(
        list(map(np.concatenate, zip(*pairs, strict=True))), schema=_PAIRS_SCHEMA
    )


def pack_key(anchor: int, score: int, is_negative: bool, row: int) -> bytes:
    """Encode a scored pair as a binary sort key: anchor, descending score, positives first, id."""
    return struct.pack(
        _KEY_FORMAT, anchor + _BIAS, _BIAS - score, is_negative, row + _BIAS
    )


def _unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, is_negative, row = struct.unpack(_KEY_FORMAT, key)
    return anchor - _BIAS, _BIAS - score, is_negative, row - _BIAS


def top_k_in_windows(
    scores: np.ndarray, mask: np.ndarray, windows: Iterable[range], k: int
) -> set[int]:
    """Return the indices of the top ``k`` scores selected by ``mask`` within each window.

    If ``k`` scores are below every window's upper bound, no lower score can be in any window's
    top k. The full array is therefore ranked only once, and each window scans the few that remain.
    """
    if not (bounds := {(window.start, window.stop) for window in windows if window}):
        return set()
    starts, stops = zip(*bounds, strict=True)
    top_below_stops = _first(
        scores, mask & _in_range(scores, min(starts), min(stops)), k
    )
    min_score = (
        scores[top_below_stops[-1]] if len(top_below_stops) == k else min(starts)
    )
    candidates = np.flatnonzero(mask & _in_range(scores, min_score, max(stops)))
    top_k = [
        _first(scores[candidates], _in_range(scores[candidates], *span), k)
        for span in bounds
    ]
    return set(candidates[np.concatenate(top_k)].tolist())


def _in_range(scores: np.ndarray, start: int, stop: int) -> np.ndarray:
    return (scores >= start) & (scores < stop)


def _build_tile_keys(
    shard: pa.Table, block: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Build sort keys for this shard's positives and its top-k negatives in each window."""
    shard, keys = shard.sort_by("vec_id"), []
    ids = shard["vec_id"].to_numpy()
    anchors = block.select(["vec_id", "positives"]).to_pylist()
    for anchor, (scores, same_label) in zip(
        anchors, _score_anchors(shard, block), strict=True
    ):
        positive_ids = [positive["positive_id"] for positive in anchor["positives"]]
        indices = ids.searchsorted(positive_ids).clip(max=len(ids) - 1)
        windows = (mining.window(positive["score"]) for positive in anchor["positives"])
        negatives = top_k_in_windows(scores, ~same_label, windows, mining.negatives)
        selected = [*indices[ids[indices] == positive_ids], *negatives]
        key_fields = (
            column[selected].tolist() for column in (scores, ~same_label, ids)
        )
        keys += map(partial(pack_key, anchor["vec_id"]), *key_fields)
    return pa.table([keys], schema=_KEYS_SCHEMA)


@dataclass
class _OpenWindow:
    positive: int
    positive_score: int
    scores: range
    emitted: int = 0


def emit_triplets(keys: Iterable[bytes], mining: MiningConfig) -> Iterator[tuple]:
    """Yield the rows of :func:`mine_hard_negatives`, streaming the sorted keys one at a time."""
    for anchor, pairs in groupby(map(_unpack_key, keys), itemgetter(0)):
        windows: list[_OpenWindow] = []
        for _, score, is_negative, row_id in pairs:
            if not is_negative:
                if len(windows) < mining.positives:
                    windows.append(_OpenWindow(row_id, score, mining.window(score)))
                continue
            for window in windows:
                if window.emitted < mining.negatives and score in window.scores:
                    window.emitted += 1
                    yield anchor, window.positive, window.emitted, row_id, window.positive_score, score


def _hash_anchor(key: bytes) -> int:
    return xxh64_intdigest(key[:_ANCHOR_BYTES])


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    mining: MiningConfig = MiningConfig(),
    shard_rows: int = SHARD_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Return the top negatives within the score window of each (anchor, positive) pair.

    Both inputs need ``vec_id``, ``embedding`` and ``label``. Positives are the top-scoring other
    rows with the anchor's label, and negatives have a different label; ties go to the smaller id.
    The result has ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. It is exact: ``shard_rows`` and ``block_anchors``
    only limit memory use per task.

    Rows with a null id, label or vector are dropped, as are vectors with a null or non-finite
    component or a norm large enough for a score to overflow 64 bits. Rows are deduplicated by id,
    keeping the smallest by vector and label. Shorter vectors, including empty ones, are
    zero-padded. If either input is empty, the result is empty. Extra columns are ignored.
    """
    spark = rows.sparkSession
    (anchors_df, n_anchors), (rows_df, n_rows) = (
        _quantize_vectors(df, mining.scale) for df in (anchors, rows)
    )
    n_blocks = vectors.count_partitions(n_anchors, block_anchors)
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(
        vectors.count_partitions(n_rows, shard_rows), parallelism // n_blocks
    )
    sharded_df = rows_df.withColumn("shard", vectors.assign_partition(n_shards))
    map_tiles = partial(vectors.search_tiles, sharded_df, n_shards)

    rank_window = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    positives_df = (
        map_tiles(
            anchors_df,
            n_blocks,
            partial(_find_tile_positives, mining=mining),
            _PAIRS_SCHEMA,
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= mining.positives)
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    )
    enriched_df = materialize(anchors_df.join(positives_df, "vec_id"))
    keys_df = map_tiles(
        enriched_df, n_blocks, partial(_build_tile_keys, mining=mining), _KEYS_SCHEMA
    )

    max_keys = n_anchors * mining.positives * (1 + n_shards * mining.negatives)
    n_partitions = max(
        vectors.count_partitions(max_keys, _KEYS_PER_TASK),
        get_shuffle_partitions(spark),
    )
    sorted_rdd = keys_df.rdd.map(
        lambda row: (bytes(row.key), None)
    ).repartitionAndSortWithinPartitions(n_partitions, _hash_anchor)
    triplets_rdd = sorted_rdd.keys().mapPartitions(
        partial(emit_triplets, mining=mining)
    )
    return spark.createDataFrame(triplets_rdd, _TRIPLETS_DDL, verifySchema=False)
