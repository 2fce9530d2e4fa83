"""Near-duplicate detection with SimHash (Charikar, 2002) and a positional byte index.

Two fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. An inverted
index maps each (position, byte) to a posting list of fingerprints, and the exact distance is only
computed for pairs that share at least 8 - d posting lists.

A corpus-wide posting list would hold 1/256 of all fingerprints, so the index is sharded. No recall
is lost: a qualifying pair has at least half of its matching bytes in one half of the fingerprint,
so both land in the shard keyed on those bytes. Oversized shards are split again on the remaining
matching bytes, and any that are still too large are divided into tiles of bounded size. Each tile
emits its connected components rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.expressions import numeric_array_literal, encode_utf8
from tallyhouse.llm.tasks import sizes_to_offsets, split_by_cost
from tallyhouse.operators.networks.connectivity import find_min_reachable_nodes
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import (
    DataFrameWithMetrics,
    materialize,
    materialize_with_metrics,
    temporary,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1024

_SEED = 42
_BYTES = 8
_HASHES_PER_BATCH = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return fingerprints(encode_utf8(text))


def _build_byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        [255 * (pos in positions) for pos in range(_BYTES)], "little", signed=True
    )


def _build_shard_masks(min_matches: int) -> list[int]:
    """Build byte masks such that any set of ``min_matches`` positions covers at least one mask."""
    halves = range(_BYTES // 2), range(_BYTES // 2, _BYTES)
    bytes_per_mask = math.ceil(min_matches / 2)
    return [
        _build_byte_mask(positions)
        for half in halves
        for positions in combinations(half, bytes_per_mask)
    ]


def _split_oversized_shards(
    sharded: DataFrame, oversized: DataFrame, min_matches: int
) -> DataFrame:
    """Replicate members of oversized shards to one subshard per set of extra matching bytes."""
    full_masks = numeric_array_literal(
        map(_build_byte_mask, combinations(range(_BYTES), min_matches)), "long"
    )
    subshard_masks = F.filter(
        full_masks,
        lambda full_mask: full_mask.bitwiseAND(F.col("mask")) == F.col("mask"),
    )
    masks = F.when(F.isnull("blocks"), F.array("mask")).otherwise(subshard_masks)
    shard = F.struct(
        "finer", F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bytes")
    )
    return (
        skew_join(sharded, oversized, ["mask", "shard"], "left")
        .withColumn("finer", F.explode(masks))
        .select("fingerprint", "mask", shard.alias("shard"))
    )


def _find_oversized_shards(sharded: DataFrame, tile_size: int) -> DataFrameWithMetrics:
    """Return the shards larger than ``tile_size``, with their number of half-tile ``blocks``."""
    num_blocks = F.ceil(2 * F.count("*") / tile_size).alias("blocks")
    oversized = sharded.groupBy("mask", "shard").agg(num_blocks).filter("blocks > 2")
    return materialize_with_metrics(oversized, shards=F.count("*"))


def build_index_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build tiles of ``members`` that match under a ``mask``, covering all near-duplicate pairs."""
    masks = numeric_array_literal(_build_shard_masks(_BYTES - max_distance), "long")
    sharded = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))
    oversized, metrics = _find_oversized_shards(sharded, tile_size)
    if metrics["shards"]:
        sharded = _split_oversized_shards(sharded, oversized, _BYTES - max_distance)
        oversized, _ = _find_oversized_shards(sharded, tile_size)
    return _shards_to_tiles(sharded, oversized)


def _shards_to_tiles(sharded: DataFrame, oversized: DataFrame) -> DataFrame:
    """Collect ``members`` into one tile per shard, or per pair of blocks for oversized shards."""
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_blocks = F.filter(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: block != block_id
    )
    tile_ids = F.transform(
        other_blocks,
        lambda b: F.least(block_id, b) * F.col("blocks") + F.greatest(block_id, b),
    )
    return (
        skew_join(sharded, oversized, ["mask", "shard"], "left")
        .withColumn("tile", F.explode_outer(tile_ids))
        .groupBy("mask", "shard", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("mask", "members")
    )


def _generate_candidate_pairs(
    posting_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs of entries in the same posting list, lower index first."""
    order = np.argsort(posting_keys, kind="stable")
    sorted_keys = posting_keys[order]
    positions = np.arange(len(posting_keys))
    pair_counts = (
        np.searchsorted(sorted_keys, sorted_keys, side="right") - positions - 1
    )
    right_pos = np.arange(pair_counts.sum()) + np.repeat(
        positions + 1 - sizes_to_offsets(pair_counts)[:-1], pair_counts
    )
    return np.repeat(order, pair_counts), order[right_pos]


def _find_verified_pairs(
    members: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each tile's pairs by matching byte count, then verify their Hamming distance."""
    member_bytes = members.view(np.uint8).reshape(-1, _BYTES)
    is_shard_byte = masks.view(np.uint8).reshape(-1, _BYTES) > 0
    matches = []
    for position in range(_BYTES):
        member_idx = np.flatnonzero(~is_shard_byte[:, position])
        left, right = _generate_candidate_pairs(
            tile_ids[member_idx] * 256 + member_bytes[member_idx, position]
        )
        matches.append(member_idx[left] * len(members) + member_idx[right])
    pairs, match_counts = np.unique(np.concatenate(matches), return_counts=True)
    is_candidate = match_counts + is_shard_byte[0].sum() >= _BYTES - max_distance
    left, right = np.divmod(pairs[is_candidate], len(members))
    within_distance = (
        np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
        <= max_distance
    )
    return left[within_distance], right[within_distance]


def _label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the minimum node in its connected component."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _connect_tiles(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    members = tiles["members"].flatten().to_numpy()
    tile_ids = np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths())
    left, right = _find_verified_pairs(
        members, tile_ids, tiles["mask"].to_numpy()[tile_ids], max_distance
    )
    nodes, node_idx = np.unique(members, return_inverse=True)
    root = _label_components(len(nodes), node_idx[left], node_idx[right])
    non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root], "neighbour": nodes[root[non_root]]}
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Map distinct ``fingerprint`` values to their ``cluster``, omitting each cluster's minimum.

    The cluster id is the minimum fingerprint reachable in steps of at most ``max_distance``
    differing bits. ``tile_size`` bounds task memory and does not affect the result.
    """
    if not 0 <= max_distance <= _BYTES - 2:
        raise ValueError(f"counting bytes can filter distances from 0 to {_BYTES - 2}")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for tiles in split_by_cost(batch, sizes**2, tile_size**2 // 4):
                yield _connect_tiles(tiles, max_distance)

    tiles = build_index_tiles(fingerprints, max_distance, tile_size)
    edges = tiles.mapInArrow(generate_edges, "node long, neighbour long")
    return find_min_reachable_nodes(edges).selectExpr(
        "node AS fingerprint", "neighbour AS cluster"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )


def _assign_clusters(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each row's ``cluster``. Fingerprints are deduplicated before indexing."""
    distinct = fingerprints.select("fingerprint").distinct()
    with temporary(distinct) as (materialized, _):
        clusters = cluster_fingerprints(materialized, max_distance)
    joined = skew_join(fingerprints, clusters, ["fingerprint"], "left")
    return joined.withColumn("cluster", F.coalesce("cluster", "fingerprint"))


def _join_cluster_min_id(clusters: DataFrame, how: str) -> DataFrame:
    """Join each multi-row cluster to its minimum ``doc_id``, as the ``least`` column."""
    cluster_stats = clusters.groupBy("cluster").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    return skew_join(clusters, cluster_stats.filter("n > 1"), ["cluster"], how)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts are never truncated or shuffled. Texts with no words, including nulls, have fingerprint 0
    and are clustered like any other. Each input row produces one output row, including duplicates.
    The minimum ignores null ids, so ``component_id`` is null only if every id in the group is null.
    Empty input produces empty output, and extra columns are ignored.
    """
    labelled = _join_cluster_min_id(
        _assign_clusters(_compute_fingerprints(docs, shingle_words), max_distance),
        "left",
    )
    return labelled.selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`near_duplicate_groups`.

    Null ids sort last and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. All columns pass through unchanged, regardless of their names.

    Rows are selected using ids and fingerprints. A row with no exact duplicate is shuffled at most
    once, and not at all if the keys to drop are small enough for Spark to broadcast.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    fingerprints = _compute_fingerprints(
        keyed.selectExpr("key AS doc_id", "row.text"), shingle_words
    )
    duplicate_keys, metrics = materialize_with_metrics(
        _join_cluster_min_id(_assign_clusters(fingerprints, max_distance), "inner")
        .groupBy(F.col("doc_id").alias("key"), F.expr("doc_id = least").alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        repeated=F.count_if("stays"),
    )
    deduplicated = skew_join(keyed, duplicate_keys.select("key"), ["key"], "left_anti")
    if metrics["repeated"]:
        exact_duplicates = skew_join(
            keyed, duplicate_keys.filter("stays").select("key"), ["key"], "left_semi"
        )
        # Spark also applies this window limit before the shuffle, so duplicates cannot cause skew.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduplicated = deduplicated.union(
            exact_duplicates.withColumn("copy", row_number)
            .filter("copy = 1")
            .drop("copy")
        )
    return deduplicated.select("row.*")
