"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

The index is a table with one row per shard, holding the shard's vectors and the flat arrays of its
:class:`~tallyhouse.llm.small_world.Graph`. Each query searches every shard's graph. The candidates
are rescored in double precision and the per-shard results are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import vectors
from tallyhouse.llm.small_world import SEARCHES_PER_BATCH, Graph
from tallyhouse.llm.tasks import as_matrix, sizes_to_offsets, expand_run_indices
from tallyhouse.sources.scratch import materialize_with_metrics

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Clip components to this magnitude so that inner products do not overflow float32.
_MAX_COMPONENT = 1e16

# Maps a shard's graph, its original vectors and a query batch to each query's candidate nodes.
_CandidateFinder = Callable[[Graph, np.ndarray, np.ndarray], np.ndarray]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return vectors.deduplicate_by_id(
        vectors.filter_finite_vectors(df).filter(is_nonzero)
    )


def _scale_to_float32(matrix: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scale, clip and cast vectors to float32. Scaling preserves the inner product ranking."""
    scaled = matrix / np.where(scale > 0, scale, 1).astype(np.float64)
    return scaled.clip(-_MAX_COMPONENT, _MAX_COMPONENT).astype(np.float32)


def _scale_node_vectors(matrix: np.ndarray) -> np.ndarray:
    return _scale_to_float32(
        matrix, np.median(np.abs(matrix).max(axis=1).astype(np.float64))
    )


def _index_shard(table: pa.Table, links: int, beam: int) -> pa.Table:
    shard = table["shard"][0].as_py()
    ids = table["vec_id"].to_numpy()
    distinct, inverse = np.unique(
        as_matrix(table["embedding"]), axis=0, return_inverse=True
    )
    # The graph is deterministic regardless of input row order, so task retries are safe.
    rng = np.random.default_rng(shard)
    insertion_order = rng.permutation(len(distinct))
    levels = np.sort(rng.geometric(1 - 1 / links, len(distinct)) - 1)[::-1]
    node_vectors = distinct[insertion_order]
    node_ids = np.argsort(insertion_order)[inverse]
    graph = Graph.build(_scale_node_vectors(node_vectors), levels, links, beam)
    arrays = {
        "vectors": node_vectors.ravel(),
        "ids": ids[np.lexsort((ids, node_ids))],
        "id_offsets": sizes_to_offsets(np.bincount(node_ids)),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in arrays.items()
    }
    return pa.table({"shard": [shard], "links": [links], **lists})


def build_index(
    df: DataFrame, links: int = 16, beam: int = 64, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build an index of ``embedding`` vectors keyed by ``vec_id``. Persist it before searching.

    Each node gets ``links`` edges per layer, chosen from its ``beam`` nearest neighbours, and up to
    twice as many on the bottom layer. Each task holds one shard of about ``shard_rows`` vectors.
    Identical vectors share a node, so duplicates cannot exhaust other nodes' edges.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. Empty input gives an empty index, and extra columns are ignored.
    """
    if not 2 <= links <= beam:
        raise ValueError(
            "a node needs two or more links, and a beam that is no narrower"
        )
    num_shards = vectors.count_partitions(df.count(), shard_rows)
    valid_df = _filter_valid_vectors(df)
    schema = f"""shard long, links long, vectors {dict(valid_df.dtypes)["embedding"]},
        ids array<long>, id_offsets array<long>, layer_sizes array<long>, neighbours array<int>"""
    sharded_df = valid_df.withColumn("shard", vectors.assign_partition(num_shards))
    return vectors.group_evenly(sharded_df, "shard", num_shards).applyInArrow(
        lambda shard: _index_shard(shard, links, beam), schema
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, find: _CandidateFinder
) -> pa.Table:
    """Score the candidates from ``find`` and return the top ``k`` for each query in the block."""
    flat_vectors, ids, id_offsets, layer_sizes, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "ids", "id_offsets", "layer_sizes", "neighbours")
    )
    node_vectors = flat_vectors.reshape(layer_sizes[0], -1)
    hits = []
    graph = Graph(
        _scale_node_vectors(node_vectors),
        layer_sizes,
        neighbours,
        shard["links"][0].as_py(),
    )
    for start in range(0, len(block), SEARCHES_PER_BATCH):
        batch = block.slice(start, SEARCHES_PER_BATCH)
        queries = as_matrix(batch["embedding"], node_vectors.shape[1]).astype(
            np.float64
        )
        candidates = find(graph, node_vectors, queries)
        for query_id, query, nodes in zip(
            batch["vec_id"].to_pylist(), queries, candidates, strict=True
        ):
            scores = (node_vectors[nodes] * query).sum(axis=1)
            # Duplicates tie, so keep each node's k smallest ids, plus one in case of a self-match.
            node_idx, copy_idx = expand_run_indices(
                np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
            )
            candidate_ids = ids[id_offsets[nodes[node_idx]] + copy_idx]
            ranked = np.lexsort((candidate_ids, -scores[node_idx]))
            top_k = ranked[candidate_ids[ranked] != query_id][:k]
            hits.append(
                (
                    np.full(len(top_k), query_id),
                    candidate_ids[top_k],
                    scores[node_idx[top_k]],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits, strict=True))), schema=_HITS_SCHEMA
    )


def _search_and_merge(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    find: _CandidateFinder,
    block_queries: int,
) -> DataFrame:
    valid_queries, metrics = materialize_with_metrics(
        _filter_valid_vectors(queries), rows=F.count("*")
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = vectors.count_partitions(metrics["rows"], block_queries)
    search_shard = partial(_search_shard, k=k, find=find)
    hits = vectors.search_tiles(
        index, num_shards, valid_queries, num_blocks, search_shard, _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1, ties
    are broken by the smaller id, and the query's own ``vec_id`` is excluded. If the index has at
    most ``k`` other rows, all are returned. A wider ``beam`` improves recall at a proportional cost
    in search time.

    Queries are filtered and deduplicated as in :func:`build_index`. The result is empty if either
    input is empty.
    """

    def search_graph(
        graph: Graph, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        scales = np.abs(query_vectors).max(axis=1, keepdims=True)
        return graph.search(_scale_to_float32(query_vectors, scales), max(beam, k + 1))

    return _search_and_merge(index, queries, k, search_graph, block_queries)


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Compute recall@k of the :func:`search` ``results`` for the given queries.

    The ground truth is computed by brute force, so pass a sample if the query set is large.
    Returns 1 if the ground truth is empty.
    """

    def get_all_nodes(
        _: Graph, node_vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(node_vectors)), (len(query_vectors), len(node_vectors))
        )

    ground_truth = _search_and_merge(index, queries, k, get_all_nodes, BLOCK_QUERIES)
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    [recall] = joined.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()
    return 1.0 if recall is None else recall
