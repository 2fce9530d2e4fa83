"""Test the sharded small-world index against brute-force nearest-neighbour search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.nearest_neighbours import build_index, measure_recall, search
from tallyhouse.llm.small_world import Graph
from tallyhouse.sources.scratch import materialize
from tests.comparison import plan_of, collect_sorted_rows
from tests.llm.corpora import INVALID_VECTORS, embeddings


def brute_force_knn(vectors, query_ids, k):
    """Yield exact top-k (query_id, rank, vec_id, score) rows from vectors keyed by ID."""
    ids = np.array(list(vectors))
    dim = max(map(len, vectors.values()))
    matrix = np.array(
        [np.pad(vector, (0, dim - len(vector))) for vector in vectors.values()], float
    )
    for query_id in sorted(query_ids):
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        ranked = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        for rank, i in enumerate(ranked[:k], 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def compute_recall(actual, ground_truth):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, ground_truth)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def create_embeddings_df(spark, vectors, *extra_rows):
    rows = [
        (vec_id, list(map(float, vector)), None) for vec_id, vector in vectors.items()
    ]
    return embeddings(spark, [*extra_rows, *rows])


def generate_vectors(distribution, size=3_000):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(size, 24))
    if distribution == "clusters":
        matrix = 0.1 * matrix + rng.normal(size=(30, 24))[rng.integers(0, 30, size)]
    elif distribution == "unequal lengths":
        matrix *= rng.lognormal(0, 1, (size, 1))
    elif distribution == "copies":
        matrix[::3] = matrix[0]
        matrix[1::3] = matrix[1] + 1e-3 * matrix[1::3]
    return dict(enumerate(matrix.astype(np.float32)))


def test_sample_embeddings_reach_90_percent_recall(spark, large_inputs):
    table = pq.read_table(f"{large_inputs}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"], strict=True))
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, large_inputs))
    ground_truth = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert compute_recall(actual, ground_truth) >= 0.9
    results_by_query = defaultdict(list)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
        results_by_query[query_id].append((-score, vec_id))
    assert all(results == sorted(set(results)) for results in results_by_query.values())


@pytest.mark.parametrize("shape", ["clusters", "unequal lengths", "copies"])
def test_sharded_search_recall_meets_threshold_and_matches_measure_recall(spark, shape):
    vectors = generate_vectors(shape)
    df = create_embeddings_df(spark, vectors)
    index_df = materialize(build_index(df, shard_rows=1_000))
    query_df = df.filter("vec_id % 50 = 0")
    result_df = materialize(search(index_df, query_df, 10, beam=64, block_queries=25))
    recall = compute_recall(
        collect_sorted_rows(result_df),
        brute_force_knn(vectors, range(0, len(vectors), 50), 10),
    )
    assert recall >= 0.9
    assert measure_recall(index_df, query_df, result_df, 10) == pytest.approx(recall)


def test_every_row_is_indexed_once_regardless_of_input_order(spark):
    df = create_embeddings_df(spark, generate_vectors("copies", 600))
    index_rows = collect_sorted_rows(build_index(df, shard_rows=200))
    assert index_rows == collect_sorted_rows(
        build_index(df.repartition(7), shard_rows=200)
    )
    assert [shard for shard, *_ in index_rows] == [0, 1, 2]
    assert sorted(vec_id for _, _, _, ids, *_ in index_rows for vec_id in ids) == list(
        range(600)
    )


def test_graph_search_descends_layers_and_scores_few_nodes(monkeypatch):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 4_096)
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    graph = Graph.build(
        points, np.repeat([3, 2, 1, 0], [8, 56, 448, 3_584]), links=8, beam=32
    )
    assert [layer.shape for layer in graph.layers()] == [
        (4_096, 17),
        (512, 8),
        (64, 8),
        (8, 8),
    ]
    assert all(layer.max() < len(layer) for layer in graph.layers())
    scored_counts, original_score = [], Graph._score

    def spy_score(self, query_vectors, nodes):
        scored_counts.append(nodes.size)
        return original_score(self, query_vectors, nodes)

    monkeypatch.setattr(Graph, "_score", spy_score)
    nearest_nodes = graph.search(points[-100:], beam=4)
    assert (nearest_nodes == np.arange(3_996, 4_096)[:, None]).any(axis=1).all()
    assert sum(scored_counts) / 100 < len(points) / 10


def test_wide_beam_search_takes_few_steps_and_scores_no_node_twice(monkeypatch):
    points = np.random.default_rng(0).normal(size=(2_000, 16)).astype(np.float32)
    graph = Graph.build(points, np.zeros(len(points), int), links=8, beam=32)
    steps, original_score = [], Graph._score

    def spy_score(self, query_vectors, nodes):
        steps.append(nodes[0])
        return original_score(self, query_vectors, nodes)

    monkeypatch.setattr(Graph, "_score", spy_score)
    [nearest_nodes] = graph.search(points[-1:], beam=128)
    scored_nodes = np.concatenate(steps)
    assert (
        len(steps) < 128 / 4
        and len(set(scored_nodes)) == len(scored_nodes) < len(points) * 0.75
    )
    assert len(set(nearest_nodes)) == 128 and set(
        np.argsort(-points @ points[-1])[:10]
    ) <= set(nearest_nodes)


def test_small_edge_case_input_matches_brute_force_with_ties_broken_by_id(spark):
    vectors = {
        -(2**63): [1, 1],
        2**63 - 1: [1, 1],
        1: [2],
        2: [0, 2, 5],
        3: [-1, -1],
        4: [2.0**120, 0],
        5: [0, 2.0**-140],
    }
    ignored_rows = [(6, [0.0, -0.0], 0), (7, [], 0), (1, [2.0], 0), (1, [3.0], 0)]
    df = create_embeddings_df(spark, vectors, *INVALID_VECTORS, *ignored_rows)
    for shard_rows in (3, 100):
        result_df = search(
            materialize(build_index(df, shard_rows=shard_rows)), df, 20, beam=1
        )
        assert collect_sorted_rows(result_df) == list(
            brute_force_knn(vectors, vectors, 20)
        )


def test_empty_index_or_queries_return_no_rows_without_broadcast(spark):
    df = create_embeddings_df(spark, {1: [1], 2: [2]})
    empty_df = embeddings(spark, [])
    for corpus_df, query_df in ((df, empty_df), (empty_df, df)):
        result_df = search(materialize(build_index(corpus_df)), query_df, 3)
        assert "Broadcast" not in plan_of(result_df)
        assert collect_sorted_rows(result_df) == []
