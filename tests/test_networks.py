"""Compare graph algorithms with brute-force references on edge-case topologies."""

import itertools
import random
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConvergenceError
from tallyhouse.operators.linear import solve
from tallyhouse.operators.networks import (
    centrality,
    cohesion,
    communities,
    connectivity,
    embeddings,
)
from tallyhouse.operators.skew import SaltedCache
from tallyhouse.plans import box_scores, graph
from tallyhouse.queries import networks
from tallyhouse.queries.graph_sql import APPEARANCES
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES
from tests.builders import configured, create_df
from tests.comparison import connect_duckdb, plan_of, collect_sorted_rows, shuffled_rows


def compute_edge_weights(memberships):
    """Return the number of groups each node shares with each of its neighbors."""
    groups = defaultdict(list)
    weights = {node: Counter() for node, _ in memberships}
    for node, group in memberships:
        if group is not None:
            groups[group].append(node)
    for members in groups.values():
        for src, dst in itertools.permutations(members, 2):
            weights[src][dst] += 1
    return weights


def distances(weights, source):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in weights[node].keys() - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def peeled_cores(weights):
    remaining = {node: set(neighbors) for node, neighbors in weights.items()}
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].discard(node)
    return sorted((node, len(weights[node]), core) for node, core in cores.items())


def compute_exact_pagerank(weights):
    nodes = list(weights)
    transitions = np.zeros((len(nodes), len(nodes)))
    for column, node in enumerate(nodes):
        total = weights[node].total()
        transitions[:, column] = [
            weights[node][dst] / total if total else 1 / len(nodes) for dst in nodes
        ]
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores, strict=True))


def compute_exact_colley(games):
    teams = sorted(
        {(season, team) for season, *team_ids, _ in games for team in team_ids}
    )
    win_matrix = np.zeros((len(teams), len(teams)))
    for season, home, visitor, home_won in games:
        winner, loser = (home, visitor) if home_won else (visitor, home)
        win_matrix[teams.index((season, winner)), teams.index((season, loser))] += 1
    wins = win_matrix.sum(axis=1)
    losses = win_matrix.sum(axis=0)
    ratings = np.linalg.solve(
        np.diag(2 + wins + losses) - win_matrix - win_matrix.T, 1 + (wins - losses) / 2
    )
    return [
        (*team, *values)
        for team, *values in zip(teams, wins, losses, ratings, strict=True)
    ]


def modularity(weights, labels):
    volumes, internal_weight = Counter(), 0
    for node, neighbors in weights.items():
        volumes[labels[node]] += neighbors.total()
        internal_weight += sum(
            neighbors[dst] for dst in neighbors if labels[dst] == labels[node]
        )
    total = volumes.total() or 1
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def compute_teammate_weights(folder):
    rosters_sql = (
        f"SELECT player_id, game_id || '/' || team_abbreviation FROM ({APPEARANCES})"
    )
    return compute_edge_weights(connect_duckdb(folder).execute(rosters_sql).fetchall())


@pytest.fixture(scope="module")
def shapes():
    """Return memberships for a randomly ordered path, a star, a clique with a tail and isolated nodes."""
    path = random.Random(1).sample(range(100, 112), 12)
    groups = [*itertools.pairwise(path), *((299, leaf) for leaf in range(200, 230))]
    groups += [range(-20, 0), (-1, 1, 2), (1, 2), (2, 3), (400,)]
    members = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    return [*members, (500, None), (3, None)]


@pytest.fixture
def memberships(spark, shapes):
    return create_df(spark, "node bigint, group int", *shapes)


def test_connected_components_match_bfs(memberships, shapes):
    weights = compute_edge_weights(shapes)
    reachable = {node: distances(weights, node) for node in weights}
    expected = sorted(
        (node, min(component), len(component)) for node, component in reachable.items()
    )
    assert (
        collect_sorted_rows(connectivity.find_connected_components(memberships))
        == expected
    )


def test_shortest_paths_match_bfs_on_path_graph(memberships, shapes):
    weights = compute_edge_weights(shapes)
    expected = distances(weights, 100)
    actual = collect_sorted_rows(
        connectivity.compute_shortest_paths(memberships, 100), "node", "hops"
    )
    assert dict(actual) == {node: expected.get(node) for node in weights}


@pytest.mark.parametrize("rows_per_task", [60, 1_000_000])
def test_core_numbers_are_independent_of_block_size(memberships, shapes, rows_per_task):
    result_df = cohesion.compute_core_numbers(memberships, rows_per_task=rows_per_task)
    assert collect_sorted_rows(result_df) == peeled_cores(compute_edge_weights(shapes))


def test_core_numbers_split_skewed_group_into_bounded_blocks(spark, monkeypatch):
    members = [(node, -1 if node < 60 else node // 2) for node in range(3_000)]
    block_sizes = []
    original_settle_blocks = cohesion._settle_blocks

    def record_block_sizes(df):
        block_sizes.extend(size for _, size in df.groupBy("block").count().collect())
        return original_settle_blocks(df)

    monkeypatch.setattr(cohesion, "_settle_blocks", record_block_sizes)
    result_df = cohesion.compute_core_numbers(
        create_df(spark, "node bigint, group int", *members), None, 400
    )
    assert collect_sorted_rows(result_df) == peeled_cores(compute_edge_weights(members))
    assert max(block_sizes) <= 2 * 400


def test_triangle_counts_of_collapsed_nodes_match_brute_force(spark, shapes):
    rng = random.Random(2)
    group_pairs = [rng.sample(range(900, 912), 2) for _ in range(25)]
    shared_memberships = [
        (node, group) for node in range(600, 660) for group in rng.choice(group_pairs)
    ]
    weights = compute_edge_weights([*shapes, *shared_memberships])
    expected = sorted(
        (
            node,
            len(neighbors),
            sum(b in weights[a] for a, b in itertools.combinations(neighbors, 2)),
        )
        for node, neighbors in weights.items()
    )
    result_df = cohesion.triangles(
        create_df(spark, "node bigint, group int", *shapes, *shared_memberships)
    )
    assert collect_sorted_rows(result_df, "node", "degree", "triangles") == expected


def test_triangles_in_large_group_are_counted_without_enumeration(spark):
    members = [*((node, 0) for node in range(20_000)), (0, 1), (1, 1), (-1, 1)]
    result_df = cohesion.triangles(create_df(spark, "node bigint, group int", *members))
    clique_triangles = 19_999 * 19_998 // 2
    counts = collect_sorted_rows(result_df.groupBy("triangles").count())
    assert counts == [(1, 1), (clique_triangles, 19_998), (clique_triangles + 1, 2)]


def test_pagerank_matches_exact_solution(memberships, shapes):
    expected = compute_exact_pagerank(compute_edge_weights(shapes))
    assert dict(collect_sorted_rows(centrality.pagerank(memberships))) == pytest.approx(
        expected, rel=0.001
    )


def test_pagerank_matches_exact_solution_with_salted_keys(
    memberships, shapes, monkeypatch
):
    monkeypatch.setattr(
        centrality, "SaltedCache", partial(SaltedCache, rows_per_task=15)
    )
    expected = compute_exact_pagerank(compute_edge_weights(shapes))
    assert dict(collect_sorted_rows(centrality.pagerank(memberships))) == pytest.approx(
        expected, rel=0.001
    )


def test_community_detection_reassigns_node_with_wrong_seed(spark):
    groups = [range(0, 5)] * 3 + [range(5, 10)] * 3 + [(4, 5), (20, 21)]
    members = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    seeds = [*((node, int(node > 3)) for node in range(10)), (20, 0), (21, 0)]
    result_df = communities.detect_communities(
        create_df(spark, "node bigint, group int", *members, (30, None)),
        create_df(spark, "node bigint, region int", *seeds, (30, 0)),
    )
    assert [label for _, label in collect_sorted_rows(result_df)] == [0] * 5 + [
        5
    ] * 5 + [20, 20, 30]


def test_recovers_planted_communities_from_poor_seeds_with_bounded_storage(
    spark, monkeypatch
):
    original_assess = communities._CommunitySearch.assess
    checkpoint_files = []
    retained_counts = []

    def record_checkpoints(search, *args):
        assignment = original_assess(search, *args)
        checkpoint_files.append(
            Path(assignment.rows.inputFiles()[0].removeprefix("file:"))
        )
        retained_counts.append(sum(file.exists() for file in checkpoint_files))
        return assignment

    monkeypatch.setattr(communities._CommunitySearch, "assess", record_checkpoints)
    rng = random.Random(3)
    groups = [rng.sample(range(start, start + 8), 5) for start in (0, 8, 16, 24) * 12]
    groups += [(7, 8), (15, 16), (23, 24)]
    members = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    result_df = communities.detect_communities(
        create_df(spark, "node bigint, group int", *members),
        create_df(
            spark, "node bigint, region int", *((node, node % 2) for node in range(32))
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (node, node // 8 * 8) for node in range(32)
    ]
    assert max(retained_counts) <= 3 < len(checkpoint_files)
    assert sum(file.exists() for file in checkpoint_files) == 1


def test_team_missing_from_game_header_has_no_opponent(spark):
    appearances = [(1, 1, 20), (2, 1, 99), (3, 1, None)]
    appearances_df = create_df(
        spark, "player_id long, game_id long, team_id long", *appearances
    )
    games_schema = "game_id long, season int, home_team_id long, visitor_team_id long"
    games_df = create_df(spark, games_schema, (1, 2022, 10, 20))
    teams = collect_sorted_rows(
        graph.build_team_season_memberships(appearances_df, games_df),
        "node",
        "group.team",
    )
    assert [row for row in teams if row[1]] == [(1, 10), (1, 20), (2, 99)]


def test_solver_raises_convergence_error_at_max_iterations(spark):
    system_df = create_df(spark, "node int, diagonal int, target int", (1, 2, 1))
    with pytest.raises(ConvergenceError):
        solve(system_df, lambda values: values, F.lit(1e-9), max_iterations=1)


def test_teammate_core_numbers(on_all_inputs):
    for folder, result_df in on_all_inputs(networks.teammate_core_numbers):
        assert collect_sorted_rows(result_df) == peeled_cores(
            compute_teammate_weights(folder)
        )


def test_player_pagerank(on_all_inputs):
    for folder, result_df in on_all_inputs(networks.player_pagerank):
        appearances = connect_duckdb(folder).execute(
            f"SELECT player_id, game_id FROM ({APPEARANCES})"
        )
        expected = compute_exact_pagerank(compute_edge_weights(appearances.fetchall()))
        assert dict(collect_sorted_rows(result_df)) == pytest.approx(
            expected, rel=0.001
        )


def test_approx_teammate_reach(on_all_inputs):
    for folder, result_df in on_all_inputs(networks.approx_teammate_reach):
        weights = compute_teammate_weights(folder)
        expected = {
            node: sum(n <= 3 for n in distances(weights, node).values())
            for node in weights
        }
        assert dict(collect_sorted_rows(result_df)) == pytest.approx(expected, rel=0.1)


def test_communities_are_connected_and_at_least_as_modular_as_primary_teams(
    spark, on_all_inputs
):
    for folder, result_df in on_all_inputs(networks.teammate_communities):
        weights, labels = compute_teammate_weights(folder), dict(
            collect_sorted_rows(result_df)
        )
        appearances_df = box_scores.build_appearances(GAME_DETAILS.read(spark, folder))
        primary_teams = dict(
            collect_sorted_rows(graph.get_primary_teams(appearances_df))
        )
        baseline_labels = {
            node: primary_teams.get(node, f"alone {node}") for node in weights
        }
        assert labels.keys() == weights.keys()
        assert modularity(weights, labels) >= modularity(weights, baseline_labels)
        for label in set(labels.values()):
            members = {node for node in labels if labels[node] == label}
            assert label == min(members)
            assert members <= distances(weights, label).keys()


def test_team_strength_ratings(on_all_inputs):
    for folder, result_df in on_all_inputs(networks.team_strength_ratings):
        valid_games = connect_duckdb(folder).execute(
            """SELECT season, home_team_id, visitor_team_id, home_team_wins FROM games
            WHERE season IS NOT NULL AND home_team_id <> visitor_team_id
                AND home_team_wins IN (0, 1)"""
        )
        assert collect_sorted_rows(result_df) == [
            (*record, pytest.approx(rating, rel=0.001, abs=1e-6))
            for *record, rating in compute_exact_colley(valid_games.fetchall())
        ]


def test_every_player_has_unit_norm_embedding(on_all_inputs):
    for folder, result_df in on_all_inputs(networks.player_graph_embeddings):
        norms = {
            player: np.linalg.norm(vector)
            for player, vector in collect_sorted_rows(result_df)
        }
        assert norms == pytest.approx(
            dict.fromkeys(compute_teammate_weights(folder), 1.0)
        )


def test_embeddings_predict_new_teammates_in_held_out_season(spark, sample_inputs):
    games_df = GAMES.read(spark, sample_inputs).filter("season < 2022")
    details_df = GAME_DETAILS.read(spark, sample_inputs).join(
        games_df, "game_id", "left_semi"
    )
    train_df = box_scores.build_appearances(details_df)
    vectors = dict(
        collect_sorted_rows(
            embeddings.embeddings(
                graph.build_team_season_memberships(train_df, games_df)
            )
        )
    )
    train_weights = compute_edge_weights(
        collect_sorted_rows(graph.build_teammate_memberships(train_df))
    )
    full_weights = compute_teammate_weights(sample_inputs)
    similarities = {True: [], False: []}
    for src, dst in itertools.combinations(vectors, 2):
        if dst not in train_weights[src]:
            similarities[dst in full_weights[src]].append(
                np.dot(vectors[src], vectors[dst])
            )
    negative_scores = np.sort(similarities[False])
    assert len(similarities[True]) > 100
    assert (
        np.searchsorted(negative_scores, similarities[True]).mean()
        / len(negative_scores)
        > 0.7
    )


def test_sketch_is_shuffled_once_for_nodes_sharing_many_groups(spark, written):
    memberships_df = spark.range(6_000).selectExpr(
        "id % 60 AS node", "id DIV 10 AS group"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = connectivity.estimate_reach(memberships_df, 3)
        assert collect_sorted_rows(result_df) == [(node, 10) for node in range(60)]
        sketch_dfs = [df for df in (*written, result_df) if "hll_" in plan_of(df)]
        assert 0 < sum(map(shuffled_rows, sketch_dfs)) <= 10 * 60


def test_reach_handles_large_groups_and_split_batches(memberships, shapes, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.operators.networks.memberships._MOST_LINKED_MEMBERS", 3
    )
    monkeypatch.setattr(connectivity, "_SKETCHES_PER_TASK", 30)
    weights = compute_edge_weights(shapes)
    expected = {
        node: sum(n <= 3 for n in distances(weights, node).values()) for node in weights
    }
    assert (
        dict(collect_sorted_rows(connectivity.estimate_reach(memberships, 3)))
        == expected
    )


def test_community_iteration_reevaluates_only_moved_nodes_and_neighbors(
    spark, monkeypatch
):
    original_undecided = communities._CommunitySearch.undecided
    evaluated_nodes = []

    def record_evaluated_nodes(search, *args):
        nodes_df = original_undecided(search, *args)
        evaluated_nodes.append(collect_sorted_rows(nodes_df))
        return nodes_df

    monkeypatch.setattr(
        communities._CommunitySearch, "undecided", record_evaluated_nodes
    )
    memberships_df = spark.range(540).selectExpr(
        "id AS node", "least(id DIV 5, 100) AS group"
    )
    seeds_df = memberships_df.selectExpr(
        "node", "if(node IN (3, 520), 7, group) AS region"
    )
    result_df = communities.detect_communities(memberships_df, seeds_df)
    assert collect_sorted_rows(result_df) == [
        (node, min(node // 5 * 5, 500)) for node in range(540)
    ]
    assert evaluated_nodes == [[(node,) for node in (*range(5), *range(500, 540))]]


def test_group_vector_is_shuffled_once_for_colocated_members(spark, written):
    memberships_df = spark.range(4_000).selectExpr(
        "id % 100 AS node", "id DIV 50 AS group", "1d weight"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        vectors = dict(
            collect_sorted_rows(embeddings.embeddings(memberships_df, dimensions=8))
        )
        last_hop_df = [df for df in written if "vector" in df.columns][-1]
        assert shuffled_rows(last_hop_df) <= 4 * 80
    assert vectors[0] == pytest.approx(vectors[49])
    assert vectors[0] != pytest.approx(vectors[50])
