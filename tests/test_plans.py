"""Test the physical plan properties that jobs rely on at scale."""

import re
from datetime import date

import pytest
from tallyhouse.plans import box_scores, requests
from tallyhouse.queries import (
    activity,
    audits,
    dimensions,
    facts,
    graph,
    metrics,
    players,
)
from tallyhouse.sources import tables
from tallyhouse.sources.inputs import GAME_DETAILS, WEB_EVENTS
from tests.builders import configured
from tests.comparison import plan_of

# Expected number of shuffles for each lazy query with automatic broadcast joins disabled.
EXPECTED_SHUFFLE_COUNTS = {
    players.players_snapshot_at: 0,
    players.player_history_flatten: 1,
    players.player_growth_ranking: 2,
    dimensions.scd_change_streaks: 1,
    dimensions.scd_overlap_audit: 1,
    dimensions.scoring_class_transitions: 2,
    audits.dedupe_game_details: 1,
    audits.approx_grain_profile: 2,
    audits.edge_enum_violations: 0,
    facts.facts_with_teams: 5,
    facts.absence_rate: 5,
    facts.fact_rollups: 5,
    graph.best_game_points: 7,
    activity.user_activity_bitmask: 2,
    activity.user_activity_calendar: 2,
    activity.approx_heavy_users: 2,
    metrics.metric_array_unpack: 0,
    metrics.metric_array_daily_totals: 1,
    metrics.metric_month_over_month: 1,
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, settings):
        yield


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_uses_native_operators_and_expected_shuffle_count(
    spark, sample_inputs, query
):
    plan = plan_of(query(spark, sample_inputs))
    assert not re.search("Python|Cartesian|Broadcast", plan)
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[query]


def test_request_date_filters_are_pushed_down_to_scan(spark, sample_inputs):
    events_df = WEB_EVENTS.read(spark, sample_inputs)
    day = date(2023, 1, 8)
    plan = plan_of(requests.daily_hits(requests.hits(events_df, day, day)))
    assert (
        "GreaterThanOrEqual(event_time,2023-01-08), LessThan(event_time,2023-01-09)"
        in plan
    )
    assert "ReadSchema: struct<user_id:bigint,event_time:string>" in plan
    assert "LessThan(received_at,2023-01-09T00:00)" in plan_of(
        requests.get_undated_requests(events_df, day, day)
    )


def test_reports_prune_irrelevant_tie_breaker_columns(spark, sample_inputs):
    assert "plus_minus" not in plan_of(facts.absence_rate(spark, sample_inputs))
    appearances_df = box_scores.build_appearances(
        GAME_DETAILS.read(spark, sample_inputs)
    )
    assert "comment_text" not in plan_of(appearances_df)
    assert "comment_text" not in plan_of(
        graph.player_neighbor_report(spark, sample_inputs)
    )


def test_snapshot_lookup_uses_partition_pruning(spark, sample_inputs):
    plan = plan_of(players.players_snapshot_at(spark, sample_inputs))
    assert re.search(r"PartitionFilters: \[[^\]]*current_season#\d+ = 2001", plan)


def test_player_pairs_reuse_materialized_appearances(spark, sample_inputs):
    plan = plan_of(graph.named_player_pairs(spark, sample_inputs))
    assert GAME_DETAILS.file_name not in plan
    assert plan.count("Exchange") == 6


def test_sketch_queries_prune_unused_columns(spark, sample_inputs):
    assert "url" not in plan_of(activity.approx_heavy_users(spark, sample_inputs))
    assert "player_name" not in plan_of(
        audits.approx_grain_profile(spark, sample_inputs)
    )
