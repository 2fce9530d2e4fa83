"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import sketches
from tallyhouse.plans.box_scores import CANDIDATE_KEYS
from tallyhouse.queries import activity, activity_sql, audits, metrics_sql
from tests.comparison import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_inputs", "awkward_inputs", "empty_inputs"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def test_active_user_estimates_are_within_five_percent(spark, folder):
    expected = sorted(run_reference_query(folder, activity_sql.ACTIVE_USERS))
    actual = collect_sorted_rows(activity.approx_active_users(spark, folder))
    for (day, *estimates), (expected_day, *counts, _) in zip(
        actual, expected, strict=True
    ):
        assert (day, estimates) == (expected_day, pytest.approx(counts, rel=0.05))


def test_user_estimates_above_sketch_capacity_ignore_duplicates_and_partitioning(spark):
    events_df = spark.range(200_000).selectExpr(
        "id", "date'2023-01-01' + int(id % 2) AS day"
    )

    def estimate_weekly_users(df):
        daily_sketches_df = sketches.build_daily_sketches(df, "id", "day")
        return collect_sorted_rows(
            sketches.estimate_active_users(daily_sketches_df, {"weekly": 7})
        )

    assert estimate_weekly_users(events_df) == estimate_weekly_users(
        events_df.union(events_df).repartition(7)
    )
    assert [
        num_users for _, num_users in estimate_weekly_users(events_df)
    ] == pytest.approx([100_000, 200_000], rel=0.05)


def test_quantiles_are_observed_counts_within_rank_error(spark, folder):
    hits_by_day = defaultdict(list)
    for _, day, hits in run_reference_query(folder, metrics_sql.DAILY_HITS):
        hits_by_day[day].append(hits)
    actual = collect_sorted_rows(activity.approx_daily_hit_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(hits_by_day[day])) for day in sorted(hits_by_day)
    ]
    for day, num_users, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * num_users)
            max_rank = math.ceil((quantile + 0.002) * num_users)
            assert estimate in sorted(hits_by_day[day])[max(min_rank - 1, 0) : max_rank]


def test_heavy_users_include_heavy_hitters_and_exclude_infrequent_users(spark, folder):
    hits, monthly_totals = Counter(), Counter()
    for user_id, day, count in run_reference_query(folder, metrics_sql.DAILY_HITS):
        hits[day.replace(day=1), user_id] += count
        monthly_totals[day.replace(day=1)] += count
    actual = collect_sorted_rows(activity.approx_heavy_users(spark, folder))
    heavy_hitters = {
        key for key, count in hits.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for month, user_id, estimate, total in actual:
        assert total == monthly_totals[month]
        assert hits[month, user_id] >= 0.004 * total
        assert abs(estimate - hits[month, user_id]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    item = F.when(bucket < 50, -1).when(bucket < 89, -2).otherwise(F.col("id"))
    df = spark.range(1_000_000, numPartitions=4).select(
        F.lit(0).alias("key"), item.alias("item")
    )
    result_df = sketches.find_heavy_hitters(
        df, ["key"], "item", share=0.005, error=0.001
    )
    assert collect_sorted_rows(result_df) == [
        (0, -1, pytest.approx(5_000, abs=1_000), 1_000_000)
    ]


def test_key_cardinality_estimates_are_within_five_percent(spark, folder):
    actual = collect_sorted_rows(audits.approx_grain_profile(spark, folder))
    assert [row[0] for row in actual] == sorted(CANDIDATE_KEYS)
    for name, num_rows, null_rows, est_keys in actual:
        keys = run_reference_query(
            folder, f"SELECT {', '.join(CANDIDATE_KEYS[name])} FROM game_details"
        )
        non_null_keys = [key for key in keys if None not in key]
        assert (num_rows, null_rows) == (
            len(non_null_keys),
            len(keys) - len(non_null_keys),
        )
        assert est_keys == pytest.approx(len(set(non_null_keys)), rel=0.05)
