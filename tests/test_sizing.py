"""Test that jobs scale their partition counts with input size without changing results."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from tallyhouse.jobs.reports import StoredReports
from tallyhouse.operators import cumulative, sizing
from tallyhouse.plans.graph import EDGES
from tallyhouse.plans.players import CAREER_LAYOUT, FIRST_SEASON
from tallyhouse.queries import dimensions, players
from tallyhouse.sources import tables
from tallyhouse.sources.inputs import PLAYER_SEASONS
from tests.builders import configured, make_request, write_inputs
from tests.comparison import collect_sorted_rows

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SEASON, DAY = 2022, date(2023, 1, 31)


@pytest.fixture
def widths(monkeypatch):
    """Force tiny tasks and record the shuffle partition count per write (0 for the session default)."""
    partition_counts = []
    original_init = DataFrameWriter.__init__

    def record_partition_count(writer, df):
        partition_counts.append(
            int(df.sparkSession.conf.get(INITIAL_PARTITION_NUM_KEY, None) or 0)
        )
        original_init(writer, df)

    monkeypatch.setattr(sizing, "WIDE_ROWS_PER_TASK", 5)
    monkeypatch.setattr(DataFrameWriter, "__init__", record_partition_count)
    return partition_counts


def test_overlapping_bounded_tasks_contexts_restore_session_config(spark, monkeypatch):
    monkeypatch.setattr(sizing, "WIDE_ROWS_PER_TASK", 10)
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        original_conf = spark.conf.getAll
        large_context, small_context = (
            sizing.bounded_tasks(spark.range(num_rows)) for num_rows in (500, 90)
        )
        large_context.__enter__()
        with pytest.raises(InterruptedError), small_context:
            assert (
                spark.conf.get(INITIAL_PARTITION_NUM_KEY),
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
            ) == ("50", str(16 << 20))
            large_context.__exit__(None, None, None)
            assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "9"
            raise InterruptedError
        assert spark.conf.getAll == original_conf


def test_assign_batches_splits_only_oversized_groups(spark):
    df = spark.range(1_050).selectExpr("id", "int(id < 50) AS home", "1 AS size")
    batches_df = sizing.assign_batches(df, df, ["id"], 100)
    assert batches_df.filter("id < 50").select("batch").distinct().count() == 1
    assert max(size for _, size in batches_df.groupBy("batch").count().collect()) < 150


@pytest.fixture
def debuts(tmp_path, monkeypatch):
    """Return an input folder of 100 players with three snapshots each, sized for six tasks."""
    monkeypatch.setattr(cumulative, "_SNAPSHOT_ROWS_PER_TASK", 500)
    seasons = [
        {"player_name": f"player {number}", "season": 2020} for number in range(100)
    ]
    events = [make_request(user_id, "2023-01-30 12:00:00") for user_id in range(50)]
    return write_inputs(
        tmp_path / "debuts", {"player_seasons": seasons, "web_events": events}
    )


def test_snapshots_are_generated_and_validated_per_partition(
    spark, debuts, monkeypatch
):
    monkeypatch.delattr(tables, "key_violations")
    stored_df = players.players_backfill_load(spark, debuts)
    assert stored_df.count() == 300
    assert len(stored_df.inputFiles()) == 3 * 6


def test_snapshot_written_by_multiple_tasks_is_complete(spark, debuts):
    snapshot_df = players.players_snapshot_at(spark, debuts, 2021)
    assert collect_sorted_rows(snapshot_df, "player_name") == sorted(
        (f"player {n}",) for n in range(100)
    )
    assert snapshot_df.selectExpr("input_file_name()").distinct().count() == 6


@pytest.mark.parametrize("rule", ["greatest", "latest"])
def test_backfill_sizes_partitions_automatically(spark, debuts, rule):
    seasons_df = PLAYER_SEASONS.read(spark, debuts)
    snapshots_df = cumulative.backfill_snapshots(
        seasons_df, CAREER_LAYOUT, FIRST_SEASON, SEASON, rule
    )
    assert snapshots_df.rdd.getNumPartitions() == 6
    assert collect_sorted_rows(snapshots_df, "player_name", "current_season") == sorted(
        (f"player {number}", season)
        for number in range(100)
        for season in (2020, 2021, 2022)
    )


def test_change_streaks_preserve_snapshot_partitioning(spark, debuts):
    streaks_df = dimensions.scd_change_streaks(spark, debuts)
    assert streaks_df.rdd.getNumPartitions() == 6
    assert streaks_df.count() == 300
