"""Test that streaming jobs keep exactly-once semantics when interrupted mid-batch."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tallyhouse.plans.facts import FACTS
from tallyhouse.plans.graph import VERTICES
from tallyhouse.plans.players import PLAYERS_SCD
from tallyhouse.plans.requests import ARRAY_METRICS, hit_arrays
from tallyhouse.queries import (
    dimensions_sql,
    facts_sql,
    graph_sql,
    metrics_sql,
    streams_sql,
)
from tallyhouse.queries.activity_sql import HITS_CTE, TIMESTAMPED_REQUESTS
from tallyhouse.sources.inputs import (
    GAME_DETAILS,
    GAMES,
    PLAYER_SEASONS,
    WEB_EVENTS,
)
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import box_scores, players, requests
from tallyhouse.streaming.batches import MicroBatch
from tests.builders import write_inbox_file, create_input_df, make_request
from tests.comparison import assert_matches_sql

LATE_REQUESTS = f"""
WITH {HITS_CTE} SELECT * EXCLUDE (event_ts, day) FROM hits WHERE received_at::DATE > day + 1"""

INVALID_TIMESTAMP_REQUESTS = f"""
SELECT * EXCLUDE (event_ts), if(event_time IS NULL, 'missing_time', 'invalid_time') AS reason
FROM ({TIMESTAMPED_REQUESTS}) WHERE event_ts IS NULL"""

STORED_DATELISTS = f"SELECT user_id, dates_active FROM ({streams_sql.LATEST_DATELISTS})"

# Job name -> (job function, input sources, output tables paired with their reference SQL).
JOBS = {
    "daily_hits": (
        requests.daily_hits,
        [WEB_EVENTS],
        [(requests.DAILY_HITS, metrics_sql.DAILY_HITS)],
    ),
    "user_datelists": (
        requests.user_datelists,
        [WEB_EVENTS],
        [(requests.USER_DATELISTS, STORED_DATELISTS)],
    ),
    "hit_arrays": (
        requests.hit_arrays,
        [WEB_EVENTS],
        [(ARRAY_METRICS, streams_sql.HIT_ARRAYS_TO_LAST_HIT)],
    ),
    "daily_active_users": (
        requests.daily_active_users,
        [WEB_EVENTS],
        [
            (requests.DAILY_ACTIVE_USERS, streams_sql.ON_TIME_ACTIVE_USERS),
            (requests.LATE_REQUESTS, LATE_REQUESTS),
        ],
    ),
    "distinct_requests": (
        requests.distinct_requests,
        [WEB_EVENTS],
        [
            (requests.REQUESTS, streams_sql.DISTINCT_REQUESTS),
            (requests.REQUEST_QUARANTINE, INVALID_TIMESTAMP_REQUESTS),
        ],
    ),
    "fact_table": (
        box_scores.fact_table,
        [GAME_DETAILS, GAMES],
        [(FACTS, facts_sql.GAME_FACTS)],
    ),
    "player_vertices": (
        box_scores.player_vertices,
        [GAME_DETAILS],
        [
            (
                VERTICES,
                f"SELECT identifier, type, properties FROM ({graph_sql.PLAYER_VERTICES})",
            )
        ],
    ),
    "state_dimension": (
        partial(players.state_dimension, as_of=2022),
        [PLAYER_SEASONS],
        [(PLAYERS_SCD, dimensions_sql.STATE_INTERVALS)],
    ),
}


class CrashingWriter:
    """Stream writer wrapper that crashes and restarts after each table's first publish in a run."""

    def __init__(self, writer, monkeypatch):
        self.writer = writer
        self.crashes = 0
        self.published = set()
        original_publish = Table.publish

        def publish_and_crash(table, staged_write, **progress):
            original_publish(table, staged_write, **progress)
            if table.spec.name not in self.published:
                self.published.add(table.spec.name)
                raise InterruptedError("injected stop")

        monkeypatch.setattr(Table, "publish", publish_and_crash)

    def run(self):
        self.published.clear()
        while True:
            try:
                return self.writer.trigger(availableNow=True).start().awaitTermination()
            except StreamingQueryException as error:
                if "injected stop" not in str(error):
                    raise
                self.crashes += 1


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_after_each_table_publish(
    spark, warehouse, awkward_inputs, tmp_path, monkeypatch, name
):
    job, sources, expected_tables = JOBS[name]
    for source in sources:
        (tmp_path / source.file_name).mkdir()
    streams = (source.stream(spark, str(tmp_path)) for source in sources)
    writer = CrashingWriter(job(warehouse, *streams), monkeypatch)
    for part in range(2):
        for source in sources:
            write_inbox_file(awkward_inputs, tmp_path, source, part, 2)
        writer.run()
    assert writer.crashes >= 2
    for spec, sql in expected_tables:
        assert_matches_sql(warehouse.table(spec).read(), sql, awkward_inputs)


def test_file_stream_reads_in_place_with_configured_batch_size(
    spark, warehouse, awkward_inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(box_scores, "_BATCHES_PER_SWEEP", 2)
    for part in range(4):
        for source in (GAME_DETAILS, GAMES):
            write_inbox_file(awkward_inputs, tmp_path, source, part, 4)
    streams = (
        source.stream(spark, str(tmp_path), 1) for source in (GAME_DETAILS, GAMES)
    )
    query = (
        box_scores.fact_table(warehouse, *streams).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert_matches_sql(
        warehouse.table(FACTS).read(), facts_sql.GAME_FACTS, awkward_inputs
    )
    unmatched_sql = (
        "FROM game_details ANTI JOIN games USING (game_id) WHERE game_id IS NOT NULL"
    )
    assert_matches_sql(
        warehouse.table(box_scores.PENDING_LINES).read(), unmatched_sql, awkward_inputs
    )


def union_lines_and_headers(details_df, games_df):
    lines_df, headers_df = (
        df.select(F.struct("*").alias("line")) for df in (details_df, games_df)
    )
    return lines_df.unionByName(headers_df.toDF("header"), allowMissingColumns=True)


def users_and_days(read):
    return requests._select_user_days(read(WEB_EVENTS))


def all_lines_and_headers(read):
    return union_lines_and_headers(read(GAME_DETAILS), read(GAMES))


def season_rows(read):
    return read(PLAYER_SEASONS).select(
        "player_name", "season", "gp", "pts", "reb", "ast"
    )


@pytest.mark.parametrize(
    ("apply", "select"),
    [
        (requests.add_active_dates, users_and_days),
        (requests.add_to_hit_arrays, users_and_days),
        (box_scores.upsert_facts, all_lines_and_headers),
        (box_scores.add_to_player_vertices, lambda read: read(GAME_DETAILS)),
        (partial(players.restate_players, as_of=2022), season_rows),
    ],
)
def test_single_row_batch_has_low_write_amplification(
    spark, warehouse, sample_inputs, apply, select
):
    def count_stored_rows():
        files = Path(warehouse.folder.path).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    game_id = GAMES.read(spark, sample_inputs).dropna().first().game_id
    rows_by_source = {
        WEB_EVENTS.name: [make_request(1, "2023-01-05 10:00:00")],
        GAME_DETAILS.name: [{"game_id": game_id, "team_id": 1, "player_id": 1}],
        PLAYER_SEASONS.name: [{"player_name": "Ada", "season": 2020}],
    }
    apply(
        warehouse,
        MicroBatch(select(lambda source: source.read(spark, sample_inputs)), "s", 0),
    )
    initial_count = count_stored_rows()
    single_row_df = select(
        lambda source: create_input_df(
            spark, source, rows_by_source.get(source.name, [])
        )
    )
    apply(warehouse, MicroBatch(single_row_df, "s", 1))
    assert initial_count > 500 and 1 <= count_stored_rows() - initial_count <= 3
