"""Test that nightly runs count each request once by event date and rewrite only affected data."""

from datetime import date, datetime

import pytest

from tallyhouse import cli
from tallyhouse.jobs import nightly, request_log
from tallyhouse.operators.activity import compute_datelist_corrections
from tallyhouse.plans.requests import (
    ARRAY_METRICS,
    REQUEST_LOG_QUARANTINE,
    USERS_CUMULATED,
)
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.tables import Table, Warehouse
from tests.builders import configured, create_df, make_request, write_inputs
from tests.comparison import plan_of, collect_sorted_rows

DATELIST_SCHEMA = "user_id string, dates_active array<date>"
DECEMBER = date(2022, 12, 1)
NEW_YEARS_EVE = date(2022, 12, 31)


def make_january_dates(*days):
    return [date(2023, 1, day) for day in days]


FIRST, SECOND, THIRD = make_january_dates(1, 2, 3)


def hit(user_id, event_date, received_date):
    received_at = datetime.fromisoformat(f"{received_date} 13:00:00")
    return make_request(user_id, f"{event_date} 12:00:00") | {
        "received_at": received_at
    }


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    on_time = [hit(1, DECEMBER, DECEMBER), hit(1, FIRST, FIRST), hit(1, SECOND, SECOND)]
    late = [hit(1, FIRST, SECOND), hit(2, NEW_YEARS_EVE, SECOND), hit(2, SECOND, THIRD)]
    early = hit(3, THIRD, FIRST)
    undated = {"user_id": 4, "received_at": datetime(2023, 1, 2)}
    rows_by_source = {WEB_EVENTS.name: [*on_time, *late, early, undated]}
    return write_inputs(tmp_path_factory.mktemp("raw"), rows_by_source)


def test_datelist_corrections_start_at_earliest_new_date(spark):
    stored_df = create_df(
        spark,
        DATELIST_SCHEMA,
        ("a", make_january_dates(1, 4)),
        ("b", make_january_dates(2)),
        ("c", make_january_dates(1)),
    )
    incoming_df = create_df(
        spark,
        DATELIST_SCHEMA,
        ("a", make_january_dates(1, 3)),
        ("b", make_january_dates(2)),
        ("d", make_january_dates(2, 9)),
    )
    assert collect_sorted_rows(
        compute_datelist_corrections(
            stored_df, incoming_df, make_january_dates(1, 3, 4)
        )
    ) == [
        ("a", make_january_dates(1, 3), THIRD),
        ("a", make_january_dates(1, 3, 4), *make_january_dates(4)),
        ("d", make_january_dates(2), THIRD),
        ("d", make_january_dates(2), *make_january_dates(4)),
    ]


def test_interrupted_and_repeated_runs_count_requests_exactly_once(
    warehouse, raw, monkeypatch
):
    def run_job(job, day):
        path_args = f"--input {raw} --warehouse {warehouse.folder.path}"
        return cli.main(f"load {job} {path_args} --day {day}".split())

    def publish_or_fail(table, staged_write, **progress):
        if (table.spec, progress.get("night")) == failure_point:
            raise InterruptedError
        original_publish(table, staged_write, **progress)

    original_publish = Table.publish
    assert run_job("nightly-start", FIRST) == 0
    for failure_point in [(USERS_CUMULATED, str(SECOND)), (ARRAY_METRICS, str(THIRD))]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "publish", publish_or_fail)
            run_job("nightly", failure_point[1])
    assert run_job("nightly", THIRD) == run_job("nightly", THIRD) == 0
    assert collect_sorted_rows(
        warehouse.table(ARRAY_METRICS).read().drop("metric_name")
    ) == [
        (1, DECEMBER, [1] + [0] * 30),
        (1, FIRST, [2, 1, 0]),
        (2, DECEMBER, [0] * 30 + [1]),
        (2, FIRST, [0, 1, 0]),
        (3, FIRST, [0, 0, 1]),
    ]
    datelists_df = warehouse.table(USERS_CUMULATED).read().filter("user_id != '1'")
    assert collect_sorted_rows(
        datelists_df, "user_id", "date_current", "dates_active"
    ) == [
        ("2", FIRST, [NEW_YEARS_EVE]),
        ("2", SECOND, [NEW_YEARS_EVE, SECOND]),
        ("2", THIRD, [NEW_YEARS_EVE, SECOND]),
        ("3", THIRD, [THIRD]),
    ]
    assert collect_sorted_rows(
        warehouse.table(REQUEST_LOG_QUARANTINE).read(), "user_id"
    ) == [(4,)]


def test_run_with_late_hits_scans_once_and_preserves_bucketing(
    spark, raw, tmp_path, written
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    events_df = WEB_EVENTS.read(spark, raw)
    nightly.start(warehouse, events_df, NEW_YEARS_EVE)
    nightly.run(warehouse, events_df, FIRST)
    december_files = set(
        warehouse.table(ARRAY_METRICS).read([f"{DECEMBER}_site_hits"]).inputFiles()
    )
    written.clear()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nightly.run(warehouse, events_df, SECOND)
        join_plans = [
            plan for plan in map(plan_of, written) if "FullOuter, BuildRight" in plan
        ]
    assert sum(WEB_EVENTS.file_name in "".join(df.inputFiles()) for df in written) == 1
    assert len(join_plans) == 2
    for plan in join_plans:
        assert "Sort " not in plan and "Exchange" not in plan.partition("FileScan")[0]
    assert warehouse.table(USERS_CUMULATED).is_bucketed(SECOND)
    assert warehouse.table(ARRAY_METRICS).is_bucketed(f"{FIRST}_site_hits")
    assert december_files < set(warehouse.table(ARRAY_METRICS).read().inputFiles())
    scanned_partitions = {
        file.split("/")[-2]
        for file in request_log.read_hits_due(warehouse, SECOND).inputFiles()
    }
    assert scanned_partitions == {
        f"event_date={day}" for day in (NEW_YEARS_EVE, FIRST, SECOND)
    }
