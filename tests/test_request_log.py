"""Test the typed request log's contents and predicate pushdown in daily loads."""

from datetime import date

import pytest
from tallyhouse.jobs import request_log
from tallyhouse.plans.requests import REQUEST_LOG, REQUEST_LOG_QUARANTINE
from tallyhouse.queries.activity_sql import TIMESTAMPED_REQUESTS
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.tables import Table
from tests.builders import configured, make_request
from tests.comparison import assert_matches_sql, plan_of
from tests.test_streaming import INVALID_TIMESTAMP_REQUESTS

LOGGED_REQUESTS = f"""
SELECT user_id, event_ts, url, received_at, event_ts::DATE AS event_date
FROM ({TIMESTAMPED_REQUESTS}) WHERE event_ts IS NOT NULL"""


def make_january_date(day):
    return date(2023, 1, day)


@pytest.fixture
def events(spark, awkward_inputs):
    return WEB_EVENTS.read(spark, awkward_inputs)


def test_load_logs_or_quarantines_every_request_in_single_scan(
    spark, warehouse, events, awkward_inputs, written
):
    request_log.load(warehouse, events)
    request_log.load_days(warehouse, events, make_january_date(2), make_january_date(8))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        full_load_plan, date_range_plan = map(plan_of, written)
    assert full_load_plan.count("FileScan") == date_range_plan.count("FileScan") == 1
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(event_time,2023-01-02)"
        in date_range_plan
    )
    assert_matches_sql(
        warehouse.table(REQUEST_LOG).read(), LOGGED_REQUESTS, awkward_inputs
    )
    quarantined_df = (
        warehouse.table(REQUEST_LOG_QUARANTINE).read().drop("received_date")
    )
    assert_matches_sql(quarantined_df, INVALID_TIMESTAMP_REQUESTS, awkward_inputs)
