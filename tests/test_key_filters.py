"""Tests that prefiltering by batch keys keeps all matches and shuffles scale with batch size."""

from datetime import date

import pytest
from tallyhouse.operators.constraints import key_violations, upsert
from tallyhouse.operators.key_filters import (
    prefilter_by_keys,
    split,
    semi_join_on_keys,
    anti_join_on_keys,
)
from tallyhouse.plans import requests
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.scratch import materialize
from tests.builders import configured, create_df
from tests.comparison import (
    plan_of,
    collect_sorted_rows,
    count_scanned_rows,
    shuffled_rows,
)

KEY = ["owner", "item"]
STORED_ROWS = 200_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def keys(spark, step):
    """Return every ``step``-th stored key. Keys are hashed so min/max pruning has no effect."""
    ids_df = spark.range(0, STORED_ROWS, step, 4)
    return ids_df.selectExpr(
        "xxhash64(id div 100) AS owner", "string(hash(id)) AS item"
    )


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(keys(spark, 1))


@pytest.mark.parametrize("batch_rows", [1_000, 10_000])
def test_key_check_shuffle_scales_with_batch_size(spark, stored, batch_rows):
    violations_df = key_violations(keys(spark, STORED_ROWS // batch_rows), KEY, stored)
    assert (
        2 * batch_rows
        <= shuffled_rows(violations_df)
        < 2 * batch_rows + STORED_ROWS / 100
    )
    assert violations_df.filter("is_stored").count() == batch_rows


def test_semi_join_prefilters_before_shuffle(spark, stored):
    assert (
        shuffled_rows(semi_join_on_keys(stored, keys(spark, 200), KEY))
        < 3_000 + STORED_ROWS / 100
    )


def test_upsert_does_not_shuffle_unmatched_target_rows(spark, stored):
    target_df = stored.selectExpr("*", "0 AS n")
    source_df = keys(spark, 200).selectExpr("*", "1 AS n")
    totals_df = upsert(target_df, source_df, KEY).selectExpr("count(*)", "sum(n)")
    assert shuffled_rows(totals_df) < 3 * 1_000 + STORED_ROWS / 100
    assert collect_sorted_rows(totals_df) == [(STORED_ROWS, 1_000)]


def test_late_arriving_hits_shuffle_only_affected_arrays(spark, sample_inputs):
    daily_df = requests.daily_hits(requests.hits(WEB_EVENTS.read(spark, sample_inputs)))
    arrays_df = materialize(requests.hit_arrays(daily_df))
    late_df = materialize(daily_df.filter("pmod(hash(user_id, date_current), 200) = 0"))
    restatements_df = requests.compute_restatements(arrays_df, late_df)
    assert (
        shuffled_rows(restatements_df) < 2.2 * late_df.count() < arrays_df.count() / 4
    )
    assert restatements_df.filter("new_hits = 2 * old_hits").count() == late_df.count()


def test_large_key_set_falls_back_to_leading_column_or_no_filter(stored):
    batch_df = stored.filter("pmod(owner, 10) = 0")
    candidates_df, unmatched_df = split(stored, batch_df, KEY, most_blocks=8)
    assert candidates_df.count() + unmatched_df.count() == STORED_ROWS
    assert batch_df.count() <= candidates_df.count() < 1.2 * batch_df.count()
    unfiltered_df, _ = split(stored, batch_df, KEY, most_blocks=1)
    assert "Broadcast" not in plan_of(unfiltered_df)
    assert (
        batch_df.exceptAll(candidates_df).isEmpty()
        and batch_df.exceptAll(unfiltered_df).isEmpty()
    )


def test_files_outside_batch_key_range_are_skipped(spark):
    sorted_df = materialize(spark.range(0, 8_000, numPartitions=8))
    assert (
        count_scanned_rows(
            prefilter_by_keys(sorted_df, spark.range(2_100, 2_200), ["id"])
        )
        == 1_000
    )


def test_key_matching_follows_join_semantics_across_types(spark):
    min_date = date(1, 1, 1)
    rows = [
        (9, min_date, 0.0),
        (10, min_date, float("nan")),
        (10, None, 1.0),
        (11, date.max, 1.0),
    ]
    target_df = create_df(spark, "id bigint, day date, weight double", *rows)
    batch_df = create_df(
        spark, "id int, day date, weight float", (9, min_date, -0.0), *rows[1:3] * 2
    )
    assert collect_sorted_rows(
        semi_join_on_keys(target_df, batch_df, target_df.columns), "id"
    ) == [(9,), (10,)]
    assert (
        collect_sorted_rows(anti_join_on_keys(target_df, batch_df, target_df.columns))
        == rows[2:]
    )
    assert (
        collect_sorted_rows(
            semi_join_on_keys(target_df, batch_df.limit(0), target_df.columns)
        )
        == []
    )
