"""Tests for the CLI, run in-process with the shared test SparkSession."""

import inspect

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.queries import audits_sql, metrics_sql, players_sql
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("job", [*cli.LOADS.values(), *cli.STREAMS.values()])
def test_job_arguments_match_function_signature(job):
    param_types = [
        param.annotation
        for param in inspect.signature(job.function).parameters.values()
    ]
    assert param_types[: len(job.inputs) + 1] == [
        "Warehouse",
        *["DataFrame"] * len(job.inputs),
    ]
    inspect.signature(job.function).bind("warehouse", *job.inputs, *job.options)


@pytest.mark.parametrize("command", ["", "load", "stream", "query"])
def test_help_lists_choices(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert len(capsys.readouterr().out.splitlines()) > 10


def test_loaded_table_can_be_exported(spark, run, awkward_inputs, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "players"
    path_args = f"--input {awkward_inputs} --warehouse {warehouse_dir}"
    assert run(f"load players-bootstrap {path_args} --season 2000") == 0
    assert run(f"load players {path_args} --season 2001 --buckets 2") == 0
    assert run(f"table players --warehouse {warehouse_dir} --output {output_dir}") == 0
    exported_df = spark.read.parquet(str(output_dir))
    expected_sql = f"{players_sql.EARLY_SNAPSHOTS} WHERE current_season >= 2000"
    assert_matches_sql(exported_df, expected_sql, awkward_inputs)


def test_load_without_previous_snapshot_reports_error(
    run, awkward_inputs, tmp_path, capsys
):
    assert (
        run(
            f"load players --input {awkward_inputs} --warehouse {tmp_path} --season 2001"
        )
        == 1
    )
    assert "players has no finished snapshot of 2000" in capsys.readouterr().err


def test_query_writes_result_to_output_dir(spark, run, awkward_inputs, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        run(
            f"query duplicate_detail_keys --input {awkward_inputs} --output {output_dir}"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), audits_sql.DUPLICATE_LINE_KEYS, awkward_inputs
    )


def test_stream_processes_new_files_since_last_run(
    run, warehouse, awkward_inputs, tmp_path
):
    events = pq.read_table(f"{awkward_inputs}/web_events.parquet")
    input_dir = tmp_path / "inbox"
    (input_dir / "web_events.parquet").mkdir(parents=True)
    for name, batch in {"first": events[:100], "second": events[100:]}.items():
        pq.write_table(batch, input_dir / "web_events.parquet" / f"{name}.parquet")
        assert (
            run(
                f"stream daily-hits --input {input_dir} --warehouse {warehouse.folder.path}"
            )
            == 0
        )
    stored_df = warehouse.stored_table("daily_hits").read()
    assert_matches_sql(stored_df, metrics_sql.DAILY_HITS, awkward_inputs)


@pytest.mark.parametrize(
    "command", ["query user_daily_hits", "stream daily-hits --warehouse {}/w"]
)
def test_missing_column_fails_instead_of_reading_nulls(
    run, awkward_inputs, tmp_path, capsys, command
):
    events = pq.read_table(f"{awkward_inputs}/web_events.parquet").drop_columns(
        "user_id"
    )
    pq.write_table(events, tmp_path / "web_events.parquet")
    assert run(f"{command.format(tmp_path)} --input {tmp_path}") == 1
    assert "user_id should be bigint but is missing" in capsys.readouterr().err
