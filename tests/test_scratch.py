"""Test that intermediate results are written to shared storage and deleted after use."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.sources.scratch import IterationState, get_checkpoint_folder, temporary
from tests.comparison import get_input_files, collect_sorted_rows


def test_temporary_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark):
    with temporary(spark.range(3), total=F.sum("id")) as (df, metrics):
        files = get_input_files(df)
        assert metrics == {"total": 3}
        assert all(
            file.is_relative_to(get_checkpoint_folder(spark).path) for file in files
        )
    assert get_checkpoint_folder(spark).path == spark.conf.get("spark.checkpoint.dir")
    assert not any(file.exists() for file in files)


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = IterationState(spark.range(3))
    state.advance(state.rows)
    previous_files = get_input_files(state.rows)
    state.advance(state.rows.filter("id > 0"))
    assert collect_sorted_rows(state.rows) == [(1,), (2,)]
    assert not any(file.exists() for file in previous_files)


def make_session_without_checkpoint_folder(master):
    session = Mock()
    context = session.sparkContext
    get_checkpoint_dir = session.sparkContext.getCheckpointDir
    context.master = master
    session.conf.get.return_value = get_checkpoint_dir.return_value = None
    context.setCheckpointDir = lambda path: get_checkpoint_dir.configure_mock(
        return_value=path
    )
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_folder(master):
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session_without_checkpoint_folder(master))


def test_local_session_creates_and_reuses_checkpoint_folder():
    session = make_session_without_checkpoint_folder("local[2]")
    folder = get_checkpoint_folder(session).path
    assert Path(folder).is_dir()
    assert get_checkpoint_folder(session).path == folder
