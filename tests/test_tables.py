"""Tests for warehouse table writes, including isolation of failed and unpublished loads."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    ConstraintViolationError,
    MissingState,
    SchemaMismatchError,
)
from tallyhouse.functions.columns import to_ddl
from tallyhouse.sources import tables
from tallyhouse.sources.tables import TOMBSTONE_COLUMN, TableSpec, Warehouse
from tests.builders import configured, inject_task_failure, create_df
from tests.comparison import (
    get_input_files,
    plan_of,
    collect_sorted_rows,
    shuffled_rows,
)

SPEC = TableSpec(
    "things",
    {"id": "int", "year": "int", "kind": "string"},
    key=("id",),
    labels={"kind": ("a", "b")},
    partition_by="year",
)
STORED_ROWS = [(1, None, "a"), (2, 2001, "a"), (3, 2002, None)]


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, to_ddl(SPEC.columns), *rows)


@pytest.fixture
def table(warehouse, things):
    populated_table = warehouse.table(SPEC)
    populated_table.replace_table(things(*STORED_ROWS), stage="first")
    return populated_table


def test_new_table_is_empty_with_declared_schema(warehouse):
    empty_df = warehouse.table(SPEC).read()
    assert (dict(empty_df.dtypes), empty_df.count()) == (SPEC.columns, 0)


def test_snapshot_reads_only_requested_partition(table):
    assert collect_sorted_rows(table.snapshot(None)) == [(1, None, "a")]
    assert all("year=2001" in path for path in table.snapshot(2001).inputFiles())
    with pytest.raises(MissingState):
        table.snapshot(1999)


def test_write_snapshot_can_overwrite_its_source_partition(table):
    table.write_snapshot(
        table.snapshot(2001).withColumn("kind", F.lit("b")), 2001, step=2
    )
    assert collect_sorted_rows(table.read()) == [
        (1, None, "a"),
        (2, 2001, "b"),
        (3, 2002, None),
    ]
    assert (table.progress("stage"), table.progress("step")) == ("first", 2)


def test_empty_write_clears_partitions_and_marks_them_complete(table, things):
    table.write_partitions(things(), [2002, 2003])
    assert collect_sorted_rows(table.read()) == STORED_ROWS[:2]
    assert set(table.partitions()) == {None, 2001, 2002, 2003}


def test_append_rejects_existing_keys(table, things):
    table.append(things((4, 2001, "b")))
    with pytest.raises(ConstraintViolationError, match="is_stored=True"):
        table.append(things((4, 2001, "b")))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (4, 2001, "b")]


def test_compaction_rewrites_only_fragmented_partitions(table, things):
    table.append(things((4, 2001, "b")))
    original_files = table.snapshot(2002).inputFiles()
    table.compact()
    assert len(table.snapshot(2001).inputFiles()) == 1
    assert table.snapshot(2002).inputFiles() == original_files
    assert (collect_sorted_rows(table.read()), table.progress("stage")) == (
        [*STORED_ROWS, (4, 2001, "b")],
        "first",
    )


def test_read_returns_latest_revision_before_and_after_compaction(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_REVISIONS", 3)
    table = warehouse.table(replace(SPEC, revised_by=("id",), internal={"note": "int"}))
    table.replace_table(things(*STORED_ROWS, (4, 2001, "a")))
    for note, kind in enumerate(["b", None, "b"]):
        table.revise(things((4, 2001, kind)).withColumn("note", F.lit(note)))
        assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (4, 2001, kind)]
    assert len(table.snapshot(2001).inputFiles()) == 1
    assert collect_sorted_rows(table.read([2001], internal=True), "id", "note") == [
        (2, None),
        (4, 2),
    ]


def test_moving_row_between_partitions_does_not_shuffle_unchanged_rows(
    spark, warehouse, things, monkeypatch
):
    table = warehouse.table(
        replace(SPEC, revised_by=("id",), internal={TOMBSTONE_COLUMN: "boolean"})
    )
    unchanged_rows = [(row_id, 2001, "a") for row_id in range(10, 5_000)]
    table.replace_table(things(*STORED_ROWS, *unchanged_rows))
    table.revise(things((1, 2003, "b")), removed=things(*STORED_ROWS[:2]))
    assert collect_sorted_rows(table.read()) == [
        (1, 2003, "b"),
        STORED_ROWS[2],
        *unchanged_rows,
    ]
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled_rows(table.read()) < 50
        table.append(things((2, 2002, "b")))
        assert collect_sorted_rows(table.read()) == [
            (1, 2003, "b"),
            (2, 2002, "b"),
            STORED_ROWS[2],
            *unchanged_rows,
        ]


def test_direct_parquet_read_of_table_directory_fails(spark, warehouse, things):
    warehouse.table(SPEC).stage(things(*STORED_ROWS))
    for reader in (spark.read, spark.read.schema(to_ddl(SPEC.columns))):
        with pytest.raises(Exception, match="read-through-tallyhouse"):
            reader.parquet((warehouse.folder / SPEC.name).path).collect()


def test_read_reflects_changes_published_by_another_run(warehouse, table, things):
    Warehouse(warehouse.spark, warehouse.folder.path).table(SPEC).replace_table(
        things()
    )
    assert collect_sorted_rows(table.read()) == []


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(None, 2001, "a")], "has_null=True"),
        ([(5, 2001, "a"), (5, 2001, "b")], "is_repeated=True"),
        ([(3, 2001, "a")], "is_stored=True"),
        ([(5, 2001, "A")], "undeclared labels"),
        ([(5, 2002, "a")], "other partitions"),
    ],
)
def test_constraint_violation_rolls_back_load(table, things, rows, complaint):
    with pytest.raises(ConstraintViolationError, match=complaint):
        table.write_snapshot(things(*rows), 2001, stage="second")
    assert (collect_sorted_rows(table.read()), table.progress("stage")) == (
        STORED_ROWS,
        "first",
    )
    assert table.unused_folders() == []


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(Exception, match="injected failure"):
        table.replace_table(inject_task_failure(table.read(), "kind", F.col("id") == 3))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_staged_load_is_invisible_until_published(table, things):
    staged_load = table.stage(things((4, 2003, "a")), [2003])
    assert (collect_sorted_rows(table.read()), len(table.unused_folders())) == (
        STORED_ROWS,
        1,
    )
    table.publish(staged_load)
    assert (collect_sorted_rows(table.read([2003])), table.unused_folders()) == (
        [(4, 2003, "a")],
        [],
    )


def test_discard_superseded_deletes_only_files_written_by_current_run(
    warehouse, table, things
):
    later_run = Warehouse(warehouse.spark, warehouse.folder.path)
    [previous_run_dir] = {
        str(file.parent) for file in get_input_files(table.snapshot(2001))
    }
    for kind in "ab":
        later_run.table(SPEC).write_snapshot(things((2, 2001, kind)), 2001)
    assert len(table.unused_folders()) == 2
    later_run.discard_superseded()
    assert table.unused_folders() == [previous_run_dir]
    assert collect_sorted_rows(table.read()) == [
        (1, None, "a"),
        (2, 2001, "b"),
        (3, 2002, None),
    ]


def test_publish_rejects_stale_load_after_concurrent_write(table, things):
    stale_load = table.stage(things((4, 2003, "a")), [2003])
    table.write_snapshot(things((5, 2004, "a")), 2004)
    with pytest.raises(FileExistsError):
        table.publish(stale_load)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (5, 2004, "a")]


def test_read_with_old_spec_fails_after_schema_change(warehouse, table):
    evolved_table = warehouse.table(
        replace(SPEC, columns={**SPEC.columns, "size": "int"})
    )
    evolved_table.replace_table(table.read().withColumn("size", F.col("id")))
    assert warehouse.stored_table(SPEC.name).read().columns == [
        "id",
        "year",
        "kind",
        "size",
    ]
    assert evolved_table.progress("stage") is None
    with pytest.raises(SchemaMismatchError):
        table.read()


def test_partition_values_support_special_characters(spark, warehouse):
    spec = TableSpec("notes", {"n": "int", "batch": "string"}, partition_by="batch")
    table = warehouse.table(spec)
    partitions = ["007", "a/b=c", "2023-01-01 10:00", "50% [x]*", "{y}"]
    table.write_partitions(
        create_df(spark, "n int, batch string", *enumerate(partitions)), partitions
    )
    assert collect_sorted_rows(table.read(partitions)) == list(enumerate(partitions))


def test_stage_with_stages_both_tables_or_neither(spark, warehouse, table):
    notes_table = warehouse.table(
        TableSpec("notes", {"note": "string", "of": "int"}, partition_by="of")
    )
    schema = "table_name string, id int, year int, kind string, note string, of int"
    rows = [("things", 7, 2001, "b", "lost", 1), ("notes", 8, 1, "a", "kept", None)]
    unlabelled_table = warehouse.table(replace(SPEC, labels={}))
    for invalid_row, expected_error in (
        (rows[0], "is_repeated=True"),
        (("other", *rows[0][1:]), "none of the"),
    ):
        with pytest.raises(Exception, match=expected_error):
            unlabelled_table.stage_with(
                [notes_table],
                create_df(spark, schema, *rows, invalid_row),
                [None, 2001],
            )
        assert table.unused_folders() == notes_table.unused_folders() == []
    staged_loads = unlabelled_table.stage_with(
        [notes_table], create_df(spark, schema, *rows), [None, 2001]
    )
    for target_table, staged_load in zip(
        [notes_table, table], staged_loads, strict=True
    ):
        target_table.publish(staged_load)
    assert collect_sorted_rows(notes_table.read()) == [("kept", None)]
    assert collect_sorted_rows(table.read()) == [(3, 2002, None), (7, 2001, "b")]


def test_read_skips_window_ranking_for_single_revision(spark, warehouse):
    table = warehouse.table(
        TableSpec("scores", {"id": "int", "pts": "int"}, revised_by=("id",))
    )
    table.replace_table(create_df(spark, "id int, pts int", (1, 10), (2, 20)))
    table.revise(create_df(spark, "id int, pts int", (2, 21), (3, 30)))
    assert "Window" not in plan_of(table.read())
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (3, 30)]
    table.revise(create_df(spark, "id int, pts int", (2, 22)))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 22), (3, 30)]
