"""Warehouse tables on plain Parquet, loaded with the write-audit-publish pattern.

Rows are staged and validated against the table's primary key and enum values before publishing. A
failed or interrupted load is therefore never visible, and a job can read the rows it is replacing.
Job progress is committed atomically with the data. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import (
    ConstraintViolationError,
    MissingState,
    SchemaMismatchError,
)
from tallyhouse.functions.columns import to_ddl
from tallyhouse.operators.constraints import (
    KeyValidator,
    conform_to_schema,
    is_invalid_enum_value,
    key_violations,
    replace_groups,
)
from tallyhouse.operators.key_filters import anti_join_on_keys
from tallyhouse.operators.skew import compute_task_count
from tallyhouse.sources.buckets import BucketSpec
from tallyhouse.sources.folders import Folder, OwnedFolder
from tallyhouse.sources.inputs import Input
from tallyhouse.sources.publications import TableManifest, TableFolder
from tallyhouse.sources.scratch import create_scratch_folder

Partition = int | date | str | None

TOMBSTONE_COLUMN = "is_removed"

# Spark's folder name for a null partition value. Also the manifest key for unpartitioned tables.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PARSERS = {
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "string": str,
}
_MAX_ERROR_EXAMPLES = 5
_MOST_REVISIONS = 32
_INPUT_BYTES_PER_SNAPSHOT_ROW = 200
# Separates the table name from the partition value in folders written for a secondary table.
_SECONDARY_TABLE_MARKER = "~"
# Spark's default limits.
_MAX_BUCKETS = 100_000
_BROADCAST_BYTES = 10 << 20
# A lookup reads one row group, and only the Bloom filters (about ten bits per row) of the others.
_ROWS_PER_ROW_GROUP = 200_000
_BLOOM_FILTER_BYTES = 256 << 10


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, allowed enum values (``labels``) and partition column.

    ``partition_sql`` derives the partition column from the key when it is not in ``columns``.
    ``bucket_by`` is the join key used to build each snapshot from the previous one. ``revised_by``
    is the upsert key for :meth:`Table.revise`. ``internal`` columns hold row metadata for later
    loads; they are hidden from readers, and writers may leave them null. Internal columns listed
    in ``computed`` are set from their SQL expression on every write.
    ``lookup_by`` gets Parquet Bloom filters, so point lookups can skip non-matching row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition_by: str | None = None
    bucket_by: str | None = None
    partition_sql: str | None = None
    revised_by: Sequence[str] = ()
    internal: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    lookup_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """All public and internal columns."""
        return {**self.columns, **self.internal}


def _format_partition_value(value: Partition) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _extract_partition_name(path: str) -> str:
    return unquote(path.rpartition("=")[2])


def _format_bucket_tag(buckets: BucketSpec | None) -> str:
    return f"-{buckets.count}-buckets-" if buckets else "-"


@contextmanager
def _discard_on_failure(*loads: OwnedFolder) -> Iterator[None]:
    try:
        yield
    except Exception:
        for load in loads:
            load.discard()
        raise


def _union_tables(
    rows: DataFrame, host: TableSpec, secondary_specs: Sequence[TableSpec]
) -> DataFrame:
    """Project several tables' rows to one schema and partition column, nulling unused columns."""
    tables_by_column = {}
    column_types = {}
    partition_cases = []
    for spec in (host, *secondary_specs):
        prefix = "" if spec is host else spec.name + _SECONDARY_TABLE_MARKER
        value = f"coalesce(string({spec.partition_by}), '{_NULL_PARTITION}')"
        partition_cases.append(f"WHEN '{spec.name}' THEN '{prefix}' || {value}")
        rows = _add_internal_columns(rows, spec)
        column_types = column_types | spec.stored_columns
        for name in spec.stored_columns:
            if name != spec.partition_by:
                tables_by_column.setdefault(name, []).append(f"'{spec.name}'")
    table_has_column = {
        name: f"table_name IN ({', '.join(tables)})"
        for name, tables in tables_by_column.items()
    }
    return conform_to_schema(
        rows, to_ddl({"table_name": "string", **column_types})
    ).selectExpr(
        *(
            f"if({table_has_column[name]}, {name}, NULL) AS {name}"
            for name in tables_by_column
        ),
        f"""CASE table_name {" ".join(partition_cases)} ELSE raise_error('a row names none of the tables')
        END AS {host.partition_by}""",
    )


def _write_unbucketed(rows: DataFrame, load: OwnedFolder, spec: TableSpec) -> None:
    writer = rows.write.options(**_get_bloom_filter_options(spec))
    writer.parquet(load.path, partitionBy=spec.partition_by, compression="zstd")


def _get_bloom_filter_options(spec: TableSpec) -> dict[str, Any]:
    if spec.lookup_by is None:
        return {}
    return {
        f"parquet.bloom.filter.enabled#{spec.lookup_by}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": _BLOOM_FILTER_BYTES,
        "parquet.block.row.count.limit": _ROWS_PER_ROW_GROUP,
    }


def _add_internal_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    null_defaults = {
        name: f"NULL::{spec.internal[name]}"
        for name in spec.internal.keys() - rows.columns
    }
    new_columns = {
        name: F.expr(sql) for name, sql in (null_defaults | spec.computed).items()
    }
    return rows.withColumns(new_columns) if new_columns else rows


class Table:
    """A warehouse table. Extra keyword arguments to write methods are recorded as job progress."""

    def __init__(
        self, folder: TableFolder, spec: TableSpec, buckets: int | None = None
    ):
        self.spec = spec
        self._folder = folder
        self._buckets = (
            BucketSpec(buckets, spec.bucket_by) if buckets and spec.bucket_by else None
        )

    def read(
        self, partitions: Iterable[Partition] | None = None, internal: bool = False
    ) -> DataFrame:
        """Read the current rows of all or selected partitions. Missing partitions read as empty."""
        folders = self._current().folders
        names = (
            folders
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        return self._rows(
            [folders[name] for name in names if folders.get(name)], internal
        )

    def snapshot(self, partition: Partition) -> DataFrame:
        """Read a single partition, which must already be published."""
        if partition not in self.partitions():
            raise MissingState(
                f"{self.spec.name} has no finished snapshot of {partition}"
            )
        return self.read([partition])

    def is_stored(self) -> bool:
        """Return whether the table has been published with this spec's columns."""
        return self._folder.latest().spec.get("columns") == self.spec.columns

    def is_bucketed(self, partition: Partition) -> bool:
        """Return whether a partition uses the warehouse's bucketing, so joins don't shuffle it."""
        return self._lie_in_buckets(
            self._current().folders.get(_format_partition_value(partition), [])
        )

    def partitions(self) -> list[Partition]:
        """Return the published partitions, including empty ones."""
        return [self._partition(name) for name in sorted(self._current().folders)]

    def progress(self, name: str, default: Any = None) -> Any:
        """Return a progress value recorded by a published load."""
        return self._current().progress.get(name, default)

    def replace_table(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite all rows and progress, regardless of the table's previous schema."""
        self.publish(self.stage(rows), **progress)

    def write_snapshot(
        self, rows: DataFrame, partition: Partition, **progress: Any
    ) -> None:
        """Overwrite one partition with ``rows``, leaving the others unchanged."""
        self.publish(self.stage(rows, [partition]), **progress)

    def write_partitions(
        self, rows: DataFrame, partitions: Iterable[Partition], **progress: Any
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``, leaving the others unchanged."""
        self.publish(self.stage(rows, partitions), **progress)

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append ``rows``. Their keys must not already exist in the table."""
        self.publish(self._add(rows, self._current()), **progress)

    def revise(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        staged: TableManifest | None = None,
        **progress: Any,
    ) -> None:
        """Upsert ``rows``, replacing existing rows with the same partition and ``revised_by`` key.

        This is merge-on-read: only these rows are written, and readers take the latest revision of
        each key. The table is compacted once a partition has too many revisions. A manifest
        ``staged`` for other partitions is published in the same commit.

        If the table has the internal :data:`TOMBSTONE_COLUMN`, rows where it is true are tombstones
        that delete the matching rows. The rows of ``removed`` are also written as tombstones.
        """
        if removed is not None:
            tombstone_flag = F.lit(True).cast(self.spec.internal[TOMBSTONE_COLUMN])
            rows = rows.unionByName(
                removed.withColumn(TOMBSTONE_COLUMN, tombstone_flag),
                allowMissingColumns=True,
            )
        manifest = self._add(rows, staged or self._current(), replacing=True)
        self.publish(manifest, **progress)
        if any(len(paths) > _MOST_REVISIONS for paths in manifest.folders.values()):
            self.compact()

    def compact(self) -> None:
        """Rewrite each partition that spans several folders into a single folder."""
        folders = self._current().folders
        if fragmented := [
            self._partition(name) for name in folders if len(folders[name]) > 1
        ]:
            partition_columns = [
                name for name in self.spec.columns if name == self.spec.partition_by
            ]
            rows = self.read(fragmented, internal=True).hint(
                "rebalance", *partition_columns
            )
            self.write_partitions(rows, fragmented)

    def record_progress(self, **progress: Any) -> None:
        """Record progress without changing any rows."""
        self.publish(self._current(), **progress)

    def stage(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] | None = None,
        joined_to: Partition = None,
        audit: KeyValidator | None = None,
    ) -> TableManifest:
        """Write and validate replacement data for the given partitions, or for the whole table.

        The data is not visible until the returned manifest is published. Rows produced by a join on
        ``bucket_by`` with the bucketed snapshot ``joined_to`` do not need repartitioning.
        An ``audit`` observing the rows validates the key without a separate job over the output.
        """
        base, allowed_partitions = self._without(partitions)
        buckets = (
            self._buckets
            if allowed_partitions and len(allowed_partitions) == 1
            else None
        )
        if buckets and not self.is_bucketed(joined_to):
            rows = rows.repartition(buckets.count, buckets.column)
        return self._add(rows, base, allowed_partitions, buckets, audit=audit)

    def stage_with(
        self,
        secondary_tables: Sequence[Table],
        rows: DataFrame,
        partitions: Sequence[Partition] | None = None,
        appending: bool = False,
    ) -> list[TableManifest]:
        """Like :meth:`stage`, but also stage smaller secondary tables in the same pass.

        Each row is routed by ``table_name`` and has its target table's columns. All tables must be
        partitioned alike and declare no ``labels``. Data is written under this table, and secondary
        tables' folders are then moved out. Returns their manifests, followed by this table's.
        With ``appending``, ``partitions`` are marked complete but no existing rows are replaced.
        """
        tables = {table.spec.name: table for table in (*secondary_tables, self)}
        if any(table.spec.labels or table.spec.computed for table in tables.values()):
            raise ValueError(
                "a table with labels or computed columns must be staged alone"
            )
        bases = {
            name: table._without(partitions, appending)
            for name, table in tables.items()
        }
        loads = {
            name: table._new_load(bases[name][0]) for name, table in tables.items()
        }
        with _discard_on_failure(*loads.values()):
            primary_load = loads[self.spec.name]
            secondary_specs = [table.spec for table in secondary_tables]
            _write_unbucketed(
                _union_tables(rows, self.spec, secondary_specs), primary_load, self.spec
            )
            for folder in primary_load.children():
                name, marker, value = folder.path.rpartition("=")[2].partition(
                    _SECONDARY_TABLE_MARKER
                )
                if marker and name in tables:
                    loads[name].create()
                    folder.move_to(
                        loads[name] / f"{tables[name].spec.partition_by}={value}"
                    )
            return [
                table._admit(loads[name], *bases[name])
                for name, table in tables.items()
            ]

    def changed_by(self, manifest: TableManifest) -> list[Partition]:
        """Return the partitions in a staged manifest whose folders differ from the current ones."""
        current_folders = self._current().folders
        names = (
            name
            for name, paths in manifest.folders.items()
            if paths != current_folders.get(name, [])
        )
        return [self._partition(name) for name in sorted(names)]

    def publish(self, manifest: TableManifest, **progress: Any) -> None:
        """Commit a staged load. Fails if another load has been published since it was staged."""
        spec = asdict(self.spec)
        progress = manifest.progress | progress
        self._folder.publish(
            TableManifest(manifest.number + 1, spec, manifest.folders, progress)
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and unpublished data, for a retention job to expire."""
        referenced_paths = self._folder.latest().paths
        loads = self._folder.loads
        all_paths = loads.names()
        if self.spec.partition_by is not None:
            all_paths = [
                f"{load}/{name}"
                for load in all_paths
                for name in (loads / load).names()
            ]
        return [
            (loads / path).path for path in all_paths if path not in referenced_paths
        ]

    def _without(
        self, partitions: Iterable[Partition] | None, appending: bool = False
    ) -> tuple[TableManifest, set[str] | None]:
        """Return a load's base manifest and the partitions it may write (``None`` for any)."""
        if partitions is None and not appending:
            return TableManifest(self._folder.latest().number), None
        current = self._current()
        empty_partitions = {
            _format_partition_value(value): [] for value in partitions or ()
        }
        if appending:
            return replace(current, folders=empty_partitions | current.folders), None
        return replace(current, folders=current.folders | empty_partitions), set(
            empty_partitions
        )

    def _new_load(
        self, base: TableManifest, buckets: BucketSpec | None = None
    ) -> OwnedFolder:
        return self._folder.new_load(
            f"{base.number + 1:08d}{_format_bucket_tag(buckets)}"
        )

    def _add(
        self,
        rows: DataFrame,
        base: TableManifest,
        allowed_partitions: set[str] | None = None,
        buckets: BucketSpec | None = None,
        replacing: bool = False,
        audit: KeyValidator | None = None,
    ) -> TableManifest:
        """Write and validate ``rows`` as a new load, and return ``base`` with its folders added."""
        with _discard_on_failure(load := self._new_load(base, buckets)):
            self._write(rows, load, buckets)
            return self._admit(load, base, allowed_partitions, replacing, audit)

    def _write(
        self, rows: DataFrame, load: OwnedFolder, buckets: BucketSpec | None
    ) -> None:
        """Write the rows and validate enum values in the same pass."""
        spec, observation = self.spec, Observation()
        rows = conform_to_schema(
            _add_internal_columns(rows, spec), to_ddl(spec.stored_columns)
        )
        if spec.partition_sql:
            rows = rows.withColumn(spec.partition_by, F.expr(spec.partition_sql))
        if spec.labels:
            invalid_counts = [
                F.count_if(is_invalid_enum_value(name, allowed_values)).alias(name)
                for name, allowed_values in spec.labels.items()
            ]
            rows = rows.observe(observation, *invalid_counts)
        if buckets:
            buckets.write(
                rows,
                load.absolute(),
                spec.partition_by,
                _get_bloom_filter_options(spec),
            )
        else:
            _write_unbucketed(rows, load, spec)
        if spec.labels and any(observation.get.values()):
            raise ConstraintViolationError(
                f"{spec.name}: rows with undeclared labels: {observation.get}"
            )

    def _admit(
        self,
        load: OwnedFolder,
        base: TableManifest,
        allowed_partitions: set[str] | None,
        replacing: bool = False,
        audit: KeyValidator | None = None,
    ) -> TableManifest:
        """Validate a written load and return ``base`` with its folders added."""
        spec, existing_folders = self.spec, base.folders
        if spec.partition_by is None:
            new_folders = {_NULL_PARTITION: self._folder.adopt(load)}
        else:
            paths = map(self._folder.adopt, load.children())
            new_folders = {_extract_partition_name(path): path for path in paths}
        if allowed_partitions is not None and (
            unexpected := sorted(new_folders.keys() - allowed_partitions)
        ):
            raise ConstraintViolationError(
                f"{spec.name}: rows of other partitions: {unexpected}"
            )
        if new_folders and spec.key:
            self._check_key(new_folders, {} if replacing else existing_folders, audit)
        updated_folders = {
            name: [*existing_folders.get(name, []), path]
            for name, path in new_folders.items()
        }
        return replace(base, folders=existing_folders | updated_folders)

    def _check_key(
        self,
        new_folders: Mapping[str, str],
        existing_folders: Mapping[str, list[str]],
        audit: KeyValidator | None,
    ) -> None:
        spec, key = self.spec, self.spec.key
        partitions_to_check = (
            new_folders
            if spec.partition_by in key or spec.partition_sql
            else existing_folders
        )
        loads = [
            existing_folders[name]
            for name in partitions_to_check
            if existing_folders.get(name)
        ]
        if audit is not None and set(audit.keys) == set(key) and not loads:
            examples = audit.examples()
        else:
            existing_rows = self._rows(loads) if loads else None
            violations = key_violations(
                self._live(self._scan(new_folders.values())), key, existing_rows
            )
            # Without orderBy, take() would scan one partition first, then progressively more.
            examples = violations.orderBy(*key).take(_MAX_ERROR_EXAMPLES)
        if examples:
            raise ConstraintViolationError(
                f"{spec.name}: the key rejects, for example, {examples}"
            )

    def _rows(
        self, loads: Sequence[Sequence[str]], internal: bool = False
    ) -> DataFrame:
        """Read partitions and merge their revisions, given each one's folders, oldest first."""
        spec = self.spec
        base_paths = [paths[0] for paths in loads]
        delta_paths = [path for paths in loads for path in paths[1:]]
        if delta_paths and spec.revised_by:
            merge_keys = list(
                dict.fromkeys(filter(None, [*spec.revised_by, spec.partition_by]))
            )
            base_rows, revisions = (
                self._scan(paths).withColumn("_group", F.struct(*merge_keys))
                for paths in (base_paths, delta_paths)
            )
            latest_revisions = revisions
            # With at most one revision per partition, skip ranking to avoid a shuffle.
            if any(len(paths) > 2 for paths in loads):
                recency_rank = F.rank().over(
                    Window.partitionBy(*merge_keys).orderBy(F.desc("load"))
                )
                latest_revisions = (
                    revisions.withColumn("_age", recency_rank)
                    .filter("_age = 1")
                    .drop("_age")
                )
            if (
                sum((self._folder.loads / path).size() for path in delta_paths)
                <= _BROADCAST_BYTES
            ):
                rows = replace_groups(
                    base_rows, latest_revisions, ["_group"], revisions
                )
            else:
                rows = anti_join_on_keys(base_rows, revisions, ["_group"]).unionByName(
                    latest_revisions
                )
        else:
            rows = self._scan(base_paths + delta_paths)
        return self._live(rows).selectExpr(
            *(spec.stored_columns if internal else spec.columns)
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
            if TOMBSTONE_COLUMN in self.spec.internal
            else rows
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        """Read all stored columns from the folders, plus the partition and ``load`` columns."""
        spec = self.spec
        loads = self._folder.loads
        paths = sorted(folders)
        path_columns = ["load", spec.partition_by] if spec.partition_sql else ["load"]
        columns = {**spec.stored_columns, **dict.fromkeys(path_columns, "string")}
        if not paths:
            null_columns = (
                f"NULL::{sql_type} AS {name}" for name, sql_type in columns.items()
            )
            return loads.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        if not self._lie_in_buckets(paths):
            reader = loads.spark.read.schema(to_ddl(columns)).option(
                "basePath", loads.path
            )
            return reader.parquet(*((loads / path).path for path in paths))
        # Written folders are immutable, so each is registered in the catalog only once.
        [path], cache, partition_column = (
            paths,
            self._folder.bucketed,
            spec.partition_by,
        )
        if path not in cache:
            rows = self._buckets.read(
                loads.spark, (loads / path).absolute(), to_ddl(columns)
            )
            value = F.lit(self._partition(_extract_partition_name(path)))
            cache[path] = rows.withColumn(
                partition_column, value.cast(columns[partition_column])
            )
        return cache[path]

    def _lie_in_buckets(self, paths: Sequence[str]) -> bool:
        """Return whether ``paths`` is a single folder written with the current bucket count."""
        tag = _format_bucket_tag(self._buckets)
        return self._buckets is not None and len(paths) == 1 and tag in paths[0]

    def _partition(self, name: str) -> Partition:
        if name == _NULL_PARTITION:
            return None
        return _PARTITION_PARSERS[
            self.spec.columns.get(self.spec.partition_by, "string")
        ](name)

    def _current(self) -> TableManifest:
        manifest = self._folder.latest()
        stored_spec = TableSpec(**manifest.spec) if manifest.number else self.spec
        if stored_spec.stored_columns != self.spec.stored_columns:
            raise SchemaMismatchError(
                f"{self.spec.name} is stored as {to_ddl(stored_spec.stored_columns)}"
            )
        return manifest


class Warehouse:
    """A collection of tables under one root folder.

    If ``buckets`` is set, snapshots are bucketed, so an incremental daily or yearly load
    shuffles only that period's rows instead of the whole previous snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.buckets = buckets
        self._opened: dict[str, TableFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, buckets)

    @classmethod
    def scratch_for_steps(
        cls, spark: SparkSession, source: Input, folder: str
    ) -> Warehouse:
        """Create a :meth:`scratch` warehouse with a bucket count based on the input's size."""
        input_bytes = (Folder(spark, folder) / source.file_name).size()
        buckets = compute_task_count(
            spark, input_bytes // _INPUT_BYTES_PER_SNAPSHOT_ROW
        )
        return cls.scratch(spark, min(buckets, _MAX_BUCKETS))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. It is empty until its first load."""
        return Table(self._open(spec.name), spec, self.buckets)

    def stored_table(self, name: str) -> Table:
        """Return an existing table, using the spec from its latest manifest."""
        manifest = self._open(name).latest()
        if not manifest.number:
            raise MissingState(f"{self.folder.path} has no table {name}")
        return self.table(TableSpec(**manifest.spec))

    def discard_superseded(self) -> None:
        """Delete data staged through this instance that no table currently references.

        Call this between loads. DataFrames that still reference the deleted data will then fail.
        """
        for folder in self._opened.values():
            folder.discard_superseded()

    def _open(self, name: str) -> TableFolder:
        return self._opened.setdefault(name, TableFolder(self.folder, name))
