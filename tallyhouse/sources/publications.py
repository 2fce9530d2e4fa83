"""Manifests that track a table's current data folders.

Each load is written to its own folder and becomes visible only once a versioned manifest lists it::

    players/_loads/load=00000006-<id>/current_season=2001/part-....parquet
    players/_published/00000006.json
    players/read-through-tallyhouse.txt

Overwriting Parquet in place is not atomic: it replaces partitions one by one, and it cannot commit
a batch's progress together with its data. Superseded and incomplete loads are stored alongside the
current ones, so the text file is there to make a direct Parquet read of the table's folder fail.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.sources.folders import Folder, OwnedFolder

_NOTICE_FILE_NAME = "read-through-tallyhouse.txt"


@dataclass(frozen=True)
class TableManifest:
    """One version of a table: its spec, each partition's folders, and job progress."""

    number: int = 0
    spec: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        """The folder paths of all partitions, relative to the table's ``_loads`` folder."""
        return {path for paths in self.folders.values() for path in paths}


def _format_manifest_file_name(version: int) -> str:
    return f"{version:08d}.json"


class TableFolder(Folder):
    """A table's root folder. Tracks the data folders written and opened during this run."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        self.loads = self / "_loads"
        self.bucketed: dict[str, DataFrame] = {}
        self._published = self / "_published"
        self._latest = TableManifest()
        self._own: dict[str, OwnedFolder] = {}

    def latest(self) -> TableManifest:
        """Return the latest manifest, or an empty one with version 0 if none is published."""
        cached_version = self._latest.number
        may_be_stale = (
            not cached_version
            or (
                self._published / _format_manifest_file_name(cached_version + 1)
            ).exists()
        )
        if may_be_stale and (names := self._published.names()):
            self._latest = TableManifest(
                **json.loads(self._published.read_text(names[-1]))
            )
        return self._latest

    def publish(self, manifest: TableManifest) -> None:
        """Write a manifest. Fails if its version already exists, but does not act as a lock."""
        text = json.dumps(asdict(manifest), indent=1)
        self._published.write_text(_format_manifest_file_name(manifest.number), text)
        self._latest = manifest

    def new_load(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named folder for a new load."""
        if not self._latest.number and not (self / _NOTICE_FILE_NAME).exists():
            self.write_text(
                _NOTICE_FILE_NAME,
                "Export the current rows with: tallyhouse table --output\n",
            )
        return OwnedFolder.within(self.loads, f"load={prefix}")

    def adopt(self, folder: OwnedFolder) -> str:
        """Register a folder written by this run and return its relative path."""
        path = folder.path.removeprefix(f"{self.loads.path}/")
        self._own[path] = folder
        return path

    def discard_superseded(self) -> None:
        """Delete the registered folders that the latest manifest does not reference."""
        for path in self._own.keys() - self.latest().paths:
            self._own.pop(path).discard()
