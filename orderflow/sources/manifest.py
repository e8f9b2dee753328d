"""Versioned manifests that list the data folders of each warehouse table."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any

from orderflow.sources.folders import Folder


@dataclass(frozen=True)
class Write:
    """The output ``folders`` of one write and their ``size`` in bytes. Rows in a patch supersede older rows."""

    folders: list[str]
    size: int
    is_patch: bool = False


@dataclass(frozen=True)
class Table:
    """Table metadata: the layout, the merge ``key`` for patches, and the ``writes`` from oldest to newest."""

    schema: dict
    partition_by: str | None = None
    cluster_by: str | None = None
    key: list[str] = field(default_factory=list)
    writes: list[Write] = field(default_factory=list)

    @property
    def patches(self) -> list[Write]:
        """The upsert writes that have not been compacted into the base data."""
        return [write for write in self.writes if write.is_patch]


def read_latest(root: Folder) -> tuple[int, dict[str, Table], dict[str, Any]]:
    """Return the latest manifest's version, tables and notes. Versions are contiguous, so binary search finds it."""
    upper = 1
    while root.exists(_path(upper)):
        upper *= 2
    version = bisect_left(
        range(1, upper),
        True,
        upper // 2,
        key=lambda candidate: not root.exists(_path(candidate)),
    )
    if not version:
        return 0, {}, {}
    manifest = json.loads(root.read_text(_path(version)))
    tables = {
        name: Table(**entry | {"writes": [Write(**write) for write in entry["writes"]]})
        for name, entry in manifest["tables"].items()
    }
    return version, tables, manifest["notes"]


def publish(
    root: Folder, version: int, tables: dict[str, Table], notes: dict[str, Any]
) -> None:
    """Write a manifest atomically; raise ``FileExistsError`` if the version already exists."""
    entries = {name: asdict(table) for name, table in tables.items()}
    root.create_text(_path(version), json.dumps({"tables": entries, "notes": notes}))


def _path(version: int) -> str:
    return f"_manifests/{version:010d}.json"
