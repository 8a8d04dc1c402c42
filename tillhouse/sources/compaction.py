"""Compaction of the small files produced by frequent writes, to keep reads and commits fast."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from urllib.parse import quote

from tillhouse.sources.filesystem import Folder
from tillhouse.sources.warehouse import (
    DEFAULT_LAYOUT,
    ConcurrentWriteError,
    Layout,
    Warehouse,
)

SMALL_FILE_BYTES = 32 << 20


def compact(
    warehouse: Warehouse, table: str, layout: Layout = DEFAULT_LAYOUT, spared: int = 0
) -> None:
    """Compact each partition's small files if they span multiple folders, skipping its first ``spared`` folders.

    On a write conflict, the other writer's commit is kept and compaction is deferred to the next run.
    """
    folder_groups = (
        warehouse.folders(table, [partition])[spared:]
        for partition in warehouse.partitions(table)
    )
    if files := [
        file
        for folders in folder_groups
        for file in _find_files_to_compact(warehouse, folders)
    ]:
        with suppress(ConcurrentWriteError):
            warehouse.commit(
                replace(
                    warehouse.rewrite(table, files, layout.arrange, layout),
                    same_rows=True,
                )
            )


def _find_files_to_compact(warehouse: Warehouse, folders: list[str]) -> list[str]:
    managed_paths = [
        path for path in folders if path.startswith(f"{warehouse.location}/")
    ]
    candidates = []
    for folder in (
        Folder(warehouse.spark, path)
        for path in managed_paths
        if len(managed_paths) > 1
    ):
        for name, size in folder.data_files().items():
            if size < SMALL_FILE_BYTES:
                candidates.append((folder.location.removesuffix(f"/{name}"), name))
    return (
        [quote("/".join(file)) for file in candidates]
        if len({folder for folder, _ in candidates}) > 1
        else []
    )
