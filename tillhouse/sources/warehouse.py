"""Table storage: plain Parquet directories written by Spark, tracked by a versioned commit log.

Parquet has no MERGE, and overwriting a directory that a job is still reading destroys its input. Every write
therefore goes to a new directory and stays invisible until :meth:`Warehouse.commit` records it. A commit can span
several tables, a failed job exposes no partial writes, and a DataFrame keeps the snapshot it was read from.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.sources.filesystem import Folder

FILE_PATH_COLUMN = "stored_in"

_WRITE_ID = "write_id"
_UNPARTITIONED = ""

PartitionPaths = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit conflicts with another writer's changes."""


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table's files, used for partition pruning and data skipping."""

    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    rows_per_file: int | None = None

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that each task writes few files, each covering a narrow range of any sort keys."""
        partition_by = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            return rows.repartitionByRange(*partition_by, *self.sort_by)
        return rows.hint("rebalance", *partition_by)

    def writer_options(self) -> dict[str, str]:
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in self.bloom_filters
        }
        options |= {"parquet.bloom.filter.adaptive.enabled": "true"} if options else {}
        options["compression"] = "zstd"
        return options | (
            {"maxRecordsPerFile": str(self.rows_per_file)} if self.rows_per_file else {}
        )


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Change:
    """A pending table change: data that is written but not visible until committed.

    ``folders`` maps partition values to the new paths. ``replaces`` names the partitions to overwrite, or is None
    for the whole table. ``base`` holds their paths in the writer's snapshot, and ``kept`` the paths to retain.
    ``measures`` are metrics observed during the write, avoiding a second scan. ``same_rows`` marks a change that
    rewrites files without modifying the data.
    """

    table: str
    columns: dict[str, str]
    partition_by: str | None
    folders: dict[str, str]
    measures: dict[str, object] = field(default_factory=dict)
    replaces: frozenset[str] | None = frozenset()
    base: PartitionPaths = field(default_factory=dict)
    kept: PartitionPaths = field(default_factory=dict)
    same_rows: bool = False

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]

    def applied_to(self, tables: dict) -> dict:
        if _get_partition_paths(tables, self.table, self.replaces) != self.base:
            raise ConcurrentWriteError(self.table)
        previous_folders = _get_partition_paths(tables, self.table)
        folders = {
            value: paths
            for value, paths in previous_folders.items()
            if value not in self.base
        } | self.kept
        columns = (
            tables[self.table]["columns"] | self.columns if folders else self.columns
        )
        folders |= {
            value: [*folders.get(value, []), path]
            for value, path in self.folders.items()
        }
        revision = tables.get(self.table, {}).get("revision", 0) + (
            folders != previous_folders and not self.same_rows
        )
        entry = {
            "columns": columns,
            "partition_by": self.partition_by,
            "folders": folders,
            "revision": revision,
        }
        return tables | {self.table: entry}


class Warehouse:
    """A snapshot of the tables under one directory, taken on open or refresh, plus this instance's own commits.

    Concurrent commits by other writers are not visible. An overwrite is therefore always based on the snapshot
    that was read, and its commit fails if that data has since changed. Instances are thread-safe.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._lock = threading.RLock()
        self._version = 0
        self._seen = self._latest = {"tables": {}, "progress": {}}
        self._written: set[str] = set()
        self.refresh()

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit. Tables must be read again before they are overwritten."""
        with self._lock:
            self._find_latest()
            self._seen = self._latest

    def tables(self) -> list[str]:
        return sorted(self._seen["tables"])

    def has(self, table: str) -> bool:
        return table in self._seen["tables"]

    def folders(
        self, table: str, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return a table's Parquet directories and retained files, in commit order within each partition."""
        partition_paths = _get_partition_paths(
            self._seen["tables"], table, _normalize_partition_values(partitions)
        )
        return [self._absolute(path) for path in chain(*partition_paths.values())]

    def partitions(self, table: str) -> list[str]:
        return list(_get_partition_paths(self._seen["tables"], table))

    def revision(self, table: str) -> int:
        """Return the table's revision, which increases by one with every data change."""
        return self._seen["tables"].get(table, {}).get("revision", 0)

    def progress(self, name: str) -> object:
        """Return the last progress marker committed under ``name``, such as a micro-batch ID, or None."""
        return self._seen["progress"].get(name)

    def read(
        self,
        table: str,
        path_slice: slice = slice(None),
        partitions: Iterable[object] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a table, optionally restricted to some ``partitions`` or a slice of its :meth:`folders`.

        ``with_file`` adds each row's file path as the ``stored_in`` column, for use with :meth:`rewrite`.
        """
        if not self.has(table):
            raise LookupError(f"the warehouse at {self.location} has no table {table}")
        with self._lock:
            entry = self._seen["tables"][table]
            paths = self.folders(table, partitions)[path_slice]
        return self._scan(
            table, entry["columns"], entry["partition_by"], paths, with_file
        )

    def preview(self, change: Change) -> DataFrame:
        """Read a change's rows, committed or not, to derive another table for the same commit."""
        paths = [self._absolute(path) for path in change.folders.values()]
        return self._scan(change.table, change.columns, change.partition_by, paths)

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist yet."""
        return self.read(table) if self.has(table) else None

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        partitions: Iterable[object] | None = None,
    ) -> Change:
        """Write rows that replace the whole table, or only the given partitions, on commit."""
        replaces = _normalize_partition_values(partitions)
        base = _get_partition_paths(self._seen["tables"], table, replaces)
        return replace(self.append(table, rows, layout), replaces=replaces, base=base)

    def rewrite(
        self,
        table: str,
        files: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        layout: Layout = DEFAULT_LAYOUT,
        partitions: Iterable[object] | None = None,
    ) -> Change:
        """Rewrite the given files with ``transform`` applied to their rows (copy-on-write). Other files are not read.

        An attached dataset is rewritten in full, as is a table whose partitioning differs from the layout. With a
        sorted layout, each file gets its own task so that narrow sort-key ranges are not merged into wide ones.
        The commit fails on a concurrent change to the table or, if ``partitions`` is given, to one of those.
        """
        entry = self._seen["tables"][table]
        root = _strip_scheme(Folder(self.spark, self.location).location)
        target_files = {
            _strip_scheme(unquote(file)).removeprefix(f"{root}/") for file in files
        }
        target_folders = {file.rpartition("/")[0] for file in target_files}

        def is_replaced(path: str) -> bool:
            if urlparse(path).scheme:
                return any(
                    f"{file}/".startswith(f"{_strip_scheme(path)}/")
                    for file in target_files
                )
            return path in target_files or entry["partition_by"] != layout.partition_by

        def expand_path(path: str) -> list[str]:
            names = (
                Folder(self.spark, self._absolute(path)).data_files()
                if path in target_folders
                else None
            )
            return [path] if names is None else [f"{path}/{name}" for name in names]

        base = _get_partition_paths(
            {table: entry}, table, replaces := _normalize_partition_values(partitions)
        )
        expanded = {
            value: list(chain(*map(expand_path, paths)))
            for value, paths in base.items()
        }
        retained = {
            value: rest
            for value, paths in expanded.items()
            if (rest := [p for p in paths if not is_replaced(p)])
        }
        replaced_paths = [
            self._absolute(path)
            for path in chain(*expanded.values())
            if is_replaced(path)
        ]
        session = self._file_by_file if layout.sort_by else self.spark
        df = transform(
            self._scan(
                table,
                entry["columns"],
                entry["partition_by"],
                replaced_paths,
                session=session,
            )
        )
        return replace(
            self.append(table, df, layout), replaces=replaces, base=base, kept=retained
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        measures: Mapping[str, Column] | None = None,
    ) -> Change:
        """Write rows to append on commit, collecting the aggregates in ``measures`` during the write."""
        folder = _new_write_path(table)
        observation = Observation()
        partition_by = [layout.partition_by] if layout.partition_by else []
        aggregates = (value.alias(name) for name, value in (measures or {}).items())
        observed_df = rows.observe(
            observation, F.expr("count(1) AS row_count"), *aggregates
        )
        if layout.sort_by:
            observed_df = observed_df.sortWithinPartitions(
                *partition_by, *layout.sort_by
            )
        observed_df.write.options(**layout.writer_options()).parquet(
            self._absolute(folder), partitionBy=partition_by
        )
        self._written.add(folder)

        folders = {_UNPARTITIONED: folder} if observation.get["row_count"] else {}
        if layout.partition_by:
            prefix = f"{layout.partition_by}="
            names = [
                name
                for name in Folder(self.spark, self._absolute(folder)).names()
                if name.startswith(prefix)
            ]
            folders = {
                unquote(name.removeprefix(prefix)): f"{folder}/{name}" for name in names
            }
        return Change(
            table, dict(rows.dtypes), layout.partition_by, folders, observation.get
        )

    def note(self, table: str, rows: pa.Table, key: str | None = None) -> Change:
        """Write a few metadata rows with PyArrow, avoiding the overhead of a Spark job.

        The rows are appended on commit. With a ``key``, they replace the rows previously written under that key.
        """
        folder = _new_write_path(table)
        buffer = pa.BufferOutputStream()
        pq.write_table(rows, buffer)
        Folder(self.spark, self._absolute(folder)).write(
            "part-0.parquet", buffer.getvalue().to_pybytes()
        )
        columns = {
            f.name: f.dataType.simpleString()
            for f in from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
        }
        replaces = frozenset([key] if key else [])
        base = _get_partition_paths(self._seen["tables"], table, replaces)
        return Change(
            table,
            columns,
            None,
            {key or _UNPARTITIONED: folder},
            {"row_count": len(rows)},
            replaces,
            base,
        )

    def attach(self, table: str, path: str, columns: Mapping[str, str]) -> Change:
        """Register an existing Parquet dataset as part of a table, without copying or ever modifying its files."""
        return Change(
            table,
            dict(columns),
            None,
            {_UNPARTITIONED: Folder(self.spark, path).location},
        )

    def commit(
        self, *changes: Change, progress: Mapping[str, object] | None = None
    ) -> None:
        """Atomically commit the changes together with the ``progress`` markers."""
        markers = dict(progress or {})

        def apply_changes(state: dict) -> dict:
            if conflicts := [
                name
                for name in markers
                if state["progress"].get(name) != self.progress(name)
            ]:
                raise ConcurrentWriteError(", ".join(conflicts))
            tables = state["tables"]
            for change in changes:
                tables = change.applied_to(tables)
            return {"tables": tables, "progress": state["progress"] | markers}

        with self._lock:
            snapshot, latest = apply_changes(self._seen), apply_changes(self._latest)
            while not self._commits.publish(
                _commit_file_name(self._version + 1), json.dumps(latest).encode()
            ):
                self._find_latest()
                latest = apply_changes(self._latest)
            self._version, self._seen, self._latest = (
                self._version + 1,
                snapshot,
                latest,
            )

    def unlisted_paths(self, tables: Iterable[str] | None = None) -> list[str]:
        """Return paths that were replaced or never committed. They can be deleted when no job is running."""
        names = Folder(self.spark, self.location).names() if tables is None else tables
        return sorted(
            self._absolute(path) for table in names for path in self._unlisted(table)
        )

    def discard_own_unlisted(self, table: str) -> None:
        """Delete a table's unreferenced paths, but only those written by this instance."""
        for path in list(self._unlisted(table)):
            if "/".join(path.split("/")[:2]) in self._written:
                Folder(self.spark, self._absolute(path)).delete()

    def _unlisted(self, table: str) -> Iterator[str]:
        snapshot_paths = (
            _get_partition_paths(state["tables"], table)
            for state in (self._seen, self._latest)
        )
        referenced = {
            path for folders in snapshot_paths for path in chain(*folders.values())
        }
        parent_folders = {
            path.rsplit("/", depth)[0] for path in referenced for depth in (1, 2)
        } | {table}

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in Folder(self.spark, self._absolute(folder)).names():
                if (path := f"{folder}/{name}") in parent_folders:
                    yield from find_unreferenced(path)
                elif (
                    path not in referenced
                    and path.startswith(f"{table}/{_WRITE_ID}=")
                    and not name.startswith("_")
                ):
                    yield path

        return find_unreferenced(table)

    def _find_latest(self) -> None:
        """Load the latest commit, using exponential search to avoid listing the whole commit log."""
        latest_version, step = self._version, 1
        while step:
            if self._commits.holds(_commit_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            self._version, self._latest = latest_version, json.loads(
                self._commits.read(_commit_file_name(latest_version))
            )

    @cached_property
    def _file_by_file(self) -> SparkSession:
        """A cloned session whose scans never pack several files into one task."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set(
            "spark.sql.files.openCostInBytes",
            session.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        return session

    def _scan(
        self,
        table: str,
        columns: Mapping[str, str],
        partition_by: str | None,
        paths: list[str],
        with_file: bool = False,
        session: SparkSession | None = None,
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {spark_type}" for name, spark_type in columns.items()
        )
        if not paths:
            return self.spark.createDataFrame(
                [], f"{schema}, {FILE_PATH_COLUMN} string" if with_file else schema
            ).limit(0)
        reader = (session or self.spark).read.schema(schema)
        if partition_by:
            reader = reader.schema(f"{schema}, {_WRITE_ID} string").option(
                "basePath", self._absolute(table)
            )
        file_path_exprs = (
            [f"_metadata.file_path AS {FILE_PATH_COLUMN}"] if with_file else []
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in columns), *file_path_exprs
        )

    def _absolute(self, path: str) -> str:
        return path if urlparse(path).scheme else f"{self.location}/{path}"


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct file paths of rows read using ``with_file``, bounded by the number of files in the scan."""
    return rows.agg(F.collect_set(FILE_PATH_COLUMN)).first()[0]


def _get_partition_paths(
    tables: dict, table: str, partitions: frozenset[str] | None = None
) -> PartitionPaths:
    partition_paths = tables.get(table, {}).get("folders", {})
    return {
        value: paths
        for value, paths in partition_paths.items()
        if partitions is None or value in partitions
    }


def _normalize_partition_values(
    partitions: Iterable[object] | None,
) -> frozenset[str] | None:
    return None if partitions is None else frozenset(map(str, partitions))


def _strip_scheme(location: str) -> str:
    return re.sub(r"\A[\w+.-]+:(//[^/]*)?", "", location)


def _new_write_path(table: str) -> str:
    return f"{table}/{_WRITE_ID}={uuid.uuid4().hex}"


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
