"""Copy-on-write upserts for clean tables, dimensions and facts. Cost scales with the change, not the table size.

A load detects changed rows, writes them, and rewrites only the files that contained a replaced row. It records
the changed keys in a change log, so that downstream tables can recompute only the affected rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.values import utc_now, timestamp_ntz_literal
from tillhouse.operators.key_sets import LayoutTransform, KeySet
from tillhouse.operators.keys import assign_surrogate_keys, get_max_key
from tillhouse.operators.merge import DELETED, INSERTED, STALE, UPDATED, diff_tables
from tillhouse.plans.audit import LoadResult
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import (
    FILE_PATH_COLUMN,
    DEFAULT_LAYOUT,
    Change,
    Layout,
    Warehouse,
)

# Change log retention. A step that lags by more revisions than this recomputes its whole table.
LOGGED_REVISIONS = 32

_BY_REVISION = Layout(partition_by="revision")


class LoadScope(Enum):
    """Rows to recompute: ``CHANGED`` (incremental), ``ALL`` (full), or ``EXACTLY`` (full, deleting unmatched rows)."""

    CHANGED = auto()
    ALL = auto()
    EXACTLY = auto()


@dataclass(frozen=True)
class InPlaceUpdate:
    """An in-place update of stored rows. ``values`` are SQL expressions over a row and the columns from ``lookups``.

    It must not modify the keys, the logged columns or the columns that determine the file layout.
    """

    lookups: Sequence[KeySet]
    values: Mapping[str, str]

    def applied_to(
        self, rows: DataFrame, layout_transform: LayoutTransform | None = None
    ) -> DataFrame:
        """Return all rows with the update applied, flagging those that changed with ``is_amended``."""
        select_exprs = [
            f"{self.values.get(name, name)} AS {name}" for name in rows.columns
        ]
        is_unchanged = " AND ".join(
            f"({value}) <=> {name}" for name, value in self.values.items()
        )
        for key_set in self.lookups:
            rows = key_set.attached(rows, layout_transform)
        return rows.selectExpr(*select_exprs, f"NOT ({is_unchanged}) AS is_amended")


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key.

    A row's ``surrogate`` key never changes, and ``stamp`` names its last-modified timestamp column. The change log
    holds before and after images of the keys and ``logged`` columns of changed rows. ``derive`` adds any columns
    that the layout requires.
    """

    name: str
    keys: tuple[str, ...]
    layout: Layout = DEFAULT_LAYOUT
    surrogate: str | None = None
    logged: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    stamp: str = "loaded_at"

    def merge(
        self,
        warehouse: Warehouse,
        source: DataFrame,
        within: KeySet | None = None,
        rank: Callable[[str], Column] | None = None,
        complete: bool = False,
        arranged: bool = False,
        amendment: InPlaceUpdate | None = None,
    ) -> LoadResult:
        """Merge the source into the table using :func:`diff_tables`.

        If given, ``within`` must cover the source's keys, and only target rows with those keys are shuffled. Set
        ``arranged`` if the source already matches the layout, to skip the shuffle on the initial load.
        """
        if not warehouse.has(self.name):
            return LoadResult.of(
                warehouse.overwrite(
                    self.name, self._fresh(source, 0, arranged), self.layout
                )
            )
        target = warehouse.read(self.name, with_file=True)
        if within is not None:
            target = within.among(
                target, clustered=self.layout.sort_by[:1] == self.keys[:1]
            )
        return self.apply(
            warehouse, diff_tables(target, source, self.keys, rank, complete), amendment
        )

    def apply(
        self,
        warehouse: Warehouse,
        delta: DataFrame,
        amendment: InPlaceUpdate | None = None,
    ) -> LoadResult:
        """Apply a delta whose ``old`` rows include their file paths. The table is not written if no row changes.

        ``amendment`` is applied to the remaining rows. Rows that it changes are counted and logged as updated, but
        are not included in the returned delta.
        """
        observation = Observation()
        action = F.col("action")
        count_exprs = (
            F.count_if(action == kind).alias(f"rows_{kind}")
            for kind in (INSERTED, UPDATED, DELETED)
        )
        files_expr = F.collect_set(
            F.when(action.isin(UPDATED, DELETED), F.col("old")[FILE_PATH_COLUMN])
        ).alias("files")
        keyed_delta = delta.selectExpr(
            "*", *(f"coalesce(new.{key}, old.{key}) AS {key}" for key in self.keys)
        )
        changed, row_count, max_key = run_concurrently(
            warehouse.spark,
            partial(
                KeySet.of_unique,
                keyed_delta.observe(observation, files_expr, *count_exprs),
                *self.keys,
            ),
            warehouse.read(self.name).count,
            partial(
                get_max_key,
                warehouse.read(self.name) if self.surrogate else None,
                self.surrogate,
            ),
        )
        counts = Counter(observation.get)
        files = counts.pop("files")
        replaced = changed.subset(action.isin(UPDATED, DELETED))
        update_log = None
        if amendment:
            update_log, metrics = self._amended(
                replaced.outside(warehouse.read(self.name, with_file=True)), amendment
            )
            files = [*files, *metrics["files"]]
            counts["rows_updated"] += metrics["count"]
        result = LoadResult(
            (),
            row_count + counts["rows_inserted"] - counts["rows_deleted"],
            counts,
            delta=changed.rows,
        )
        if counts.total() == 0:
            return result

        effective = replace(changed, rows=changed.rows.filter(action != STALE))
        existing_surrogate = [f"old.{self.surrogate}"] if self.surrogate else []
        upserts = self._fresh(
            effective.rows.filter(action != DELETED).select(
                *existing_surrogate, "new.*"
            ),
            max_key,
        )

        def merge_rows(rows: DataFrame) -> DataFrame:
            layout_transform = self.layout.arrange if self.layout.sort_by else None
            retained = replaced.outside(self._derived(rows), layout_transform)
            if amendment:
                modified_at = F.when(
                    F.col("is_amended"), timestamp_ntz_literal(utc_now())
                ).otherwise(F.col(self.stamp))
                retained = amendment.applied_to(retained, layout_transform).withColumn(
                    self.stamp, modified_at
                )
            return upserts.unionByName(retained, allowMissingColumns=True).select(
                upserts.columns
            )

        rewrite_files = partial(
            warehouse.rewrite, self.name, files, merge_rows, self.layout
        )
        write_log = partial(self._log, warehouse, effective, update_log)
        return replace(
            result, changes=run_concurrently(warehouse.spark, rewrite_files, write_log)
        )

    def _amended(
        self, target: DataFrame, amendment: InPlaceUpdate
    ) -> tuple[DataFrame, dict]:
        """Return the change log entries for an in-place update, and their ``count`` and ``files`` metrics."""
        rows = (
            amendment.applied_to(target)
            .filter("is_amended")
            .select(FILE_PATH_COLUMN, *self._log_columns)
        )
        observation = Observation()
        metrics = (
            F.expr("count(1) AS count"),
            F.collect_set(FILE_PATH_COLUMN).alias("files"),
        )
        entries = materialize(
            rows.observe(observation, *metrics).drop(FILE_PATH_COLUMN), "amended"
        )
        return entries.withColumn("action", F.lit(UPDATED)), observation.get

    def _fresh(self, rows: DataFrame, after: int, arranged: bool = False) -> DataFrame:
        """Prepare new rows for writing. Surrogate keys are assigned after the shuffle so retries can't duplicate them."""
        if self.surrogate and self.surrogate not in rows.columns:
            rows = rows.selectExpr(f"bigint(NULL) AS {self.surrogate}", "*")
        rows = (
            self.layout.arrange(self._derived(rows))
            if self.layout.sort_by and not arranged
            else self._derived(rows)
        )
        rows = rows.withColumn(self.stamp, timestamp_ntz_literal(utc_now()))
        return (
            assign_surrogate_keys(rows, self.surrogate, after)
            if self.surrogate
            else rows
        )

    def _derived(self, rows: DataFrame) -> DataFrame:
        return self.derive(rows) if self.derive else rows

    @property
    def _log_columns(self) -> list[str]:
        return list(dict.fromkeys((*self.keys, *self.logged)))

    def _log(
        self, warehouse: Warehouse, changed: KeySet, update_log: DataFrame | None
    ) -> Change:
        revision = warehouse.revision(self.name) + 1
        images = {
            side: F.struct(*(f"{side}.{name}" for name in self._log_columns))
            for side in ("old", "new")
        }
        nullable_images = (
            F.when(F.isnotnull(side), image) for side, image in images.items()
        )
        rows = changed.rows.select(
            F.inline(F.array_distinct(F.array_compact(F.array(*nullable_images)))),
            "action",
        )
        rows = rows if update_log is None else rows.unionByName(update_log)
        log_table = change_log_table(self.name)
        expired = [
            value
            for value in warehouse.partitions(log_table)
            if int(value) <= revision - LOGGED_REVISIONS
        ]
        return warehouse.overwrite(
            log_table,
            rows.withColumn("revision", F.lit(revision)),
            _BY_REVISION,
            expired,
        )


class UpstreamChanges:
    """The changes to a table's upstream sources since its last load."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        sources: Sequence[str],
        setting: str = "",
    ) -> None:
        self._warehouse, self._table = warehouse, table
        self._now = {
            "revisions": {source: warehouse.revision(source) for source in sources},
            "setting": setting,
        }
        self._then = warehouse.progress(f"inputs_of_{table}")

    @property
    def progress(self) -> dict[str, object]:
        """The checkpoint to commit with the table once it is up to date."""
        return {f"inputs_of_{self._table}": self._now}

    @property
    def are_unchanged(self) -> bool:
        return self._then == self._now

    @property
    def are_logged(self) -> bool:
        """Whether :meth:`changes` covers every unprocessed revision. False if a source was replaced without logging."""
        return self._then is not None and all(
            set(map(str, self._missed(source)))
            <= set(self._warehouse.partitions(change_log_table(source)))
            for source in self._now["revisions"]
        )

    def changes(self, source: str) -> DataFrame:
        """Return the logged columns and ``action`` of the source rows that changed since the last load."""
        if not self._missed(source):
            return self._warehouse.read(source, slice(0)).withColumn(
                "action", F.lit(INSERTED)
            )
        return self._warehouse.read(
            change_log_table(source), partitions=self._missed(source)
        )

    def load(
        self,
        scope: LoadScope,
        full_load: Callable[[], LoadResult],
        incremental_load: Callable[[], LoadResult] | None = None,
    ) -> LoadResult:
        """Run the cheapest load that brings the table up to date: no-op, incremental or full."""
        if scope is LoadScope.CHANGED and self.are_unchanged:
            return noop_load(self._warehouse, self._table)
        load_fn = (
            incremental_load
            if incremental_load and scope is LoadScope.CHANGED and self.are_logged
            else full_load
        )
        return replace(load_fn(), progress=self.progress)

    def _missed(self, source: str) -> range:
        return range(
            self._then["revisions"][source] + 1, self._now["revisions"][source] + 1
        )


def noop_load(warehouse: Warehouse, table: str) -> LoadResult:
    """Return a load result with no changes and the table's current row count."""
    return LoadResult((), warehouse.read(table).count())


def change_log_table(table: str) -> str:
    return f"{table}_changes"
