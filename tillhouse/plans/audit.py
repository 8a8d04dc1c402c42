"""Audit logging for runs and steps, which also makes every job safe to restart.

A step's audit row is committed atomically with its output. The audit log therefore records exactly which
steps of a batch have completed, and a rerun with the same batch ID executes only the remaining steps.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import utc_now
from tillhouse.sources.warehouse import Change, Warehouse

RUN_AUDIT = "etl_run"
STEP_AUDIT = "etl_step_run"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_COUNT_COLUMNS = (
    "rows_extracted",
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
    "rows_rejected",
)
_COMMON_COLUMNS = {
    "run_id": pa.string(),
    "batch_id": pa.string(),
    "start_time": pa.timestamp("us"),
    "end_time": pa.timestamp("us"),
    "status": pa.string(),
    "error_message": pa.string(),
    **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
}
_TABLE_SPECIFIC_COLUMNS = {
    RUN_AUDIT: {"job_name": pa.string(), "rows_loaded": pa.int64()},
    STEP_AUDIT: {
        "step_name": pa.string(),
        "attempt": pa.int32(),
        "rows_processed": pa.int64(),
    },
}

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when the output row counts don't reconcile with the input row count."""


@dataclass(frozen=True)
class LoadResult:
    """The output of a step, to be committed atomically.

    ``counts`` holds the rows actually extracted, inserted, updated, deleted and newly rejected; ``by_batch``
    breaks them down when they span several deliveries. A merge also provides its ``delta`` of old and new rows.
    """

    changes: Sequence[Change]
    rows_processed: int
    counts: Counter[str] = field(default_factory=Counter)
    by_batch: Mapping[str, Counter[str]] | None = None
    progress: Mapping[str, object] | None = None
    delta: DataFrame | None = None

    @classmethod
    def of(cls, change: Change) -> LoadResult:
        """Create the result of an insert-only load."""
        return cls([change], change.row_count, Counter(rows_inserted=change.row_count))

    def with_rejects(self, rejects: Change) -> LoadResult:
        counts = self.counts + Counter(rows_rejected=rejects.row_count)
        return replace(self, changes=[*self.changes, rejects], counts=counts)

    def commit_to(self, warehouse: Warehouse, *extra_changes: Change) -> None:
        warehouse.commit(*self.changes, *extra_changes, progress=self.progress)


class Run:
    """A single attempt at a batch. Its steps may run in multiple threads."""

    def __init__(self, warehouse: Warehouse, batch_id: str | None) -> None:
        self.warehouse = warehouse
        self.run_id = str(uuid.uuid4())
        self.batch_id = batch_id or self.run_id
        self.loads: dict[str, LoadResult] = {}
        self._attempts: dict[str, int] = {}
        self._finished: set[str] = set()
        if batch_id and warehouse.has(STEP_AUDIT):
            steps = (
                warehouse.read(STEP_AUDIT)
                .filter(F.col("batch_id") == batch_id)
                .groupBy("step_name")
            )
            for name, attempts, succeeded in steps.agg(
                F.count("*"), F.bool_or(F.col("status") == SUCCESS)
            ).collect():
                self._attempts[name] = attempts
                if succeeded:
                    self._finished.add(name)

    def step(self, name: str, step_fn: Callable[[], Change | LoadResult]) -> None:
        """Run and commit a step, unless it has already succeeded in this batch."""
        if name in self._finished:
            log.info("%s: already done in batch %s", name, self.batch_id)
        else:
            self.do(name, step_fn)

    def do(self, name: str, step_fn: Callable[[], Change | LoadResult]) -> LoadResult:
        """Run and commit a step regardless of earlier attempts in this batch, and return the committed result."""
        start_time = utc_now()
        step_info = {"step_name": name, "attempt": self._attempts.get(name, 0) + 1}
        try:
            output = step_fn()
            result = output if isinstance(output, LoadResult) else LoadResult.of(output)
            counts = _fill_missing_counts(result.counts) | {
                "rows_processed": result.rows_processed
            }
            result.commit_to(
                self.warehouse,
                self._audit_rows(STEP_AUDIT, start_time, None, [step_info | counts]),
            )
        except Exception as error:
            self.warehouse.commit(
                self._audit_rows(STEP_AUDIT, start_time, error, [step_info])
            )
            raise
        self.loads[name] = result
        log.info("%s: %s", name, dict(+result.counts) or "no row changed")
        return result

    def close(
        self, job_name: str, start_time: datetime, error: Exception | None
    ) -> None:
        """Record this attempt's committed row counts for the run and for each delivery with its own batch ID."""
        totals = {self.batch_id: Counter()}
        for result in self.loads.values():
            for batch_id, counts in (
                result.by_batch or {self.batch_id: result.counts}
            ).items():
                totals[batch_id] = totals.get(batch_id, Counter()) + counts
        rows = [
            {"job_name": job_name, "batch_id": batch} | _fill_missing_counts(counts)
            for batch, counts in totals.items()
        ]
        rows = [
            row | {"rows_loaded": row["rows_inserted"] + row["rows_updated"]}
            for row in rows
        ]
        self.warehouse.commit(self._audit_rows(RUN_AUDIT, start_time, error, rows))

    def _audit_rows(
        self,
        table: str,
        start_time: datetime,
        error: Exception | None,
        rows: list[dict],
    ) -> Change:
        common_fields = {
            "run_id": self.run_id,
            "batch_id": self.batch_id,
            "start_time": start_time,
            "end_time": utc_now(),
            "status": SUCCESS if error is None else FAILED,
            "error_message": (
                None if error is None else f"{type(error).__name__}: {error}"
            ),
        }
        schema = pa.schema(_COMMON_COLUMNS | _TABLE_SPECIFIC_COLUMNS[table])
        return self.warehouse.note(
            table, pa.Table.from_pylist([common_fields | row for row in rows], schema)
        )


def _fill_missing_counts(counts: Counter[str]) -> dict[str, int]:
    return {name: counts[name] for name in _COUNT_COLUMNS}


@contextmanager
def audited_run(
    warehouse: Warehouse, job_name: str, batch_id: str | None = None
) -> Iterator[Run]:
    """Run a job under the given batch ID, or a generated one, and audit it whether it succeeds or fails."""
    start_time = utc_now()
    run = Run(warehouse, batch_id)
    try:
        yield run
    except Exception as error:
        run.close(job_name, start_time, error)
        raise
    run.close(job_name, start_time, None)
