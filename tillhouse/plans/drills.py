"""Fault injection for testing job recovery from a failure between write and commit."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from tillhouse.sources.warehouse import Change, Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure."""


@contextmanager
def expect_injected_failure() -> Iterator[None]:
    """Suppress the expected :class:`InjectedFailure`, or raise ``RuntimeError`` if the job completes without one."""
    try:
        yield
    except InjectedFailure:
        return
    raise RuntimeError(
        "the job ran to its end, although the drill should have stopped it"
    )


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing files for the given table or partition, but before committing them."""

    def __init__(
        self, warehouse: Warehouse, table: str, partition: str | None = None
    ) -> None:
        super().__init__(warehouse.spark, warehouse.location)
        self._stop_table = table
        self._stop_part = partition

    def commit(
        self, *changes: Change, progress: Mapping[str, object] | None = None
    ) -> None:
        if any(
            change.table == self._stop_table
            and self._stop_part in (None, *change.folders)
            for change in changes
        ):
            raise InjectedFailure(f"stopped while writing {self._stop_table}")
        super().commit(*changes, progress=progress)
