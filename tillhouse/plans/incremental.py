"""Incremental staging that produces the same result as restaging the full raw table.

Keys are never deleted from clean tables and the run date only advances, so valid rows stay valid and undecided
rows stay undecided. Only a rejected row's validation result can change, when its parent arrives or its date is no
longer in the future. A nightly run therefore validates only new raw rows and those rejects, without scanning history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import DATE
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.merge import INSERTED, UPDATED
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.keyed_tables import UpstreamChanges, LoadScope, noop_load
from tillhouse.plans.staging import (
    PARENTS,
    REJECTS,
    REJECTS_LAYOUT,
    PrescannedFeed,
    merge_clean,
    parse_rejected_rows,
    stage_feed,
    timestamp_rejects,
    write_rejects,
)
from tillhouse.plans.star import StoredStar, ingested_after, ingested_until
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import ORDERS, Feed
from tillhouse.sources.warehouse import Change, Warehouse, collect_file_paths


def stage_new_rows(
    warehouse: Warehouse,
    feed: Feed,
    today: date,
    cutoff: datetime | None = None,
    scope: LoadScope = LoadScope.CHANGED,
    withdrawn: DataFrame | None = None,
) -> LoadResult:
    """Stage raw rows ingested up to the cutoff: new and retryable rows by default, or all rows in a wider scope.

    The checkpoint counts appends to the raw table instead of tracking time, because backfills append old rows.
    If the raw table was rewritten since the checkpoint, it is fully restaged. If the only change since it was fully
    staged is the removal of the ``withdrawn`` rows, only keys affected by them or by a deleted parent are recomputed.
    """
    folders = warehouse.folders(feed.raw_table)
    checkpoint = (
        _read_valid_checkpoint(warehouse, feed) if scope is LoadScope.CHANGED else None
    )
    upstream = _parent_inputs(warehouse, feed)
    new_checkpoint = _build_checkpoint(feed, folders, today, cutoff)
    if checkpoint == new_checkpoint and upstream.are_unchanged:
        return noop_load(warehouse, feed.clean_table)
    if checkpoint is None:
        rows = ingested_until(
            warehouse.read(feed.raw_table, slice(len(folders))), cutoff
        )
        prescanned = PrescannedFeed(
            feed, rows, StoredStar(warehouse).parent_keys(feed), today
        )
        affected_keys = (
            _keys_affected_by_removal(prescanned, withdrawn, upstream)
            if withdrawn is not None and upstream.are_logged
            else None
        )
        result = stage_feed(
            warehouse,
            prescanned,
            complete=scope is LoadScope.EXACTLY,
            within=affected_keys,
        )
    else:
        appended_rows = warehouse.read(
            feed.raw_table, slice(checkpoint["appends"], len(folders))
        )
        new_rows = ingested_until(
            appended_rows.unionByName(
                _rows_after_previous_cutoff(warehouse, feed, checkpoint, cutoff)
            ),
            cutoff,
        )
        if PARENTS[feed]:
            result = _stage_with_rejects(
                warehouse,
                feed,
                new_rows,
                _find_retryable_keys(warehouse, feed, upstream, today),
                today,
            )
        else:
            result = stage_feed(
                warehouse,
                PrescannedFeed(feed, new_rows, {}, today),
                keep_earlier_rejects=True,
            )
    return replace(
        result, progress={f"staged_{feed.name}": new_checkpoint} | upstream.progress
    )


def count_staged_appends(warehouse: Warehouse, feed: Feed) -> int:
    """Return how many of the raw table's leading folders are staged. Rewriting any of them forces a full restage."""
    return (
        checkpoint["appends"]
        if (checkpoint := _read_valid_checkpoint(warehouse, feed))
        else 0
    )


def is_staged(warehouse: Warehouse, feed: Feed, today: date) -> bool:
    """Return whether staging all raw rows as of ``today`` would be a no-op."""
    expected_checkpoint = _build_checkpoint(
        feed, warehouse.folders(feed.raw_table), today, None
    )
    return (
        _read_valid_checkpoint(warehouse, feed) == expected_checkpoint
        and _parent_inputs(warehouse, feed).are_unchanged
    )


def _parent_inputs(warehouse: Warehouse, feed: Feed) -> UpstreamChanges:
    return UpstreamChanges(
        warehouse, feed.clean_table, [parent.clean_table for parent in PARENTS[feed]]
    )


def _build_checkpoint(
    feed: Feed, folders: Sequence[str], today: date, cutoff: datetime | None
) -> dict:
    return {
        "appends": len(folders),
        "digest": _digest(folders),
        "cutoff": cutoff and cutoff.isoformat(),
        "today": today.isoformat() if feed is ORDERS else None,
    }


def _keys_affected_by_removal(
    prescanned: PrescannedFeed, withdrawn: DataFrame, upstream: UpstreamChanges
) -> KeySet:
    """Return the keys of raw rows that were withdrawn or whose parent was deleted."""
    feed = prescanned.feed
    affected_dfs = [prescanned.feed.text(withdrawn)]
    for parent in PARENTS[feed]:
        deleted_parents = upstream.changes(parent.clean_table).filter(
            F.col("action") != UPDATED
        )
        affected_dfs.append(
            KeySet.of(deleted_parents, parent.key).among(prescanned.text)
        )
    return KeySet.of(
        union_by_name(df.select(feed.key) for df in affected_dfs), feed.key
    )


def _read_valid_checkpoint(warehouse: Warehouse, feed: Feed) -> dict | None:
    checkpoint = warehouse.progress(f"staged_{feed.name}")
    folders = warehouse.folders(feed.raw_table)
    return (
        checkpoint
        if checkpoint
        and checkpoint.get("digest") == _digest(folders[: checkpoint["appends"]])
        else None
    )


def _with_reject_key(rejects: DataFrame) -> DataFrame:
    """Add ``filed_under``, a join key shared by all rejects of a raw row, even if its record key is null."""
    return rejects.withColumn("filed_under", F.coalesce("record_key", F.lit("")))


def _find_retryable_keys(
    warehouse: Warehouse, feed: Feed, upstream: UpstreamChanges, today: date
) -> KeySet:
    """Return the keys of rejects whose parent has arrived or whose date is no longer in the future.

    Fall back to all reject keys if the parents' change logs are unavailable.
    """
    rejects = _with_reject_key(warehouse.read(REJECTS, partitions=[feed.audit_name]))
    if not upstream.are_logged:
        return KeySet.of(rejects, "filed_under")
    parent_changes = (
        upstream.changes(p.clean_table).select(F.col(p.key).alias("awaits"), "action")
        for p in PARENTS[feed]
    )
    retryable_rejects = KeySet.of(
        union_by_name(parent_changes).filter(F.col("action") == INSERTED), "awaits"
    ).among(rejects)
    if feed is ORDERS:
        retryable_rejects = retryable_rejects.union(
            rejects.filter(DATE.read("awaits") <= F.lit(today))
        )
    return KeySet.of(retryable_rejects, "filed_under")


def _stage_with_rejects(
    warehouse: Warehouse,
    feed: Feed,
    new_rows: DataFrame,
    retryable_keys: KeySet,
    today: date,
) -> LoadResult:
    """Stage new rows and retryable rejects, validating them against only the parent keys they reference.

    Only rejects from new rows are counted as new rejects.
    """
    retryable_rejects = retryable_keys.among(
        _with_reject_key(
            warehouse.read(REJECTS, partitions=[feed.audit_name], with_file=True)
        )
    )
    rows = new_rows.select(*feed.raw_columns, F.lit(True).alias("is_new"))
    rows = materialize(
        rows.union(
            parse_rejected_rows(retryable_rejects, feed).withColumn(
                "is_new", F.lit(False)
            )
        ),
        "arrivals",
    )

    def find_referenced_keys(parent: Feed) -> tuple[Feed, DataFrame]:
        return parent, KeySet.of(rows, parent.key).among(
            StoredStar(warehouse).keys(parent)
        )

    parent_keys = dict(
        run_concurrently(
            warehouse.spark,
            *(partial(find_referenced_keys, parent) for parent in PARENTS[feed]),
        )
    )
    prescanned = PrescannedFeed(feed, rows, parent_keys, today)
    new_subset = prescanned.part(rows.filter("is_new"))
    retried_subset = prescanned.part(rows.filter("NOT is_new"))

    def replace_retried_rejects(rejects: DataFrame) -> DataFrame:
        return (
            retryable_keys.outside(_with_reject_key(rejects))
            .drop("filed_under")
            .unionByName(timestamp_rejects(retried_subset))
        )

    def rewrite_rejects() -> list[Change]:
        rewrite_files = partial(
            warehouse.rewrite,
            REJECTS,
            layout=REJECTS_LAYOUT,
            partitions=[feed.audit_name],
        )
        return (
            [
                rewrite_files(
                    collect_file_paths(retryable_rejects), replace_retried_rejects
                )
            ]
            if retryable_keys.count
            else []
        )

    writes = (
        partial(merge_clean, warehouse, prescanned),
        rewrite_rejects,
        partial(write_rejects, warehouse, new_subset, keep_earlier=True),
    )
    result, reject_changes, new_rejects = run_concurrently(warehouse.spark, *writes)
    return replace(result, changes=[*result.changes, *reject_changes]).with_rejects(
        new_rejects
    )


def _rows_after_previous_cutoff(
    warehouse: Warehouse, feed: Feed, checkpoint: dict, cutoff: datetime | None
) -> DataFrame:
    """Return rows that were available to the previous run but were ingested after its cutoff."""
    last_cutoff = checkpoint["cutoff"] and datetime.fromisoformat(checkpoint["cutoff"])
    if (cutoff or datetime.max) < (last_cutoff or datetime.max):
        raise ValueError(f"{feed.clean_table} is already staged beyond {cutoff}")
    if last_cutoff is None:
        return warehouse.read(feed.raw_table, slice(0))
    return ingested_after(
        warehouse.read(feed.raw_table, slice(checkpoint["appends"])), last_cutoff
    )


def _digest(folders: Sequence[str]) -> str:
    return hashlib.sha256(
        "\n".join(path.rpartition("/")[2] for path in folders).encode()
    ).hexdigest()[:16]
