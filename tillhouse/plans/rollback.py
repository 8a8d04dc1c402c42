"""Rollback of faulty batches from a built warehouse. Regular merges cannot do this because they never delete."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import utc_now, timestamp_ntz_literal
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import LoadResult, Run, audited_run
from tillhouse.plans.build import run_build_steps
from tillhouse.plans.fact_loads import RETURNS_TABLE, SALES_TABLE
from tillhouse.plans.incremental import is_staged
from tillhouse.plans.keyed_tables import KeyedTable, LoadScope
from tillhouse.plans.staging import STAGED_FEEDS, clean_table
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.warehouse import Change, Warehouse, collect_file_paths

WITHDRAWN_BATCHES = "withdrawn_batches"

_UNFINISHED_ROLLBACK = "unfinished_rollback"

# Differences in only these columns do not count as business changes.
_TECHNICAL_COLUMNS = {
    "source_file",
    "source_system",
    "ingestion_timestamp",
    "as_written",
} | {
    f"{entity}_key" for entity in ("customer", "product", "store", "status", "channel")
}


def withdrawn_table(feed: Feed) -> str:
    return f"withdrawn_{feed.name}"


def roll_back(warehouse: Warehouse, batches: DataFrame, today: date) -> DataFrame:
    """Move the raw rows of each ``batch_id`` to the withdrawn tables and rebuild the warehouse without them.

    Each key falls back to its highest-ranked remaining row, and orphaned rows are deleted regardless of their batch.
    Remaining rows keep their surrogate keys. Watermarks are unchanged, and marts are not updated until their next
    refresh. Each table is committed separately; after a failure, rerun the rollback with the same batches.

    Only the clean and fact rows affected by the batches are recomputed. If there are unstaged raw rows or an earlier
    rollback did not finish, all rows are recomputed.

    Returns each 'insert', 'update' and 'delete' committed to the clean tables and to the sales and returns facts,
    with the row's old and new batch id.
    """
    with audited_run(warehouse, "rollback") as run:
        is_up_to_date = not warehouse.progress(_UNFINISHED_ROLLBACK) and all(
            is_staged(warehouse, f, today) for f in STAGED_FEEDS
        )
        batch_ids = KeySet.of(batches, "batch_id")
        run.do("withdrawal", partial(_withdraw_batches, run, batch_ids))
        withdrawn = {
            feed: batch_ids.among(warehouse.read(withdrawn_table(feed)))
            for feed in STAGED_FEEDS
        }
        run_build_steps(
            run,
            today,
            scope=LoadScope.EXACTLY,
            withdrawn=withdrawn if is_up_to_date else None,
        )
        warehouse.commit(progress={_UNFINISHED_ROLLBACK: False})
    tables = (*map(clean_table, STAGED_FEEDS), SALES_TABLE, RETURNS_TABLE)
    return union_by_name(
        _business_changes(table, run.loads[table.name].delta) for table in tables
    )


def _withdraw_batches(run: Run, batches: KeySet) -> LoadResult:
    """Move the batches' raw rows to the withdrawn tables, rewriting only the files that contain them."""
    warehouse = run.warehouse

    def withdraw_from_feed(feed: Feed) -> tuple[Change, Change]:
        files = collect_file_paths(
            batches.among(warehouse.read(feed.raw_table, with_file=True))
        )
        withdrawal = warehouse.append(
            withdrawn_table(feed), batches.among(warehouse.read(feed.raw_table))
        )
        return withdrawal, warehouse.rewrite(feed.raw_table, files, batches.outside)

    withdrawals, raw_rewrites = zip(
        *run_concurrently(
            warehouse.spark, *(partial(withdraw_from_feed, feed) for feed in FEEDS)
        )
    )
    audit_rows = batches.rows.withColumns(
        {"run_id": F.lit(run.run_id), "withdrawn_at": timestamp_ntz_literal(utc_now())}
    )
    withdrawn_count = sum(change.row_count for change in withdrawals)
    changes = [
        *withdrawals,
        *raw_rewrites,
        warehouse.append(WITHDRAWN_BATCHES, audit_rows),
    ]
    return LoadResult(
        changes,
        withdrawn_count,
        Counter(rows_deleted=withdrawn_count),
        progress={_UNFINISHED_ROLLBACK: True},
    )


def _business_changes(table: KeyedTable, delta: DataFrame) -> DataFrame:
    business_columns = [
        name
        for name in delta.schema["new"].dataType.names
        if name not in _TECHNICAL_COLUMNS
    ]
    return delta.filter(
        " OR ".join(
            f"old.{name} IS DISTINCT FROM new.{name}" for name in business_columns
        )
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.keys[0]} AS record_key",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
        "old.batch_id AS old_batch_id",
        "new.batch_id AS new_batch_id",
    )
