"""Tests that nightly builds do work proportional to the changed data and match a full recomputation."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import read_rows, collect_sorted_rows, run_sql, write_tables
from tillhouse.operators import key_sets
from tillhouse.plans import keyed_tables
from tillhouse.plans.audit import RUN_AUDIT, STEP_AUDIT
from tillhouse.plans.build import SALES_TABLES, TABLES, build
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.incremental import count_staged_appends
from tillhouse.plans.keyed_tables import UpstreamChanges, KeyedTable, change_log_table
from tillhouse.plans.mart_delta import refresh_daily_sales_delta
from tillhouse.plans.marts import DAILY_SALES, refresh_marts
from tillhouse.plans.staging import REJECTS
from tillhouse.plans.upkeep import compact_tables
from tillhouse.queries.plain_sql import build_sql_query
from tillhouse.queries.runs import nightly_warehouse_update
from tillhouse.queries.setting import TODAY, create_warehouse_from_raw
from tillhouse.sources.compaction import compact
from tillhouse.sources.feeds import CUSTOMERS, FEEDS
from tillhouse.sources.warehouse import Warehouse

COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_deleted", "rows_rejected")


def data_files(warehouse: Warehouse) -> set[Path]:
    return {
        file
        for file in Path(warehouse.location).rglob("*.parquet")
        if "/etl_" not in str(file)
    }


def read_audit_counts(warehouse: Warehouse, batch_id: str) -> dict[str, tuple]:
    steps = collect_sorted_rows(
        warehouse.read(STEP_AUDIT).filter(f"batch_id = '{batch_id}'"),
        "step_name",
        *COUNT_COLUMNS,
    )
    return {name: tuple(counts) for name, *counts in steps if any(counts)}


def test_build_without_new_rows_writes_no_data_and_audits_no_changes(warehouse):
    append_raw_rows(warehouse, orders=[{}, {"order_id": "O2", "currency": "XXX"}])
    build(warehouse, TODAY, "first")
    files = data_files(warehouse)
    build(warehouse, TODAY, "idle")
    assert data_files(warehouse) == files
    runs = collect_sorted_rows(
        warehouse.read(RUN_AUDIT), "batch_id", "rows_loaded", "rows_rejected"
    )
    assert runs == [("first", len(TABLES), 1), ("idle", 0, 0)]
    assert set(collect_sorted_rows(warehouse.read(STEP_AUDIT), "rows_processed")) == {
        (1,)
    }

    append_raw_rows(
        warehouse,
        stores=[{"ingestion_timestamp": datetime(2026, 2, 1)}],
        customers=[{}],
    )
    build(warehouse, TODAY, "sent_again")
    assert read_audit_counts(warehouse, "sent_again") == {}
    assert not any(
        f"/{table}/" in str(file)
        for file in data_files(warehouse) - files
        for table in TABLES
    )


def test_small_change_avoids_full_table_shuffle_and_rewrites_only_affected_files(
    configure, warehouse, shuffled_rows
):
    spark = configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    ids = range(4000)
    append_raw_rows(
        warehouse,
        customers=[{"customer_id": f"C{n}"} for n in ids],
        products=[{"product_id": f"P{n}"} for n in ids],
        orders=[{"order_id": f"O{n}", "customer_id": f"C{n}"} for n in ids],
        order_items=[
            {"order_item_id": f"I{n}", "order_id": f"O{n}", "product_id": f"P{n}"}
            for n in ids
        ],
        returns=[{"return_id": f"R{n}", "order_item_id": f"I{n}"} for n in ids],
    )
    build(warehouse, TODAY)
    files_before = {table: set(warehouse.read(table).inputFiles()) for table in TABLES}
    append_raw_rows(
        warehouse,
        customers=[
            {"customer_id": "C7", "city": "Beton", "updated_at": LATER_UPDATED_AT}
        ],
        products=[
            {"product_id": "P8", "unit_cost": "5", "updated_at": LATER_UPDATED_AT}
        ],
        order_items=[
            {"order_item_id": "new"},
            {"order_item_id": "orphan", "order_id": "nowhere"},
        ],
    )
    assert (
        shuffled_rows(spark, lambda: build(warehouse, TODAY, "night")) < len(ids) / 10
    )
    assert read_audit_counts(warehouse, "night") == {
        "customers_clean": (0, 1, 0, 0),
        "products_clean": (0, 1, 0, 0),
        "order_items_clean": (1, 0, 0, 1),
        "dim_customer": (1, 1, 0, 0),
        "dim_product": (1, 1, 0, 0),
        "fact_sales": (1, 2, 0, 0),
        "fact_returns": (0, 2, 0, 0),
    }
    rewritten = {
        table: len(files - set(warehouse.read(table).inputFiles()))
        for table, files in files_before.items()
    }
    assert len(files_before[FACT_SALES]) == 8 and 1 <= rewritten[FACT_SALES] <= 2
    assert (
        rewritten["customers_clean"],
        rewritten["order_items_clean"],
        rewritten["orders_clean"],
    ) == (1, 0, 0)


def test_rejects_are_rewritten_only_when_parent_arrives(warehouse):
    append_raw_rows(
        warehouse, orders=[{"order_id": "hopeless", "customer_id": "never"}]
    )
    build(warehouse, TODAY, tables=["customers_clean", "orders_clean"])
    initial_folders = warehouse.folders(REJECTS)
    orphan_orders = [
        {"order_id": order_id, "customer_id": "late", "currency": "XXX"}
        for order_id in ("twice", None)
    ]
    for batch in (
        {"orders": [*orphan_orders, {"customer_id": "late"}]},
        {"customers": [{"customer_id": "late"}]},
    ):
        append_raw_rows(warehouse, **batch)
        build(warehouse, TODAY, tables=["customers_clean", "orders_clean"])
    remaining_rejects = collect_sorted_rows(
        warehouse.read(REJECTS), "record_key", "awaits"
    )
    assert remaining_rejects == [(None, None), ("hopeless", "never"), ("twice", None)]
    assert collect_sorted_rows(warehouse.read("orders_clean"), "order_id") == [("O1",)]
    assert warehouse.folders(REJECTS)[:1] == initial_folders


@pytest.mark.parametrize("spared", [0, 1])
def test_raw_compaction_does_not_drop_rows_or_duplicate_rejects(warehouse, spared):
    for i in range(3):
        append_raw_rows(
            warehouse, customers=[{"customer_id": f"C{i}"}, {"email": None}]
        )
        if i == 0:
            build(warehouse, TODAY, tables=["customers_clean"])
    compact(warehouse, CUSTOMERS.raw_table, spared=spared)
    assert (
        count_staged_appends(warehouse, CUSTOMERS)
        == spared
        == len(warehouse.folders(CUSTOMERS.raw_table)) - 1
    )
    build(warehouse, TODAY, tables=["customers_clean"])
    assert [
        warehouse.read(table).count() for table in ("customers_clean", REJECTS)
    ] == [3, 3]


def test_closed_scd2_versions_are_never_rewritten(warehouse):
    closed_folders = []
    for month in range(1, 5):
        append_raw_rows(
            warehouse,
            customers=[
                {"city": f"City {month}", "updated_at": f"2025-0{month}-01T00:00:00"}
            ],
        )
        build(
            warehouse, date(2026, month, 1), tables=["customers_clean", "dim_customer"]
        )
        closed_folders.append(warehouse.folders("dim_customer", partitions=[0]))
    assert closed_folders == [closed_folders[-1][:count] for count in range(4)]


@pytest.mark.parametrize("broadcast_bytes", [key_sets.MAX_BROADCAST_BYTES, 0])
def test_rescan_after_nightly_builds_makes_no_changes(
    spark, medium_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast_bytes)
    warehouse = create_warehouse_from_raw(spark, medium_dir)
    for run_date in (TODAY - timedelta(days) for days in (40, 1, 0)):
        build(
            warehouse,
            run_date,
            str(run_date),
            cutoff=datetime.combine(run_date, time.max),
        )
    compact_tables(warehouse)
    rejects = collect_sorted_rows(warehouse.read(REJECTS).drop("rejected_at"))
    build(warehouse, TODAY, "rescan", rescan=True)
    assert collect_sorted_rows(warehouse.read(REJECTS).drop("rejected_at")) == rejects
    assert FACT_SALES in read_audit_counts(warehouse, str(TODAY))
    assert all(
        counts[:3] == (0, 0, 0)
        for counts in read_audit_counts(warehouse, "rescan").values()
    )


def test_change_log_is_bounded_and_consumers_detect_missing_revisions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "LOGGED_REVISIONS", 2)
    table = KeyedTable("numbers", ("id",))
    logged_changes = []
    table.merge(warehouse, spark.range(1)).commit_to(warehouse)
    warehouse.commit(
        progress=UpstreamChanges(warehouse, "reader", ["numbers"]).progress
    )
    for count in (2, 3, 4):
        table.merge(warehouse, spark.range(count)).commit_to(warehouse)
        upstream = UpstreamChanges(warehouse, "reader", ["numbers"])
        logged_changes.append(
            upstream.are_logged
            and collect_sorted_rows(upstream.changes("numbers"), "id")
        )
    assert (
        logged_changes == [[(1,)], [(1,), (2,)], False]
        and len(warehouse.folders(change_log_table("numbers"))) == 2
    )

    warehouse.commit(
        warehouse.overwrite("numbers", spark.range(9)), progress=upstream.progress
    )
    assert not UpstreamChanges(warehouse, "reader", ["numbers"]).are_logged


def test_delta_refresh_writes_reported_changes_when_batch_id_is_reused(warehouse):
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=SALES_TABLES)
    refresh_marts(warehouse, [DAILY_SALES], "night")
    for tax in (2, 3):
        append_raw_rows(warehouse, order_items=[{"tax_amount": str(tax)}])
        build(warehouse, TODAY, tables=SALES_TABLES)
        changes = collect_sorted_rows(
            refresh_daily_sales_delta(warehouse, "night"),
            "change",
            "old.net_sales",
            "new.net_sales",
        )
        assert changes == [("update", 16 + tax, 17 + tax)]
        assert collect_sorted_rows(warehouse.read(DAILY_SALES), "net_sales") == [
            (17 + tax,)
        ]
    files = data_files(warehouse)
    assert (
        refresh_daily_sales_delta(warehouse, "night").isEmpty()
        and data_files(warehouse) == files
    )

    warehouse.commit(
        warehouse.overwrite(FACT_SALES, warehouse.read(FACT_SALES).limit(0))
    )
    assert collect_sorted_rows(refresh_daily_sales_delta(warehouse), "change") == [
        ("delete",)
    ]


def reference_nightly_runs(data_dir: str, folder: Path) -> list[tuple]:
    """Return each run's expected counts by recomputing all rows with the reference SQL and upserting into dicts."""
    tracked_columns = {
        "customer": ("first_name", "last_name", "email", "city", "customer_segment"),
        "product": (
            "product_name",
            "category",
            "subcategory",
            "brand",
            "unit_cost",
            "list_price",
        ),
    }
    upsert_tables = {
        "dim_store": "store",
        "fact_sales": "sales",
        "fact_returns": "return",
        "fact_sales_target": "target",
    }
    history = {entity: {} for entity in tracked_columns}
    stored = {table: {} for table in upsert_tables}
    results = []
    loaded = {feed: read_rows(data_dir, feed.raw_table) for feed in FEEDS}
    for run, run_date in enumerate(
        [date(2025, 12, 31), TODAY - timedelta(days=1), TODAY, TODAY], 1
    ):
        cutoff = run_date if run < 3 else date.max
        raw = {
            feed: [
                row
                for row in loaded[feed]
                if row["ingestion_timestamp"].date() <= cutoff
            ]
            for feed in FEEDS
        }
        snapshot_dir = write_tables(folder / str(run), raw)

        def derive_rows(name: str) -> list[dict]:
            return run_sql(
                snapshot_dir, build_sql_query(name).replace(str(TODAY), str(run_date))
            ).to_pylist()

        for entity, columns in tracked_columns.items():
            opened = closed = 0
            for row in derive_rows(f"stage_{entity}s"):
                versions, values = history[entity].setdefault(
                    row[f"{entity}_id"], []
                ), [row[c] for c in columns]
                state = (
                    "|".join(value or "" for value in values)
                    if entity == "customer"
                    else values
                )
                if versions[-1:] != [state]:
                    opened = opened + 1
                    closed = closed + bool(versions)
                    versions.append(state)
            results.append(
                (
                    run,
                    f"dim_{entity}",
                    opened,
                    closed,
                    sum(map(len, history[entity].values())),
                )
            )
        for table, name in upsert_tables.items():
            rows = {
                (next(iter(row.values())), row.get("month_date_key")): (
                    row,
                    [
                        len(history[entity].get(row.get(f"{entity}_id"), ()))
                        for entity in tracked_columns
                    ],
                )
                for row in derive_rows(f"{name}_rows")
            }
            inserted = len(rows.keys() - stored[table])
            updated = sum(
                stored[table].get(key, row) != row for key, row in rows.items()
            )
            stored[table] |= rows
            results.append((run, table, inserted, updated, len(stored[table])))
    return sorted(results)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_audit_counts_match_reference_across_four_runs(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    actual_df = nightly_warehouse_update(spark, data_dir).drop("control_total")
    assert collect_sorted_rows(actual_df) == reference_nightly_runs(data_dir, tmp_path)
