from __future__ import annotations

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.shop import VALID_ROWS
from tests.support.tables import create_raw_df, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.plans.star import StoredStar
from tillhouse.reports.menu import build_report_registry
from tillhouse.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, raw_path


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args: object) -> str:
        main(["--warehouse", warehouse.location, *map(str, args)])
        warehouse.refresh()
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for feed, row in VALID_ROWS.items():
        with (landing_dir / f"{feed.name}.{feed.file_format}").open(
            "w", newline=""
        ) as file:
            if feed.file_format == "json":
                json.dump([row], file)
            else:
                csv.writer(file).writerows([row, row.values()])
    return landing_dir


def test_end_to_end_from_landing_files_to_reports(
    spark, warehouse, run, landing, tmp_path
):
    for _ in range(2):
        run("daily", landing, "--today", "2026-01-01", "--batch-id", "night")
    assert collect_sorted_rows(
        warehouse.read("raw_order_items"), "batch_id", "source_file"
    ) == [("night", "order_items.csv")]
    assert "18.00" in run("lookup", "--store-id", "S1", "--first", "2025-01-01")
    assert "false" not in run("reconcile")
    assert "50.00" in run(
        "sql", "SELECT target_achievement_percentage FROM mart_store_target"
    )

    run("--output", tmp_path / "figures", "report", "executive_kpis")
    kpis_df = spark.read.parquet(str(tmp_path / "figures"))
    assert collect_sorted_rows(kpis_df, "net_sales", "profit", "refunds") == [
        (Decimal(18), Decimal(10), Decimal(9))
    ]
    assert "etl_step_run/write_id=" in run("tidy")


def test_compact_erase_and_rollback_commands(warehouse, run, landing):
    for batch_id in ("first", "second"):
        run("daily", landing, "--today", "2026-01-01", "--batch-id", batch_id)
    run("compact", "--feed", "order_items")
    assert collect_sorted_rows(warehouse.read("archived_order_items"), "batch_id") == [
        ("first",)
    ]
    assert "dim_customer/write_id=" in run(
        "erase", "C2", "--inactive-since", "2026-01-01"
    )
    assert collect_sorted_rows(warehouse.read("dim_customer"), "email") == [
        ("erased@erased.example",)
    ]
    assert "fact_sales" in run("rollback", "second", "--today", "2026-01-01")
    assert "delete" in run("update")


def test_ingests_single_feed_and_builds_single_table(warehouse, run, landing):
    assert "stores_csv" in run("ingest", landing, "--feed", "stores")
    run("build", "--table", "dim_store")
    assert collect_sorted_rows(warehouse.read("dim_store"), "store_name") == [("Main",)]
    assert not warehouse.has("raw_orders")


def test_watch_ingests_only_new_files(warehouse, run, landing):
    run("watch", landing)
    (landing / "orders_2.jsonl").write_text('{"order_id": "O2"}\n{"order_id": "O3"}\n')
    run("watch", landing)
    assert collect_sorted_rows(warehouse.read("raw_orders"), "order_id") == [
        ("O1",),
        ("O2",),
        ("O3",),
    ]
    assert warehouse.read("landed_files").count() == 8


def test_build_resumes_from_backfilled_history(warehouse, run, odd_dir):
    run("attach", odd_dir)
    run("backfill")
    before = [
        collect_sorted_rows(warehouse.read(table))
        for table in ("dim_customer", "dim_product")
    ]
    tables = ("customers_clean", "products_clean", "dim_customer", "dim_product")
    run("build", *(f"--table={table}" for table in tables))
    assert [
        collect_sorted_rows(warehouse.read(table))
        for table in ("dim_customer", "dim_product")
    ] == before
    for command in (["backfill"], ["attach", odd_dir]):
        with pytest.raises(ValueError, match="already"):
            run(*command)


@pytest.mark.parametrize(
    "job, table, row_count",
    [
        ("clean_orders", "orders_clean", 1),
        ("daily_orders", "daily_store_orders", 1),
        ("line_matches", "line_matches", 1),
        ("item_quality", "item_quality_periods", 7),
    ],
)
def test_streaming_job_populates_target_table(
    spark, warehouse, run, tmp_path, job, table, row_count
):
    warehouse.commit(
        warehouse.overwrite(
            "customers_clean", create_raw_df(spark, CUSTOMERS, VALID_ROWS[CUSTOMERS])
        )
    )
    for feed in (ORDERS, ORDER_ITEMS):
        create_raw_df(spark, feed, VALID_ROWS[feed]).write.parquet(
            raw_path(str(tmp_path), feed)
        )
    run("stream", job, tmp_path)
    assert warehouse.read(table).count() == row_count


def test_all_registered_reports_run_on_built_warehouse(spark, warehouse, run, landing):
    run("daily", landing, "--today", "2025-02-01")
    reports = build_report_registry(warehouse, StoredStar(warehouse), date(2025, 2, 1))
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                reports,
                pool.map(lambda report: len(report().collect()), reports.values()),
            )
        )
    data_quality_reports = {
        "duplicate_keys",
        "unreadable_values",
        "order_totals",
        "inconsistent_returns",
    }
    multi_product_or_version_reports = {
        "bought_together",
        "recommendations",
        "segment_moves",
    }
    assert {
        name for name, count in row_counts.items() if count == 0
    } == data_quality_reports | multi_product_or_version_reports


def test_unknown_report_error_lists_available_reports(run):
    assert "top_customers" in run("report").split()
    with pytest.raises(SystemExit, match="top_customers"):
        run("report", "nonsense")
