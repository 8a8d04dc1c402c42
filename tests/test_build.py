"""Tests for the persisted warehouse across repeated and incremental builds."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import assert_same_rows, collect_records, collect_sorted_rows
from tillhouse.plans.audit import STEP_AUDIT, RowCountError
from tillhouse.plans.build import SALES_TABLES, TABLES, build
from tillhouse.plans.drills import (
    InjectedFailure,
    FaultInjectingWarehouse,
    expect_injected_failure,
)
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.mart_delta import refresh_daily_sales_delta
from tillhouse.plans.marts import (
    AUDIT_COLUMNS,
    DAILY_SALES,
    MARTS,
    daily_sales,
    refresh_marts,
)
from tillhouse.plans.sales_layout import cluster_sales
from tillhouse.plans.staging import REJECTS, STAGED_FEEDS
from tillhouse.plans.star import DerivedStar, StoredStar
from tillhouse.plans.upkeep import compact_tables
from tillhouse.quality.checks import QUALITY_RESULTS, run_checks
from tillhouse.quality.leakage import summarize_line_outcomes
from tillhouse.quality.reconciliation import (
    find_order_total_mismatches,
    reconcile_layers,
)
from tillhouse.queries.setting import (
    END_OF_2024,
    END_OF_2025,
    TODAY,
    derive_star_schema,
    create_warehouse_from_raw,
)
from tillhouse.reports.menu import build_report_registry
from tillhouse.sources.warehouse import Warehouse

CLEAN_TABLES = [feed.clean_table for feed in STAGED_FEEDS]


@pytest.fixture(scope="module")
def built(spark, odd_dir) -> Warehouse:
    warehouse = create_warehouse_from_raw(spark, odd_dir)
    build(warehouse, TODAY)
    refresh_marts(warehouse, MARTS)
    return warehouse


def read_without_audit_timestamps(warehouse: Warehouse, table: str) -> list[dict]:
    return collect_records(
        warehouse.read(table).drop("loaded_at", "rejected_at", "refreshed_at")
    )


@pytest.mark.parametrize(
    "report, rankings", [("top_customers", 1), ("top_bottom_products", 2)]
)
def test_rankings_are_sorted_by_position(built, report, rankings):
    rows = build_report_registry(built, StoredStar(built), TODAY)[report]().collect()
    assert [row.position for row in rows] == list(range(1, 11)) * rankings


def test_reported_lines_reconcile_with_daily_sales_mart(spark, small_dir):
    star = derive_star_schema(spark, small_dir)
    reported_df = summarize_line_outcomes(star, TODAY).filter("fate = 'reported'")
    assert collect_sorted_rows(reported_df, "gross_amount") == collect_sorted_rows(
        daily_sales(star), "sum(gross_sales)"
    )


@pytest.mark.parametrize("fact", ["fact_sales", "fact_returns"])
@pytest.mark.parametrize("subject", ["customer", "product", "store"])
def test_fact_surrogate_keys_resolve_to_matching_business_keys(built, fact, subject):
    assert (
        built.read(fact)
        .join(built.read(f"dim_{subject}"), [f"{subject}_key", f"{subject}_id"], "anti")
        .isEmpty()
    )


@pytest.mark.parametrize("rescan", [False, True])
def test_build_is_idempotent(built, rescan):
    before = {
        table: read_without_audit_timestamps(built, table)
        for table in (*TABLES, REJECTS)
    }
    build(built, TODAY, rescan=rescan)
    for table, rows in before.items():
        assert_same_rows(read_without_audit_timestamps(built, table), rows)


def test_incremental_staging_matches_full_load(spark, odd_dir, built):
    warehouse = create_warehouse_from_raw(spark, odd_dir)
    for cutoff in (END_OF_2024, END_OF_2025):
        build(warehouse, cutoff.date(), tables=CLEAN_TABLES, cutoff=cutoff)
    build(warehouse, TODAY, tables=CLEAN_TABLES)
    for table in (*CLEAN_TABLES, REJECTS):
        assert_same_rows(
            read_without_audit_timestamps(warehouse, table),
            read_without_audit_timestamps(built, table),
        )
    with pytest.raises(ValueError, match="already staged"):
        build(warehouse, TODAY, tables=["customers_clean"], cutoff=END_OF_2024)


def test_rejects_are_resolved_when_parent_arrives_or_date_is_reached(warehouse):
    orders = [{"customer_id": "late"}, {"order_id": "O2", "order_date": "2026-07-01"}]
    append_raw_rows(warehouse, orders=orders)
    build(warehouse, TODAY, tables=CLEAN_TABLES)
    assert collect_sorted_rows(warehouse.read(REJECTS), "record_key") == [
        ("I1",),
        ("O1",),
        ("O2",),
        ("R1",),
    ]

    append_raw_rows(
        warehouse,
        customers=[
            {"customer_id": "late", "ingestion_timestamp": datetime(2020, 1, 1)}
        ],
    )
    build(warehouse, date(2026, 7, 1), tables=CLEAN_TABLES)
    assert warehouse.read(REJECTS).isEmpty()
    assert [warehouse.read(table).count() for table in CLEAN_TABLES] == [2, 1, 2, 1, 1]


def test_incremental_build_upserts_sales_and_delta_refresh_updates_mart(warehouse):
    second_line = {"order_item_id": "I2", "order_id": "O2"}
    append_raw_rows(
        warehouse,
        orders=[{}, {"order_id": "O2", "order_date": "2025-03-01"}],
        order_items=[{}, second_line],
    )
    build(warehouse, date(2026, 1, 1), tables=SALES_TABLES)
    refresh_marts(warehouse, [DAILY_SALES])
    sales_before_df = warehouse.read(FACT_SALES)

    order_updates = [
        {"order_date": "2024-12-31"},
        {"order_id": "O2", "order_status": "LOST"},
    ]
    append_raw_rows(
        warehouse,
        products=[{"unit_cost": "5", "updated_at": LATER_UPDATED_AT}],
        orders=[order | {"updated_at": LATER_UPDATED_AT} for order in order_updates],
        stores=[{"store_name": "Renamed"}],
    )
    build(warehouse, TODAY, tables=SALES_TABLES)
    sales_df = warehouse.read(FACT_SALES)
    assert collect_sorted_rows(
        sales_df, "order_item_id", "date_range", "cost_amount"
    ) == [
        ("I1", "p_2024", Decimal(10)),
        ("I2", "p_2025", Decimal(8)),
    ]
    assert collect_sorted_rows(
        sales_df.intersect(sales_before_df.select(sales_df.columns)), "order_item_id"
    ) == [("I2",)]
    assert collect_sorted_rows(
        sales_df, "order_item_id", "sales_key"
    ) == collect_sorted_rows(sales_before_df, "order_item_id", "sales_key")

    changes_df = refresh_daily_sales_delta(warehouse)
    assert collect_sorted_rows(changes_df, "sales_date", "change") == [
        (date(2024, 12, 31), "insert"),
        (date(2025, 1, 15), "delete"),
    ]
    assert_same_rows(
        read_without_audit_timestamps(warehouse, DAILY_SALES),
        collect_records(daily_sales(StoredStar(warehouse))),
    )


def test_dim_store_applies_scd1_updates_and_retains_stores_missing_from_extract(
    warehouse,
):
    append_raw_rows(warehouse, stores=[{}, {"store_id": "S2"}])
    build(warehouse, TODAY, tables=["dim_store"])
    original_keys = collect_sorted_rows(
        warehouse.read("dim_store"), "store_id", "store_key"
    )
    next_batch = {"ingestion_timestamp": datetime(2026, 1, 2)}
    append_raw_rows(
        warehouse, stores=[next_batch | {"region": ""}, next_batch | {"store_id": "S3"}]
    )
    build(warehouse, TODAY, tables=["dim_store"])
    stores_df = warehouse.read("dim_store")
    assert collect_sorted_rows(stores_df, "store_id", "region") == [
        ("S1", None),
        ("S2", "North"),
        ("S3", "North"),
    ]
    assert collect_sorted_rows(stores_df, "store_id", "store_key")[:2] == original_keys


def test_rejects_and_clean_rows_are_committed_atomically(warehouse):
    append_raw_rows(warehouse, customers=[{}, {"customer_id": "C2", "email": None}])
    with pytest.raises(InjectedFailure):
        build(
            FaultInjectingWarehouse(warehouse, REJECTS),
            TODAY,
            "night",
            ["customers_clean"],
        )
    warehouse.refresh()
    assert not warehouse.has("customers_clean") and not warehouse.has(REJECTS)
    for _ in range(2):
        build(warehouse, TODAY, "night", ["customers_clean"])
    assert [
        warehouse.read(table).count() for table in ("customers_clean", REJECTS)
    ] == [1, 1]

    compact_tables(warehouse)
    assert len(warehouse.folders(STEP_AUDIT)) == 1
    assert collect_sorted_rows(warehouse.read(STEP_AUDIT), "attempt", "status") == [
        (1, "FAILED"),
        (2, "SUCCESS"),
    ]


def test_expect_injected_failure_raises_when_fault_is_not_triggered(warehouse):
    append_raw_rows(warehouse)
    with pytest.raises(
        RuntimeError, match="should have stopped"
    ), expect_injected_failure():
        build(
            FaultInjectingWarehouse(warehouse, FACT_SALES), TODAY, tables=["dim_store"]
        )


def test_quality_checks_detect_corruption_and_retain_previous_results(warehouse):
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=SALES_TABLES)
    refresh_marts(warehouse, [DAILY_SALES])
    assert (
        collect_sorted_rows(run_checks(warehouse, TODAY), "status") == [("PASS",)] * 12
    )
    assert collect_sorted_rows(reconcile_layers(warehouse), "passed") == [(True,)] * 6

    for table in ("customers_clean", "dim_customer", "dim_product", FACT_SALES):
        df = warehouse.read(table)
        duplicated_df = df.unionByName(
            df.drop("customer_key"), allowMissingColumns=True
        )
        warehouse.commit(warehouse.overwrite(table, duplicated_df))
    warehouse.commit(
        warehouse.overwrite(DAILY_SALES, warehouse.read(DAILY_SALES).limit(0))
    )
    assert collect_sorted_rows(
        run_checks(warehouse, TODAY).filter("status = 'FAIL'"), "rule_name"
    ) == [
        ("one_current_version_per_customer",),
        ("order_item_not_duplicated",),
        ("product_business_key_unique",),
    ]
    assert collect_sorted_rows(reconcile_layers(warehouse), "passed") == [(False,)] * 6
    assert warehouse.read(QUALITY_RESULTS).count() == 24


def test_items_total_is_null_not_zero_on_overflow(warehouse):
    append_raw_rows(
        warehouse,
        order_items=[{"quantity": "999999999", "unit_price": "9999999999.99"}],
    )
    mismatches_df = find_order_total_mismatches(
        DerivedStar(StoredStar(warehouse).raw, TODAY)
    )
    assert collect_sorted_rows(
        mismatches_df, "items_total", "difference", "finding"
    ) == [(None, None, "mismatch")]


def test_migration_leaves_fact_table_unchanged_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    id_exprs = (
        f"'x' AS {entity}_id"
        for entity in ("store", "customer", "product", "order_item")
    )
    warehouse.commit(
        warehouse.overwrite(
            FACT_SALES, spark.range(2).selectExpr("20250101 AS date_key", *id_exprs)
        )
    )
    original_overwrite = warehouse.overwrite
    monkeypatch.setattr(
        warehouse,
        "overwrite",
        lambda table, rows, layout: original_overwrite(table, rows.limit(1), layout),
    )
    with pytest.raises(RowCountError):
        cluster_sales(warehouse)
    assert warehouse.read(FACT_SALES).count() == 2
