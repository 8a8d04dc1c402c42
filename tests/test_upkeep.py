"""Tests for batch rollback, compaction and PII erasure. All names and addresses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import (
    assert_same_table,
    run_reference_sql,
    read_rows,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.plans.audit import RUN_AUDIT, STEP_AUDIT
from tillhouse.plans.build import build
from tillhouse.plans.erasure import ERASED_EMAIL, erase_customers
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.ingestion import ingest
from tillhouse.plans.raw_compaction import compact_raw_layer
from tillhouse.plans.rollback import WITHDRAWN_BATCHES, roll_back
from tillhouse.plans.staging import REJECTS, STAGED_FEEDS
from tillhouse.queries.setting import TODAY, create_warehouse_from_raw
from tillhouse.queries.upkeep import batch_rollback
from tillhouse.sources.feeds import CUSTOMERS, FEEDS
from tillhouse.sources.landing import FILE_SCHEMA
from tillhouse.sources.warehouse import Warehouse

STATEMENTS = {feed.clean_table: f"stage_{feed.name}" for feed in STAGED_FEEDS}
STATEMENTS |= {"fact_sales": "sales_rows", "fact_returns": "return_rows"}
CUSTOMER_TABLES = ["customers_clean", "dim_customer"]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_rollback_reports_diff_against_build_without_withdrawn_batches(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    raw = {feed: read_rows(data_dir, feed.raw_table) for feed in FEEDS}
    batch_months = {
        (row["batch_id"], f"{row['ingestion_timestamp']:%Y-%m}")
        for rows in raw.values()
        for row in rows
    }
    bad_batch_ids = {batch_id for batch_id, month in batch_months if month == "2025-12"}
    remaining_rows = {
        feed: [row for row in rows if row["batch_id"] not in bad_batch_ids]
        for feed, rows in raw.items()
    }
    folders = data_dir, write_tables(tmp_path, remaining_rows)
    expected = []
    for table, query_name in STATEMENTS.items():
        results = (run_reference_sql(folder, query_name) for folder in folders)
        old, new = (
            dict(zip(result[0].to_pylist(), result.to_pylist())) for result in results
        )
        for key in (key for key in old | new if old.get(key) != new.get(key)):
            change_type = (
                "insert" if key not in old else "update" if key in new else "delete"
            )
            expected.append(
                (
                    table,
                    key,
                    change_type,
                    *(side.get(key, {}).get("batch_id") for side in (old, new)),
                )
            )
    assert collect_sorted_rows(batch_rollback(spark, data_dir)) == sorted(expected)
    assert expected or tables == "empty_dir"


def test_rollback_restores_versions_cascades_deletes_and_survives_rebuild(
    spark, warehouse
):
    bad_batch = {"batch_id": "bad", "updated_at": LATER_UPDATED_AT}
    append_raw_rows(
        warehouse,
        customers=[{}, bad_batch | {"customer_id": "C2"}],
        products=[{}, bad_batch | {"unit_cost": "9"}],
        orders=[{}, {"order_id": "O2", "customer_id": "C2"}],
        order_items=[{}, {"order_item_id": "I2", "order_id": "O2"}],
    )
    build(warehouse, TODAY)
    keys = collect_sorted_rows(
        warehouse.read(FACT_SALES),
        "order_item_id",
        "sales_key",
        "product_key",
        "customer_key",
    )
    roll_back(warehouse, spark.createDataFrame([("bad",)], "batch_id string"), TODAY)
    build(warehouse, TODAY, rescan=True)
    assert (
        collect_sorted_rows(
            warehouse.read(FACT_SALES),
            "order_item_id",
            "sales_key",
            "product_key",
            "customer_key",
        )
        == keys[:1]
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "cost_amount") == [(8,)]
    assert collect_sorted_rows(
        warehouse.read("dim_product"), "version", "unit_cost"
    ) == [(1, 4)]
    assert collect_sorted_rows(warehouse.read("dim_customer"), "customer_id") == [
        ("C1",)
    ]
    assert collect_sorted_rows(warehouse.read(REJECTS), "record_key") == [
        ("I2",),
        ("O2",),
    ]
    assert collect_sorted_rows(warehouse.read("withdrawn_products"), "unit_cost") == [
        ("9",)
    ]
    audit_df = warehouse.read(WITHDRAWN_BATCHES).join(
        warehouse.read(RUN_AUDIT).drop("batch_id"), "run_id"
    )
    assert collect_sorted_rows(audit_df, "job_name", "batch_id") == [
        ("rollback", "bad")
    ]


def test_raw_compaction_preserves_sales_and_is_idempotent(spark, odd_dir):
    warehouse = create_warehouse_from_raw(spark, odd_dir)
    for batch_id in ("first", "second"):
        compact_raw_layer(warehouse, batch_id=batch_id)
    assert collect_sorted_rows(
        warehouse.read(RUN_AUDIT), "batch_id", "rows_deleted > 0"
    ) == [("first", True), ("second", False)]
    build(warehouse, TODAY)
    expected = run_reference_sql(odd_dir, "sales_rows").drop_columns("batch_id")
    assert_same_table(
        warehouse.read(FACT_SALES).select(expected.column_names).toArrow(), expected
    )


def find_files_containing(warehouse: Warehouse, text: str) -> list[str]:
    files = Path(warehouse.location).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


@pytest.fixture
def with_private_customer(spark, warehouse) -> Warehouse:
    pii_row = {
        "customer_id": "C9",
        "first_name": "secret",
        "email": "secret@mail.example",
        "phone": "secret",
    }
    append_raw_rows(
        warehouse,
        customers=[
            {},
            {"email": "broken"},
            pii_row,
            pii_row | {"email": "secret at mail"},
        ],
    )
    build(warehouse, date(2026, 1, 1), tables=CUSTOMER_TABLES)
    records = [
        pii_row | {"last_name": "secret", "updated_at": LATER_UPDATED_AT},
        pii_row | {"updated_at": "n/a"},
    ]
    file = (
        1,
        CUSTOMERS.source_system,
        "customers.json",
        datetime(2026, 2, 1),
        json.dumps(records),
    )
    ingest(warehouse, spark.createDataFrame([file], FILE_SCHEMA), feeds=[CUSTOMERS])
    build(warehouse, TODAY, tables=CUSTOMER_TABLES)
    return warehouse


def test_erasure_removes_pii_from_all_files_and_preserves_validation_results(
    spark, with_private_customer
):
    warehouse = with_private_customer
    ids = spark.createDataFrame([("C9",)], "customer_id string")
    assert (
        erase_customers(warehouse, ids) == []
        and find_files_containing(warehouse, "secret") == []
    )
    erasures = warehouse.read(STEP_AUDIT).join(
        warehouse.read(RUN_AUDIT).filter("job_name = 'erase'"), "run_id", "semi"
    )
    counts = {
        "raw_customers": 3,
        "customers_clean": 1,
        "dim_customer": 2,
        REJECTS: 1,
        "landing_quarantine": 1,
    }
    assert dict(collect_sorted_rows(erasures, "step_name", "rows_updated")) == counts

    revisions = [warehouse.revision(table) for table in counts]
    erase_customers(warehouse, ids)
    assert [warehouse.revision(table) for table in counts] == revisions
    rejects = collect_sorted_rows(
        warehouse.read(REJECTS), "record_key", "record_payload"
    )
    build(warehouse, TODAY, tables=CUSTOMER_TABLES)
    assert (
        collect_sorted_rows(warehouse.read(REJECTS), "record_key", "record_payload")
        == rejects
    )
    versions = [
        ("C1", 1, "one@mail.example"),
        ("C9", 1, ERASED_EMAIL),
        ("C9", 2, ERASED_EMAIL),
    ]
    assert (
        collect_sorted_rows(
            warehouse.read("dim_customer"), "customer_id", "version", "email"
        )
        == versions
    )


def test_erasure_lists_pii_files_from_earlier_runs_without_deleting_them(
    spark, with_private_customer
):
    warehouse = Warehouse(spark, with_private_customer.location)
    pii_files = find_files_containing(warehouse, "secret")
    reported_paths = erase_customers(
        warehouse, spark.createDataFrame([("C9",)], "customer_id string")
    )
    assert sorted(find_files_containing(warehouse, "secret")) == sorted(pii_files)
    assert all(file.startswith(tuple(reported_paths)) for file in pii_files)
