from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.operators import key_sets
from tillhouse.plans.audit import STEP_AUDIT
from tillhouse.plans.build import SALES_TABLES, build
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.keyed_tables import change_log_table
from tillhouse.plans.mart_delta import refresh_daily_sales_delta
from tillhouse.plans.marts import DAILY_SALES, refresh_marts
from tillhouse.queries.setting import TODAY, create_warehouse_from_raw

YESTERDAY = TODAY - timedelta(days=1)
NEW_VERSIONS = {
    "customers": [{"city": "Beton", "updated_at": LATER_UPDATED_AT}],
    "products": [{"unit_cost": "5", "updated_at": LATER_UPDATED_AT}],
}


def test_cost_update_propagates_to_fact_and_mart_without_shuffling_line_items(
    large_tables, many_lines_dir, line_count, shuffled_rows, monkeypatch
):
    warehouse = create_warehouse_from_raw(large_tables, many_lines_dir)
    build(warehouse, YESTERDAY, tables=SALES_TABLES)
    refresh_marts(warehouse, [DAILY_SALES])
    append_raw_rows(warehouse, **NEW_VERSIONS)
    assert (
        shuffled_rows(
            large_tables, lambda: build(warehouse, TODAY, tables=SALES_TABLES)
        )
        < line_count / 10
    )

    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 0)
    assert (
        shuffled_rows(large_tables, lambda: refresh_daily_sales_delta(warehouse))
        < line_count / 10
    )
    assert collect_sorted_rows(warehouse.read(DAILY_SALES), "profit") == [
        (8 * line_count,)
    ]


@pytest.mark.parametrize("broadcast_bytes", [key_sets.MAX_BROADCAST_BYTES, 0])
def test_new_dimension_versions_update_facts_once_and_skip_rows_no_longer_derived(
    warehouse, monkeypatch, broadcast_bytes
):
    line_items = [
        {},
        {"order_item_id": "corrected"},
        {"order_item_id": "kept", "order_id": "O2"},
    ]
    append_raw_rows(warehouse, orders=[{}, {"order_id": "O2"}], order_items=line_items)
    build(warehouse, YESTERDAY, tables=SALES_TABLES)
    before_df = warehouse.read(FACT_SALES)

    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast_bytes)
    unknown_store_order = {
        "order_id": "O2",
        "store_id": "nowhere",
        "updated_at": LATER_UPDATED_AT,
    }
    append_raw_rows(
        warehouse,
        orders=[unknown_store_order],
        order_items=[{"order_item_id": "corrected", "quantity": "3"}],
        **NEW_VERSIONS,
    )
    build(warehouse, TODAY, "night", tables=SALES_TABLES)

    after_df = warehouse.read(FACT_SALES)
    amounts = collect_sorted_rows(
        after_df, "order_item_id", "cost_amount", "profit_amount"
    )
    assert amounts == [("I1", 10, 8), ("corrected", 15, 13), ("kept", 8, 10)]
    assert collect_sorted_rows(
        after_df, "order_item_id", "sales_key"
    ) == collect_sorted_rows(before_df, "order_item_id", "sales_key")
    for column in ("customer_key", "product_key", "loaded_at"):
        unchanged_rows = set(
            collect_sorted_rows(before_df, "order_item_id", column)
        ) & set(collect_sorted_rows(after_df, "order_item_id", column))
        assert [item_id for item_id, _ in unchanged_rows] == ["kept"]
    logged_changes = collect_sorted_rows(
        warehouse.read(change_log_table(FACT_SALES)), "order_item_id", "action"
    )
    assert logged_changes == [("I1", "updated"), ("corrected", "updated")]
    audit_df = warehouse.read(STEP_AUDIT).filter(
        f"batch_id = 'night' AND step_name = '{FACT_SALES}'"
    )
    assert collect_sorted_rows(
        audit_df, "rows_inserted", "rows_updated", "rows_processed"
    ) == [(0, 2, 3)]
