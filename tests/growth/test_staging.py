from __future__ import annotations

from tests.support.shop import append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.operators import rows
from tillhouse.plans.build import build
from tillhouse.plans.staging import STAGED_FEEDS
from tillhouse.queries.setting import TODAY, create_warehouse_from_raw


def test_build_shuffles_each_line_item_once_during_staging(
    large_tables, many_lines_dir, line_count, shuffled_rows
):
    warehouse = create_warehouse_from_raw(large_tables, many_lines_dir)
    tables = [feed.clean_table for feed in STAGED_FEEDS[:4]]
    assert (
        shuffled_rows(large_tables, lambda: build(warehouse, TODAY, tables=tables))
        < 1.5 * line_count
    )
    assert warehouse.read("order_items_clean").count() == line_count


def test_skewed_keys_are_deduplicated_before_shuffle(
    spark, warehouse, monkeypatch, shuffled_rows
):
    monkeypatch.setattr(rows, "CROWD_ROWS", 100)
    append_raw_rows(
        warehouse,
        customers=[{"customer_id": "C2"}, *({"city": f"{i:04}"} for i in range(2000))],
    )
    assert (
        shuffled_rows(
            spark, lambda: build(warehouse, TODAY, tables=["customers_clean"])
        )
        < 20
    )
    assert collect_sorted_rows(
        warehouse.read("customers_clean"), "customer_id", "city"
    ) == [("C1", "1999"), ("C2", "Aton")]
