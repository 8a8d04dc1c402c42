from __future__ import annotations

from tests.support.shop import append_raw_rows
from tillhouse.plans.build import build
from tillhouse.plans.staging import STAGED_FEEDS
from tillhouse.queries.setting import TODAY


def test_parent_lookup_does_not_shuffle_new_line_items(
    large_tables, warehouse, line_count, shuffled_rows
):
    tables = [feed.clean_table for feed in STAGED_FEEDS[:4]]
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=tables)
    append_raw_rows(
        warehouse, order_items=[{"order_item_id": f"I{i}"} for i in range(line_count)]
    )
    assert (
        shuffled_rows(large_tables, lambda: build(warehouse, TODAY, tables=tables))
        < 3.5 * line_count
    )
    assert warehouse.read("order_items_clean").count() == line_count
