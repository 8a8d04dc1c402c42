from __future__ import annotations

import pytest

from tests.support.shop import append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.operators import rows
from tillhouse.plans.raw_compaction import archive_table, compact_raw_layer
from tillhouse.queries.setting import create_warehouse_from_raw
from tillhouse.sources.feeds import ORDER_ITEMS


def test_compaction_shuffles_each_row_once(
    spark, many_lines_dir, line_count, shuffled_rows
):
    warehouse = create_warehouse_from_raw(spark, many_lines_dir)
    assert (
        shuffled_rows(spark, lambda: compact_raw_layer(warehouse, [ORDER_ITEMS]))
        < 1.5 * line_count
    )
    assert warehouse.read(ORDER_ITEMS.raw_table).count() == line_count


@pytest.mark.parametrize("crowd_rows", [1, 100])
def test_compaction_retains_same_record_regardless_of_key_skew(
    warehouse, monkeypatch, crowd_rows
):
    monkeypatch.setattr(rows, "CROWD_ROWS", crowd_rows)
    records = [("I1", "a"), (None, "a"), ("", "b"), ("", "b")]
    append_raw_rows(
        warehouse,
        order_items=[
            {"order_item_id": item_id, "batch_id": batch_id}
            for item_id, batch_id in records
        ],
    )
    compact_raw_layer(warehouse, [ORDER_ITEMS])
    tables = ORDER_ITEMS.raw_table, archive_table(ORDER_ITEMS)
    retained_rows, archived_rows = (
        collect_sorted_rows(warehouse.read(table), "order_item_id", "batch_id")
        for table in tables
    )
    assert (retained_rows, archived_rows) == (
        [("", "b"), ("I1", "a")],
        [(None, "a"), ("", "b")],
    )
