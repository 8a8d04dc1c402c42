from __future__ import annotations

from tests.support.shop import append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.plans.star import PrescannedStar, StoredStar
from tillhouse.queries.setting import TODAY
from tillhouse.sources.feeds import ORDER_ITEMS


def test_line_item_validation_shuffles_raw_order_ids_once(
    large_tables, warehouse, shuffled_rows
):
    orders = [{"order_id": f"O{i}"} for i in range(2000)]
    append_raw_rows(
        warehouse,
        orders=[*orders, {}],
        order_items=[{}, {"order_item_id": "orphan", "order_id": "nowhere"}],
    )
    star = PrescannedStar(StoredStar(warehouse).raw, TODAY)
    assert shuffled_rows(large_tables, lambda: star.checked(ORDER_ITEMS)) < 1.5 * len(
        orders
    )
    assert collect_sorted_rows(star.clean(ORDER_ITEMS, "order_id")) == [("I1", "O1")]
