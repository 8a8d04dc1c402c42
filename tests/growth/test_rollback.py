from __future__ import annotations

import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.plans.build import build
from tillhouse.plans.drills import FaultInjectingWarehouse, expect_injected_failure
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.rollback import roll_back
from tillhouse.queries.setting import TODAY


@pytest.fixture
def bad_batch(spark):
    return spark.sql("SELECT 'bad' AS batch_id")


def test_rollback_recomputes_only_affected_line_items_and_deletes_stale_rows(
    large_tables, warehouse, bad_batch, shuffled_rows
):
    line_items = [{"order_item_id": f"I{i}"} for i in range(4000)]
    line_items += [
        {"order_item_id": "wrong", "batch_id": "bad"},
        {"order_item_id": "left", "order_id": "O2"},
    ]
    append_raw_rows(warehouse, orders=[{}, {"order_id": "O2"}], order_items=line_items)
    build(warehouse, TODAY)
    append_raw_rows(
        warehouse,
        orders=[
            {
                "order_id": "O2",
                "order_status": "UNHEARD_OF",
                "updated_at": LATER_UPDATED_AT,
            }
        ],
    )
    build(warehouse, TODAY)
    assert warehouse.read(FACT_SALES).count() == 4002
    assert shuffled_rows(
        large_tables, lambda: roll_back(warehouse, bad_batch, TODAY)
    ) < 1.5 * len(line_items)
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "count(*)", "max(order_item_id)"
    ) == [(4000, "I999")]


def test_rollback_recovers_from_earlier_interrupted_rollback(
    spark, warehouse, bad_batch
):
    append_raw_rows(
        warehouse, order_items=[{}, {"order_item_id": "wrong", "batch_id": "bad"}]
    )
    build(warehouse, TODAY)
    with expect_injected_failure():
        roll_back(
            FaultInjectingWarehouse(warehouse, "rejected_records"), bad_batch, TODAY
        )
    warehouse.refresh()
    build(warehouse, TODAY)
    roll_back(warehouse, spark.sql("SELECT 'other' AS batch_id"), TODAY)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "order_item_id") == [("I1",)]
