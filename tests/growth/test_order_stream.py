from __future__ import annotations

from functools import partial

from tests.support.shop import VALID_ROWS
from tests.support.tables import create_raw_df, collect_sorted_rows
from tillhouse.queries.setting import TODAY
from tillhouse.sources.feeds import ORDERS
from tillhouse.streaming.orders import start_order_upsert
from tillhouse.streaming.replay import replay


def test_customer_lookup_does_not_shuffle_streaming_orders(
    large_tables, warehouse, written_plans
):
    order = VALID_ROWS[ORDERS]
    customers_df = large_tables.createDataFrame([("C1",)], "customer_id string")
    orders_df = create_raw_df(
        large_tables, ORDERS, order, order | {"order_id": "O2", "customer_id": "nobody"}
    )
    start_query = partial(
        start_order_upsert,
        warehouse,
        customers=lambda: customers_df,
        today=lambda: TODAY,
    )
    replay([orders_df], "ingestion_timestamp", start_query, 1)
    plans = "".join(written_plans.values())
    assert (
        "rangepartitioning(order_id" in plans
        and "hashpartitioning(customer_id" not in plans
    )
    assert collect_sorted_rows(warehouse.read(ORDERS.clean_table), "order_id") == [
        ("O1",)
    ]
