"""A minimal retail dataset with valid defaults for tests to override. All names and addresses are synthetic."""

from __future__ import annotations

from tests.support.tables import Record, create_raw_df
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SALES_TARGETS,
    STORES,
)
from tillhouse.sources.warehouse import Warehouse

UPDATED_AT = "2025-01-01T00:00:00"
LATER_UPDATED_AT = "2025-02-01T00:00:00"

VALID_ROWS = {
    CUSTOMERS: {
        "customer_id": "C1",
        "email": "one@mail.example",
        "city": "Aton",
        "updated_at": UPDATED_AT,
    },
    PRODUCTS: {
        "product_id": "P1",
        "category": "Toys",
        "unit_cost": "4",
        "list_price": "10",
        "updated_at": UPDATED_AT,
    },
    ORDERS: {
        "order_id": "O1",
        "customer_id": "C1",
        "store_id": "S1",
        "order_date": "2025-01-15",
        "order_status": "PLACED",
        "currency": "EUR",
        "total_amount": "20",
        "created_at": UPDATED_AT,
        "updated_at": UPDATED_AT,
    },
    ORDER_ITEMS: {
        "order_item_id": "I1",
        "order_id": "O1",
        "product_id": "P1",
        "quantity": "2",
        "unit_price": "10",
        "discount_amount": "3",
        "tax_amount": "1",
    },
    RETURNS: {
        "return_id": "R1",
        "order_item_id": "I1",
        "return_date": "2025-01-20",
        "return_quantity": "1",
        "refund_amount": "9",
    },
    STORES: {"store_id": "S1", "store_name": "Main", "region": "North"},
    SALES_TARGETS: {
        "store_id": "S1",
        "year": "2025",
        "month": "1",
        "sales_target": "36",
    },
}


def append_raw_rows(warehouse: Warehouse, **changes: list[Record]) -> None:
    """Append raw rows by feed name, each specified as overrides of the feed's default valid row.

    An omitted feed is seeded with its default row only if its raw table doesn't exist yet.
    """
    for feed in FEEDS:
        if feed.name in changes or not warehouse.has(feed.raw_table):
            rows = (
                VALID_ROWS[feed] | overrides
                for overrides in changes.get(feed.name, [{}])
            )
            warehouse.commit(
                warehouse.append(
                    feed.raw_table,
                    create_raw_df(warehouse.spark, feed, *rows).coalesce(1),
                )
            )
