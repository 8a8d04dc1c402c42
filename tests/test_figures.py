"""Tests for marts and reports against hand-calculated results on a small dataset.

line  order  day         customer  store  product   units  gross  net  cost
I1    O1     2025-01-15  C1        S1     P1 Toys   2      20     18   8
I2    O1     2025-01-15  C1        S1     P2 Books  1      30     30   10
I3    O2     2025-01-15  C2        S1     P1 Toys   1      10     10   4     cancelled
I4    O3     2025-02-10  C1        S2     P1 Toys   4      40     40   16    S2 has no target
I5    O4     2017-12-31  C2        S1     P2 Books  1      30     30   10    before the date dimension starts
I6    O5     2025-01-15  C2        S1     P1 Toys                            unknown status

Returns: one unit of I1 in February, one of I2 in March (a month with no book sales), and one of I6 in January.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support.shop import LATER_UPDATED_AT, append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.plans import marts
from tillhouse.plans.build import build
from tillhouse.plans.star import StoredStar
from tillhouse.queries.setting import TODAY, create_empty_warehouse
from tillhouse.reports.menu import build_report_registry
from tillhouse.sources.warehouse import Warehouse


def parse_rows(header: str, *rows: str) -> list[dict]:
    return [dict(zip(header.split(), row.split())) for row in rows]


@pytest.fixture(scope="module")
def shop(spark) -> Warehouse:
    append_raw_rows(
        warehouse := create_empty_warehouse(spark),
        customers=parse_rows("customer_id customer_segment", "C1 Gold", "C2 Basic"),
        products=parse_rows(
            "product_id category unit_cost", "P1 Toys 4", "P2 Books 10"
        ),
        stores=parse_rows(
            "store_id store_name region", "S1 Main North", "S2 Harbour South"
        ),
        orders=parse_rows(
            "order_id order_date customer_id store_id order_status",
            "O1 2025-01-15 C1 S1 PLACED",
            "O2 2025-01-15 C2 S1 CANCELLED",
            "O3 2025-02-10 C1 S2 DELIVERED",
            "O4 2017-12-31 C2 S1 DELIVERED",
            "O5 2025-01-15 C2 S1 LOST",
        ),
        order_items=parse_rows(
            "order_item_id order_id product_id quantity unit_price discount_amount tax_amount",
            "I1 O1 P1 2 10 3 1",
            "I2 O1 P2 1 30 0 0",
            "I3 O2 P1 1 10 0 0",
            "I4 O3 P1 4 10 0 0",
            "I5 O4 P2 1 30 0 0",
            "I6 O5 P1 1 10 0 0",
        ),
        returns=parse_rows(
            "return_id order_item_id return_date refund_amount",
            "R1 I1 2025-02-01 9",
            "R2 I2 2025-03-01 30",
            "R3 I6 2025-01-20 10",
        ),
        sales_targets=parse_rows("store_id month sales_target", "S1 1 50", "S1 02 20"),
    )
    build(warehouse, TODAY)
    marts.refresh_marts(warehouse, marts.MARTS)
    return warehouse


def format_rows(df, columns: str) -> list[str]:
    """Format the sorted rows as space-separated strings, stripping trailing zeros from decimals."""

    def format_value(value: object) -> str:
        return f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)

    return [
        " ".join(map(format_value, row))
        for row in collect_sorted_rows(df, *columns.split())
    ]


@pytest.mark.parametrize(
    "mart, columns, expected",
    [
        (
            marts.DAILY_SALES,
            "sales_date store_name channel_code gross_sales net_sales profit order_count customer_count units_sold",
            [
                "2025-01-15 Main WEB 60 58 36 2 2 4",
                "2025-02-10 Harbour WEB 40 40 24 1 1 4",
            ],
        ),
        (
            marts.MONTHLY_PRODUCT,
            "month product_id revenue profit units_sold units_returned return_rate",
            ["1 P1 28 16 3 1 33.33", "1 P2 30 20 1 0 0", "2 P1 40 24 4 1 25"],
        ),
        (
            marts.CUSTOMER_360,
            "customer_id total_spent total_orders average_order_value first_order_date preferred_category return_rate",
            ["C1 88 2 44 2025-01-15 Toys 28.57", "C2 10 1 10 2025-01-15 Books 100"],
        ),
        (
            marts.STORE_TARGET,
            "store_id month actual_sales sales_target target_variance target_achievement_percentage",
            ["S1 1 58 50 8 116", "S1 2 0 20 -20 0"],
        ),
        (
            marts.MONTHLY_STORE,
            "month_number store_id revenue profit units_sold order_count",
            ["1 S1 58 36 4 2", "2 S2 40 24 4 1"],
        ),
    ],
)
def test_mart(shop, mart, columns, expected):
    assert format_rows(shop.read(mart), columns) == expected


EXPECTED_REPORTS = {
    "executive_kpis": ["130 128 80 9 49 4 2 32 62.5"],
    "revenue_vs_target": [
        "2025 1 58 58 50 116 None None",
        "2025 2 40 0 20 0 None None",
    ],
    "top_bottom_products": [
        "bottom 1 P2 None Books 30 1",
        "bottom 2 P1 None Toys 68 7",
        "top 1 P1 None Toys 68 7",
        "top 2 P2 None Books 30 1",
    ],
    "category_performance": ["Books 1 30 20 1 0 0 0", "Toys 1 68 40 7 2 29.17 28.57"],
    "discount_impact": [
        "Books none 2 2 60 0 60 40 1 66.67",
        "Toys medium 1 2 20 3 18 10 2 55.56",
        "Toys none 2 5 50 0 50 30 2.5 60",
    ],
    "return_rates": [
        "2025 1 P1 3 1 9 33.33",
        "2025 1 P2 1 1 30 100",
        "2025 2 P1 4 0 0 0",
    ],
    "top_customers": [
        "1 C1 None None Gold 88 2 44 2025-02-10 Toys 28.57",
        "2 C2 None None Basic 10 1 10 2025-01-15 Books 100",
    ],
    "segment_revenue": ["Basic 1 1 10 10 10.2", "Gold 1 2 88 88 89.8"],
    "new_vs_returning": ["2025 1 new 2 2 58", "2025 2 returning 1 1 40"],
    "cohort_retention": [
        "2017-12-01 0 1 1 1 100",
        "2017-12-01 85 1 1 2 100",
        "2025-01-01 0 1 1 1 100",
        "2025-01-01 1 1 1 1 100",
    ],
    "value_deciles": ["C1 88 1 1 88 89.8", "C2 10 2 6 98 100"],
    "store_region_profit": [
        "region North None 88 56 3 2 63.64",
        "region South None 40 24 1 1 60",
        "store North S1 88 56 3 2 63.64",
        "store South S2 40 24 1 1 60",
        "total None None 128 80 4 2 62.5",
    ],
    "target_achievement": ["S1 2 1 58 70 82.86 36 None None"],
    # All rows were loaded in 2026, after their months had closed.
    "restatements": ["2025-01-01 S1 0 58 0 0 58", "2025-02-01 S2 0 40 0 0 40"],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(shop, name):
    assert (
        format_rows(build_report_registry(shop, StoredStar(shop), TODAY)[name](), "*")
        == EXPECTED_REPORTS[name]
    )


def test_rolling_revenue_applies_seven_day_window_and_prior_year_lookback(shop):
    rolling_df = build_report_registry(shop, StoredStar(shop), TODAY)[
        "rolling_revenue"
    ]()
    boundary_days_df = rolling_df.filter(
        "store_id = 'S1' AND string(sales_date) IN ('2025-01-21', '2025-01-22', '2026-01-14')"
    )
    expected = [
        "S1 2025-01-21 0 58 58 58 None",
        "S1 2025-01-22 0 0 58 58 None",
        "S1 2026-01-14 0 0 0 0 58",
    ]
    assert format_rows(boundary_days_df, "*") == expected


def test_invalid_update_does_not_replace_clean_record(warehouse):
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=["customers_clean"])
    append_raw_rows(
        warehouse, customers=[{"email": "broken", "updated_at": LATER_UPDATED_AT}]
    )
    build(warehouse, TODAY, tables=["customers_clean"])
    assert collect_sorted_rows(warehouse.read("customers_clean"), "email") == [
        ("one@mail.example",)
    ]


def test_scd2_versions_do_not_split_monthly_product_rows_or_inflate_customer_count(
    warehouse,
):
    append_raw_rows(warehouse)
    build(warehouse, date(2026, 1, 1))
    new_version = {"updated_at": LATER_UPDATED_AT}
    changes = {
        "products": [new_version | {"category": "Games"}],
        "customers": [new_version | {"city": "Beton"}],
    }
    append_raw_rows(warehouse, order_items=[{"order_item_id": "I2"}], **changes)
    build(warehouse, TODAY)
    star = StoredStar(warehouse)
    assert format_rows(marts.monthly_product(star), "category units_sold") == [
        "Games 4"
    ]
    assert format_rows(marts.daily_sales(star), "customer_count") == ["1"]
