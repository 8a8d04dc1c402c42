from __future__ import annotations

import pytest

from tests.support.tables import collect_sorted_rows
from tillhouse.operators import rows
from tillhouse.plans import marts
from tillhouse.plans.star import StoredStar
from tillhouse.session import materialize


@pytest.fixture
def star(large_tables, warehouse, line_count) -> StoredStar:
    """Build a star schema of single-item orders, two per customer. Each of 200 products sells once in each of 100 months."""
    star = StoredStar(warehouse)
    sales_df = large_tables.range(line_count).selectExpr(
        "string(id) AS order_id",
        f"string(id % {line_count // 2}) AS customer_id",
        "string(id % 200) AS product_id",
        "int(20180101 + id div 2000 * 10000 + id div 200 % 10 * 100) AS date_key",
        "2 AS quantity",
        "10.00 AS net_amount",
        "4.00 AS profit_amount",
    )
    star.sales = materialize(sales_df.coalesce(1))
    star.returns = star.sales.filter("order_id = '0'").selectExpr(
        "customer_id",
        "product_id",
        "date_key AS return_date_key",
        "1 AS return_quantity",
    )
    star.products = large_tables.range(200).selectExpr(
        "string(id) AS product_id", "'Ball' AS product_name", "'Toys' AS category"
    )
    return star


def test_customer_mart_shuffles_line_items_once_by_product_and_once_by_customer(
    spark, star, line_count, shuffled_rows
):
    def check_mart() -> None:
        actual = collect_sorted_rows(
            marts.customer_360(star),
            "lifetime_value",
            "total_orders",
            "preferred_category",
            "return_rate",
        )
        assert actual == [(20, 2, "Toys", 0)] * (line_count // 2 - 1) + [
            (20, 2, "Toys", 25)
        ]

    assert shuffled_rows(spark, check_mart) < 2.5 * line_count


def test_skewed_keys_are_aggregated_before_shuffle(spark, monkeypatch, shuffled_rows):
    monkeypatch.setattr(rows, "CROWD_ROWS", 100)
    df = spark.range(5000).selectExpr("if(id < 10, nullif(id % 2, 0), 2) AS key")

    def check_key_counts() -> None:
        counts_df = rows.summarize_per_key(
            df, "key", lambda subset_df: subset_df.groupBy("key").count(), df
        )
        assert collect_sorted_rows(counts_df) == [(None, 5), (1, 5), (2, 4990)]

    assert shuffled_rows(spark, check_key_counts) < 500


def test_product_mart_aggregates_and_adds_product_names_in_one_shuffle(
    spark, star, line_count, shuffled_rows
):
    def check_mart() -> None:
        actual = collect_sorted_rows(
            marts.monthly_product(star), "product_name", "revenue", "units_returned"
        )
        assert actual == [("Ball", 10, 0)] * (line_count - 1) + [("Ball", 10, 1)]

    assert shuffled_rows(spark, check_mart) < 1.5 * line_count
