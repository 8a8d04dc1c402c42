"""Reconciliation checks between warehouse layers, orders and their lines, and returns and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import to_money, zero_if_null, total
from tillhouse.functions.rules import holds
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.plans.facts import ITEM_COLUMNS, RETURN_COLUMNS
from tillhouse.plans.marts import DAILY_SALES
from tillhouse.plans.star import Star, StoredStar
from tillhouse.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS
from tillhouse.sources.warehouse import Warehouse


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Run six checks across the stored layers, each comparing an observed row count with its bound."""
    star = StoredStar(warehouse)

    def find_duplicate_customers(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").count().filter("count > 1")

    observed = {
        "clean_customers_within_raw": star.clean(CUSTOMERS),
        "no_duplicate_clean_customers": find_duplicate_customers(star.clean(CUSTOMERS)),
        "one_current_customer_version": find_duplicate_customers(star.customers),
        "no_null_fact_keys": star.sales.filter(
            F.isnull(DIM_CUSTOMER.surrogate) | F.isnull(DIM_PRODUCT.surrogate)
        ),
        "fact_within_clean_items": star.sales,
        "daily_mart_populated": warehouse.read(DAILY_SALES),
    }
    bounds = {
        "clean_customers_within_raw": star.raw(CUSTOMERS),
        "fact_within_clean_items": star.clean(ORDER_ITEMS),
    }
    counts = union_by_name(
        df.selectExpr(
            f"'{name}' AS check_name", f"'{side}' AS side", "count(*) AS row_count"
        )
        for side, tables in {"observed": observed, "bound": bounds}.items()
        for name, df in tables.items()
    )
    checks = (
        counts.groupBy("check_name")
        .pivot("side", ["observed", "bound"])
        .sum("row_count")
        .fillna(0)
    )
    passed_sql = (
        "if(check_name = 'daily_mart_populated', observed > bound, observed <= bound)"
    )
    return checks.withColumn("passed", F.expr(passed_sql))


def find_order_total_mismatches(star: Star) -> DataFrame:
    """Return clean orders with no clean lines, no total, or a total that differs from the sum of quantity times price."""
    line_totals = star.clean(ORDER_ITEMS, "order_id", "quantity", "unit_price").groupBy(
        "order_id"
    )
    line_totals = line_totals.agg(
        F.count("*").alias("item_count"),
        F.expr("sum(quantity * unit_price) AS items_total"),
    )
    finding_sql = """CASE WHEN item_count = 0 THEN 'no_items'
                      WHEN total_amount IS NULL THEN 'no_total'
                      WHEN difference IS DISTINCT FROM 0 THEN 'mismatch' END"""
    return (
        star.clean(ORDERS, "order_date", "currency", "total_amount")
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "currency",
            "total_amount",
            zero_if_null("item_count").alias("item_count"),
            to_money(zero_if_null("items_total")).alias("items_total"),
            to_money(F.col("total_amount") - zero_if_null("items_total")).alias(
                "difference"
            ),
        )
        .withColumn("finding", F.expr(finding_sql))
        .filter("finding IS NOT NULL")
    )


def inconsistent_returns(star: Star) -> DataFrame:
    """Find order lines with more units returned than sold, more refunded than paid, or a return dated before the order."""
    return_totals = star.clean(RETURNS, *RETURN_COLUMNS).groupBy("order_item_id")
    return_totals = return_totals.agg(
        F.count("*").alias("return_count"),
        F.sum("return_quantity").alias("returned_quantity"),
        total("refund_amount").alias("refunded"),
        F.min("return_date").alias("first_return_date"),
    )
    returned_items = (
        star.narrowed_to_returns()
        .clean(ORDER_ITEMS, *ITEM_COLUMNS)
        .join(return_totals, "order_item_id")
    )
    return (
        lookup(returned_items, star.clean(ORDERS, "order_date"), "order_id", "inner")
        .withColumn(
            "paid",
            to_money(F.expr("quantity * unit_price - discount_amount + tax_amount")),
        )
        .select(
            "order_item_id",
            "order_id",
            "quantity",
            "paid",
            "return_count",
            "returned_quantity",
            "refunded",
            holds(F.expr("returned_quantity > quantity")).alias("over_returned"),
            holds(F.expr("refunded > paid")).alias("over_refunded"),
            holds(F.expr("first_return_date < order_date")).alias("returned_early"),
        )
        .filter("over_returned OR over_refunded OR returned_early")
    )
