"""Product performance reports: best and worst sellers, categories, discounts, returns, and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    SHARE_TYPE,
    to_money,
    zero_if_null,
    percentage,
    ratio,
    total,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.rows import top_n, union_by_name
from tillhouse.plans.marts import MONTHLY_PRODUCT, with_year_month, mart, with_category
from tillhouse.plans.star import Star
from tillhouse.session import materialize
from tillhouse.sources.feeds import ORDER_ITEMS


def best_and_worst_sellers(star: Star, count: int = 10) -> DataFrame:
    """Return the top and bottom ``count`` products by revenue, excluding products with null revenue."""
    product_sales = with_year_month(star.sales).groupBy("product_id")
    product_sales = product_sales.agg(
        total("net_amount").alias("revenue"), F.sum("quantity").alias("units_sold")
    )
    product_sales = product_sales.filter("revenue IS NOT NULL")
    ranked = union_by_name(
        top_n(product_sales, [revenue_order, F.asc("product_id")], count).withColumn(
            "ranking", F.lit(ranking)
        )
        for ranking, revenue_order in {
            "top": F.desc("revenue"),
            "bottom": F.asc("revenue"),
        }.items()
    )
    report = star.products.join(F.broadcast(ranked), "product_id")
    report = report.select(
        "ranking",
        "position",
        "product_id",
        "product_name",
        "category",
        "revenue",
        "units_sold",
    )
    return report.orderBy(F.desc("ranking"), "position").limit(2 * count)


def category_performance(star: Star) -> DataFrame:
    """Aggregate sales by category, with the average monthly product return rate and the overall unit return rate."""
    by_category = mart(star, MONTHLY_PRODUCT).groupBy("category")
    return by_category.agg(
        F.count_distinct("product_id").alias("product_count"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_returned").alias("units_returned"),
        ratio(F.sum("return_rate"), F.count("return_rate")).alias(
            "average_return_rate"
        ),
    ).withColumn("overall_return_rate", percentage("units_returned", "units_sold"))


def discount_impact(star: Star) -> DataFrame:
    """Aggregate volume and margin by category and discount band: none, light (<= 10%), medium (<= 25%) or deep."""
    band_sql = """CASE WHEN discount_amount IS NULL OR gross_amount IS NULL THEN 'unknown'
                   WHEN discount_amount <= 0 THEN 'none'
                   WHEN discount_amount <= 0.10 * gross_amount THEN 'light'
                   WHEN discount_amount <= 0.25 * gross_amount THEN 'medium'
                   ELSE 'deep' END AS discount_band"""
    by_band = with_category(star.sales, star.products).groupBy(
        "category", F.expr(band_sql)
    )
    return by_band.agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        total("gross_amount").alias("gross_sales"),
        total("discount_amount").alias("discounts"),
        total("net_amount").alias("net_sales"),
        total("profit_amount").alias("profit"),
    ).withColumns(
        {
            "units_per_line": ratio("units_sold", "line_count"),
            "profit_margin": percentage("profit", "net_sales"),
        }
    )


def return_rates_by_sale_month(star: Star) -> DataFrame:
    """Compute product return rates by month of sale, capping returned units at each order line's quantity."""
    returns = star.returns.groupBy("order_item_id").agg(
        F.sum("return_quantity").alias("returned"),
        F.sum("refund_amount").alias("refunded"),
    )
    by_month = (
        with_year_month(star.sales)
        .join(returns, "order_item_id", "left")
        .groupBy("year", "month", "product_id")
    )
    return by_month.agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.least(zero_if_null("returned"), "quantity")).alias("units_returned"),
        to_money(zero_if_null(F.sum("refunded"))).alias("refunds"),
    ).withColumn("return_rate", percentage("units_returned", "units_sold", SHARE_TYPE))


def bought_together(star: Star, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders. A lift of 1 indicates independence."""
    items = star.clean(ORDER_ITEMS, "order_id", "product_id")
    basket_items = materialize(
        items.selectExpr("order_id AS basket", "product_id AS item").distinct(),
        "members",
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    order_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders)
    for side in "ab":
        pairs = lookup(
            pairs,
            order_counts.selectExpr(f"item AS {side}", f"count AS orders_{side}"),
            side,
            "inner",
        )
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_orders",
        "orders_a",
        "orders_b",
        "shared / orders_a AS confidence_a_to_b",
        "shared / orders_b AS confidence_b_to_a",
    ).withColumn("lift", F.col("confidence_a_to_b") * basket_count / F.col("orders_b"))
