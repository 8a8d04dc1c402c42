"""Store performance reports: profit by store and region, target achievement, and rolling revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import to_money, zero_if_null, percentage, total
from tillhouse.operators.joins import lookup
from tillhouse.plans.marts import DAILY_SALES, mart, targets_with_actuals
from tillhouse.plans.star import Star

# 52 weeks, so year-over-year comparisons fall on the same weekday.
_DAYS_TO_YEAR_AGO = 364


def profit_by_store_and_region(star: Star) -> DataFrame:
    """Roll up all-time revenue, profit, orders and distinct customers by store, by region and overall."""
    sales = star.sales.groupBy("store_id", "customer_id").agg(
        F.sum("net_amount").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
    )
    sales = lookup(sales, star.stores.select("store_id", "region"), "store_id")
    # A rollup of empty input has no grand total. Add an all-null row to force one; its other groups are dropped below.
    sales = sales.unionByName(
        sales.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    rollup_df = sales.rollup("region", "store_id").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level"
        ),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        zero_if_null(F.sum("orders")).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    margin = percentage("profit", "revenue").alias("profit_margin")
    return rollup_df.filter("level = 'total' OR customer_count > 0").select(
        "level",
        "region",
        "store_id",
        "revenue",
        "profit",
        "order_count",
        "customer_count",
        margin,
    )


def target_achievement(star: Star, today: date) -> DataFrame:
    """Compare each store's sales and profit with its targets, for months with a target through the current month."""
    targets_to_date = targets_with_actuals(star).filter(
        f"year * 100 + month <= {today.year * 100 + today.month}"
    )
    return targets_to_date.groupBy("store_id").agg(
        F.count("*").alias("months"),
        F.expr("count_if(actual_sales >= sales_target) AS months_met"),
        total("actual_sales").alias("actual_sales"),
        total("sales_target").alias("sales_target"),
        percentage(F.sum("actual_sales"), F.sum("sales_target")).alias(
            "sales_achievement"
        ),
        total("actual_profit").alias("actual_profit"),
        total("profit_target").alias("profit_target"),
        percentage(F.sum("actual_profit"), F.sum("profit_target")).alias(
            "profit_achievement"
        ),
    )


def rolling_revenue(star: Star, today: date) -> DataFrame:
    """Compute trailing, year-to-date and prior-year net sales for every day from a store's first sale to ``today``."""
    store_window = Window.partitionBy("store_id").orderBy("sales_date")
    daily_sales = (
        mart(star, DAILY_SALES)
        .filter(F.col("sales_date") <= F.lit(today))
        .groupBy("store_id", "sales_date")
    )
    daily_sales = daily_sales.agg(F.sum("net_sales").alias("sold"))
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("sales_date").over(store_window), 1), F.lit(today)
    )
    gap_filled_sales = (
        daily_sales.withColumn("last_idle_day", gap_end_date)
        .selectExpr(
            "store_id",
            "sold",
            "posexplode(sequence(sales_date, last_idle_day)) AS (days_idle, sales_date)",
        )
        .select(
            "store_id",
            "sales_date",
            to_money(F.expr("if(days_idle = 0, ifnull(sold, 0), 0)")).alias(
                "net_sales"
            ),
        )
    )

    def trailing_sum(num_days: int) -> Column:
        return to_money(
            F.col("so_far") - zero_if_null(F.lag("so_far", num_days).over(store_window))
        )

    ytd_window = Window.partitionBy("store_id", F.year("sales_date")).orderBy(
        "sales_date"
    )
    return (
        gap_filled_sales.withColumn("so_far", F.sum("net_sales").over(store_window))
        .withColumns({"net_7_days": trailing_sum(7), "net_28_days": trailing_sum(28)})
        .withColumn("net_year_to_date", to_money(F.sum("net_sales").over(ytd_window)))
        .withColumn(
            "net_28_days_year_ago",
            F.lag("net_28_days", _DAYS_TO_YEAR_AGO).over(store_window),
        )
        .drop("so_far")
    )
