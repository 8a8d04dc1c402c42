"""Order analytics: fulfilment times, order values and active customer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.measures import SKETCH_BITS, zero_if_null
from tillhouse.functions.values import LARGE_AMOUNT, parse_time_to_second
from tillhouse.operators.running import exact_percentiles
from tillhouse.plans.star import Star
from tillhouse.sources.feeds import ORDERS

CUSTOMER_SKETCHES = "daily_customer_sketches"

_MILESTONES = ("PLACED", "SHIPPED", "DELIVERED")


def fulfilment_time_percentiles(star: Star) -> DataFrame:
    """Compute exact median shipping time and median and p95 delivery time, in seconds, per order placement month.

    Reads the raw layer because the clean table keeps only each order's latest status. Uses the first
    occurrence of each status, and ignores the status if that occurrence precedes order placement.
    """
    status_events = ORDERS.text(star.raw(ORDERS)).filter(
        F.isnotnull("order_id") & F.col("order_status").isin(*_MILESTONES)
    )
    orders = (
        status_events.withColumn("edited", parse_time_to_second(F.col("updated_at")))
        .groupBy("order_id")
        .agg(
            *(
                F.expr(f"min(edited) FILTER (WHERE order_status = '{name}') AS {name}")
                for name in _MILESTONES
            )
        )
    )
    duration_map_args = ", ".join(
        f"'{name}', bigint({name} - PLACED)" for name in _MILESTONES
    )
    durations = orders.select(
        month_start("PLACED").alias("placed_month"),
        F.expr(f"explode(map({duration_map_args})) AS (milestone, seconds)"),
    ).filter("seconds >= 0")
    percentiles = exact_percentiles(
        durations, ["placed_month", "milestone"], "seconds", {"median": 50, "p95": 95}
    )

    def get_milestone_metric(milestone: str, metric: str) -> Column:
        return F.expr(f"max({metric}) FILTER (WHERE milestone = '{milestone}')")

    return percentiles.groupBy("placed_month").agg(
        get_milestone_metric("PLACED", "n").alias("orders_placed"),
        zero_if_null(get_milestone_metric("SHIPPED", "n")).alias("orders_shipped"),
        zero_if_null(get_milestone_metric("DELIVERED", "n")).alias("orders_delivered"),
        get_milestone_metric("SHIPPED", "median").alias("median_ship_seconds"),
        get_milestone_metric("DELIVERED", "median").alias("median_delivery_seconds"),
        get_milestone_metric("DELIVERED", "p95").alias("p95_delivery_seconds"),
    )


def order_value_percentiles(star: Star, accuracy: int = 2000) -> DataFrame:
    """Estimate order value percentiles per year and currency. Each is an actual total within n / ``accuracy`` ranks."""
    orders = star.clean(ORDERS, "order_date", "currency", "total_amount").filter(
        "total_amount IS NOT NULL"
    )
    # Convert to cents: percentile_approx uses doubles, which represent whole cents exactly but not decimal fractions.
    order_stats = orders.groupBy(F.year("order_date").alias("year"), "currency").agg(
        F.count("*").alias("order_count"),
        F.min("total_amount").alias("min_amount"),
        F.percentile_approx(
            F.expr("bigint(total_amount * 100)"), [0.5, 0.9, 0.99], accuracy
        ).alias("cents"),
        F.max("total_amount").alias("max_amount"),
    )
    percentile_exprs = (
        f"cast(cents[{index}] * 0.01 AS {LARGE_AMOUNT.spark_type}) AS {name}"
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return order_stats.selectExpr(
        "year", "currency", "order_count", "min_amount", *percentile_exprs, "max_amount"
    )


def daily_customer_sketches(raw_orders: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of customers per store and day. Sketches for later raw rows can be appended."""
    orders = ORDERS.typed(raw_orders).dropna(
        subset=["customer_id", "store_id", "order_date"]
    )
    return orders.groupBy("store_id", "order_date").agg(
        F.count("*").alias("order_rows"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customer_sketch"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and in total from daily HLL sketches."""
    agg_exprs = (
        F.sum("order_rows").alias("order_rows"),
        F.hll_union_agg("customer_sketch").alias("customer_sketch"),
    )
    monthly_sketches = sketches.groupBy(
        "store_id", month_start("order_date").alias("order_month")
    ).agg(*agg_exprs)
    level = F.expr(
        "array('store_month', 'store', 'month', 'total')[int(grouping_id())] AS level"
    )
    estimate = F.hll_sketch_estimate("customer_sketch").alias("customers")
    sketch_cube = monthly_sketches.cube("store_id", "order_month").agg(
        level, *agg_exprs
    )
    return sketch_cube.select(
        "level", "store_id", "order_month", "order_rows", estimate
    )
