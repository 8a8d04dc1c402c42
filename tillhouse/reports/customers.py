"""Customer analytics: lifetime value, segment revenue and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.measures import SHARE_TYPE, to_money, percentage, ratio, total
from tillhouse.operators.rows import top_n
from tillhouse.operators.running import with_global_position
from tillhouse.plans.identity import resolve_identities
from tillhouse.plans.marts import (
    CUSTOMER_360,
    customer_purchases,
    with_year_month,
    mart,
)
from tillhouse.plans.star import Star
from tillhouse.sources.feeds import CUSTOMERS, ORDERS


def _get_customer_purchases(star: Star) -> DataFrame:
    """Read the customer mart if stored; otherwise compute only its purchase metrics, which need no returns data."""
    stored_mart = star.stored(CUSTOMER_360)
    return customer_purchases(star.sales) if stored_mart is None else stored_mart


def top_customers(star: Star, count: int = 10) -> DataFrame:
    """Return the top customers by lifetime value, with their current name and segment."""
    customer_values = mart(star, CUSTOMER_360).filter("lifetime_value IS NOT NULL")
    top_ranked = top_n(
        customer_values, [F.desc("lifetime_value"), F.asc("customer_id")], count
    )
    enriched = (
        star.customers.join(F.broadcast(top_ranked), "customer_id")
        .orderBy("position")
        .limit(count)
    )
    return enriched.select(
        "position",
        "customer_id",
        "first_name",
        "last_name",
        "customer_segment",
        "lifetime_value",
        "total_orders",
        "average_order_value",
        "last_order_date",
        "preferred_category",
        "return_rate",
    )


def segment_revenue(star: Star) -> DataFrame:
    """Aggregate revenue by segment, attributing each customer's full history to their current segment."""
    customers = _get_customer_purchases(star).join(
        star.customers.select("customer_id", "customer_segment"), "customer_id"
    )
    segments = customers.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("total_orders").alias("total_orders"),
        total("lifetime_value").alias("revenue"),
    )
    return segments.withColumns(
        {
            "average_lifetime_value": ratio("revenue", "customer_count"),
            "revenue_share": percentage(
                "revenue", F.sum("revenue").over(Window.partitionBy())
            ),
        }
    )


def segment_moves(customer_history: DataFrame) -> DataFrame:
    """Count yearly segment transitions in the customer dimension, with the average days in the previous segment."""
    version_window = Window.partitionBy("customer_id").orderBy("version")
    segment_starts = customer_history.withColumn(
        "from_segment", F.lag("customer_segment").over(version_window)
    )
    segment_starts = segment_starts.filter(
        "version = 1 OR from_segment IS DISTINCT FROM customer_segment"
    )
    transitions = segment_starts.withColumn(
        "stay",
        F.datediff("effective_from", F.lag("effective_from").over(version_window)),
    )
    return (
        transitions.filter("version > 1")
        .groupBy(
            F.year("effective_from").alias("year"),
            "from_segment",
            F.col("customer_segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("move_count"),
            ratio(F.sum("stay"), F.count("*")).alias("average_days_before_move"),
        )
    )


def lifetime_value_by_person(star: Star) -> DataFrame:
    """Aggregate purchases per person across all accounts linked by a shared email or phone number."""
    accounts = _get_customer_purchases(star).join(
        resolve_identities(star.raw(CUSTOMERS)), "customer_id"
    )
    return accounts.groupBy("person_id", "account_count").agg(
        F.count("*").alias("buying_accounts"),
        total("lifetime_value").alias("lifetime_value"),
        F.sum("total_orders").alias("total_orders"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def new_and_returning(star: Star) -> DataFrame:
    """Aggregate monthly customers, orders and revenue. Customers are new for the whole month of their first sale."""
    customer_months = with_year_month(star.sales).groupBy(
        "customer_id", "year", "month"
    )
    customer_months = customer_months.agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net_amount").alias("spent")
    )
    is_first_month = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("year", "month"))
        == 1
    )
    return (
        customer_months.withColumn(
            "customer_type", F.when(is_first_month, "new").otherwise("returning")
        )
        .groupBy("year", "month", "customer_type")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            total("spent").alias("revenue"),
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = star.clean(ORDERS, "customer_id", "order_date")
    customer_months = orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    ).count()
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(order_month, cohort_month)) AS months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = percentage("active_customers", "cohort_size", SHARE_TYPE).alias(
        "retention_percentage"
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "order_count",
        retention,
    )


def rank_by_lifetime_value(star: Star) -> DataFrame:
    """Rank customers by lifetime value, with decile and cumulative revenue share."""
    customer_values = (
        _get_customer_purchases(star)
        .select("customer_id", "lifetime_value")
        .filter("lifetime_value IS NOT NULL")
    )
    sort_order = [F.desc("lifetime_value"), F.asc("customer_id")]
    return with_global_position(
        customer_values, sort_order, summing="lifetime_value"
    ).select(
        "customer_id",
        "lifetime_value",
        "position",
        F.expr("int(1 + 10 * (position - 1) div row_count) AS decile"),
        to_money("running_sum").alias("cumulative_value"),
        percentage("running_sum", "whole_sum").alias("cumulative_share"),
    )
