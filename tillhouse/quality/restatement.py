"""Restatements of each store's monthly revenue after month-end close, which the marts silently overwrite.

Rebuilding the warehouse as of every month end would scan the raw layer once per month. Instead, each valid raw row
gets an effective month, ``since``: the latest of when it was ingested, its parents became clean, and its date arrived.
A key's top-ranked row in any month is then a running maximum over months, so a single pass covers all of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_from_key, month_start
from tillhouse.functions.measures import to_money, zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import detect_hot_keys, preaggregate_hot_keys
from tillhouse.plans.facts import ITEM_COLUMNS, ORDER_COLUMNS, sales_rows
from tillhouse.plans.staging import PrescannedFeed
from tillhouse.plans.star import Star
from tillhouse.session import materialize
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Feed,
    RawLayer,
)

_SUMS = {
    "closing_sales": "closing",
    "added_sales": "if(closing IS NULL, current, NULL)",
    "removed_sales": "if(current IS NULL, closing, NULL)",
    "corrected_sales": "current - closing",
    "current_sales": "current",
}


def compute_restatements(star: Star, first_month: date, today: date) -> DataFrame:
    """Reconcile net sales at month-end close with current net sales, per store and month from ``first_month``.

    Lines that arrived or moved in after the close are ``added_sales``, lines no longer present are ``removed_sales``,
    and changes to the remaining lines are ``corrected_sales``. Null amounts count as 0.
    """
    snapshots = {"closing": closing_sales(star.raw, today), "current": star.sales}
    month = F.trunc(date_from_key("date_key"), "month").alias("sales_month")
    line_keys = ("store_id", "order_item_id")
    closing, current = (
        sales.select(month, *line_keys, zero_if_null("net_amount").alias(name))
        for name, sales in snapshots.items()
    )
    combined = closing.unionByName(current, allowMissingColumns=True).filter(
        F.col("sales_month") >= F.lit(first_month)
    )
    lines = combined.groupBy("sales_month", *line_keys).agg(
        *(F.sum(name).alias(name) for name in snapshots)
    )
    agg_exprs = (
        to_money(zero_if_null(F.sum(F.expr(amount_sql)))).alias(name)
        for name, amount_sql in _SUMS.items()
    )
    return lines.groupBy("sales_month", "store_id").agg(*agg_exprs)


def closing_sales(raw: RawLayer, today: date) -> DataFrame:
    """Return each month's sales, without costs, as an initial build at that month's end would have derived them."""

    def get_first_effective_months(df: DataFrame, feed: Feed) -> DataFrame:
        return df.groupBy(feed.key).agg(F.min("since").alias(f"{feed.name}_since"))

    def build_effective_rows(
        feed: Feed, parents: Mapping[Feed, DataFrame], *columns: str
    ) -> DataFrame:
        validated = PrescannedFeed(feed, raw(feed), parents, today)
        ranked = validated.ranked(*columns)
        for parent, first_months in parents.items():
            ranked = _find_late_arriving_parents(
                validated.text, parent, first_months
            ).attached(ranked)
        months = [
            month_start("ingestion_timestamp"),
            *(F.col(f"{parent.name}_since") for parent in parents),
        ]
        months += (
            [F.trunc(ORDERS.value("order_date"), "month")] if feed is ORDERS else []
        )
        return ranked.withColumn("since", F.array_max(F.array(*months)))

    def build_versions(
        feed: Feed, parents: Mapping[Feed, DataFrame], columns: tuple[str, ...]
    ) -> DataFrame:
        return _build_monthly_versions(
            build_effective_rows(feed, parents, *columns),
            detect_hot_keys(raw(feed), feed.key),
            feed,
            columns,
        )

    customers, products = (
        get_first_effective_months(build_effective_rows(feed, {}), feed)
        for feed in (CUSTOMERS, PRODUCTS)
    )
    stores = get_first_effective_months(
        STORES.text(raw(STORES)).withColumn(
            "since", month_start("ingestion_timestamp")
        ),
        STORES,
    )
    orders = materialize(
        build_versions(ORDERS, {CUSTOMERS: customers}, ORDER_COLUMNS), "order_states"
    )
    items = build_versions(
        ORDER_ITEMS,
        {ORDERS: get_first_effective_months(orders, ORDERS), PRODUCTS: products},
        ITEM_COLUMNS,
    )

    # An order is never effective before its order date, so its version at month-end close starts in that same month.
    closing_orders = (
        orders.filter(F.col("since") == month_start("order_date"))
        .drop("until")
        .withColumnRenamed("since", "month")
    )
    closing_orders = lookup(closing_orders, stores, "store_id", "inner").filter(
        "stores_since <= month"
    )
    lines = items.join(closing_orders, "order_id")
    closing_lines = lines.filter("since <= month AND (until IS NULL OR month < until)")
    return sales_rows(
        closing_lines.withColumn("unit_cost", F.lit(None).cast("decimal(12,2)"))
    )


def _find_late_arriving_parents(
    child_df: DataFrame, parent: Feed, first_months: DataFrame
) -> KeySet:
    """Return the first effective month of parents that arrived after a referencing row. Only these can delay a row."""
    first_references = child_df.groupBy(parent.key).agg(
        F.min(month_start("ingestion_timestamp")).alias("named")
    )
    late_parents = first_references.join(first_months.hint("merge"), parent.key).filter(
        f"named IS NULL OR named < {parent.name}_since"
    )
    return KeySet.of_unique(late_parents.drop("named"), parent.key)


def _build_monthly_versions(
    df: DataFrame, is_hot_key: Column, feed: Feed, columns: tuple[str, ...]
) -> DataFrame:
    """Return each key's top-ranked row per ``since``/``until`` interval. A key's window has at most one row per month."""

    def aggregate_max_rank(df: DataFrame) -> DataFrame:
        return df.groupBy(feed.key, "since").agg(F.max("rank").alias("rank"))

    month_window = Window.partitionBy(feed.key).orderBy("since")
    monthly = aggregate_max_rank(
        preaggregate_hot_keys(
            df.select(feed.key, "since", "rank"), is_hot_key, aggregate_max_rank
        ).repartitionByRange(feed.key)
    )
    versions = monthly.withColumns(
        {
            "rank": F.max("rank").over(month_window),
            "until": F.lead("since").over(month_window),
        }
    )
    period_columns = (feed.key, "since", "until")
    return versions.select(*period_columns, "rank.*").selectExpr(
        *period_columns, *feed.values_sql(columns)
    )
