"""Data marts: precomputed aggregates that let dashboards avoid scanning the fact tables.

Marts cover the date dimension's range. All order statuses are included and currencies are summed without conversion.
Facts are aggregated first, and names are then joined to the much smaller result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    in_calendar,
    date_from_key,
    month_from_key,
    year_from_key,
)
from tillhouse.functions.measures import (
    to_money,
    zero_if_null,
    percentage,
    ratio,
    total,
)
from tillhouse.functions.values import utc_now, timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.plans.audit import LoadResult, Run, audited_run
from tillhouse.plans.facts import FACT_SALES, STORE_DAY_KEYS
from tillhouse.plans.keyed_tables import UpstreamChanges
from tillhouse.plans.star import Star, StoredStar
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import DEFAULT_LAYOUT, Change, Layout, Warehouse

DAILY_SALES = "mart_daily_sales"
MONTHLY_PRODUCT = "mart_monthly_product"
CUSTOMER_360 = "mart_customer_360"
STORE_TARGET = "mart_store_target"
MONTHLY_STORE = "monthly_store_summary"

AUDIT_COLUMNS = ("refreshed_at",)

# Sorting by product lets the repeated id, name and category values compress well.
_LAYOUTS = {MONTHLY_PRODUCT: Layout(sort_by=("product_id",))}


def with_year_month(fact: DataFrame, date_key_col: str = "date_key") -> DataFrame:
    """Filter a fact to dates in the date dimension and add ``year`` and ``month`` columns."""
    return fact.filter(in_calendar(date_key_col)).withColumns(
        {"year": year_from_key(date_key_col), "month": month_from_key(date_key_col)}
    )


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    return lookup(sales, products.select("product_id", "category"), "product_id")


def _sales_aggregates() -> list[Column]:
    return [
        total("net_amount").alias("revenue"),
        total("profit_amount").alias("profit"),
        F.sum("quantity").alias("units_sold"),
    ]


def aggregate_daily_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute :func:`daily_sales` for any subset of the sales fact that contains complete store days."""
    measures = {
        "gross_sales": total("gross_amount"),
        "net_sales": total("net_amount"),
        "profit": total("profit_amount"),
        "order_count": F.count_distinct("order_id"),
        "customer_count": F.count_distinct("customer_id"),
        "units_sold": F.sum("quantity"),
    }
    daily_totals = (
        with_year_month(sales)
        .groupBy(*STORE_DAY_KEYS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return lookup(
        daily_totals, stores.select("store_id", "store_name"), "store_id"
    ).select(
        date_from_key("date_key").alias("sales_date"),
        "store_id",
        "store_name",
        "channel_code",
        *measures,
    )


def daily_sales(star: Star) -> DataFrame:
    """Aggregate sales, profit, distinct orders, distinct customers and units by day, store and channel."""
    return aggregate_daily_sales(star.sales, star.stores)


def monthly_product(star: Star) -> DataFrame:
    """Aggregate sales and returns by month and product, for products with sales in that month.

    Returns are attributed to the month of the return date, so the return rate can exceed 100%.
    """
    keys = ["year", "month", "product_id"]
    sales = with_year_month(star.sales).select(
        *keys, "net_amount", "profit_amount", "quantity"
    )
    returns = with_year_month(star.returns, "return_date_key").select(
        *keys, "return_quantity"
    )
    products = star.products.select("product_id", "product_name", "category")

    def aggregate_monthly(lines: DataFrame) -> DataFrame:
        monthly_totals = lines.groupBy(keys).agg(
            *_sales_aggregates(), F.sum("return_quantity").alias("returned")
        )
        return lookup(
            monthly_totals.filter("units_sold IS NOT NULL"), products, "product_id"
        )

    return star.summarized(
        sales.unionByName(returns, allowMissingColumns=True),
        "product_id",
        aggregate_monthly,
    ).select(
        *keys,
        "product_name",
        "category",
        "revenue",
        "profit",
        "units_sold",
        zero_if_null("returned").alias("units_returned"),
        percentage(zero_if_null("returned"), "units_sold").alias("return_rate"),
    )


def customer_purchases(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer: ``lifetime_value``, ``total_orders``, ``units`` and first and last order dates."""
    return (
        with_year_month(sales)
        .groupBy("customer_id")
        .agg(
            total("net_amount").alias("lifetime_value"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("units"),
            date_from_key("min(date_key)").alias("first_order_date"),
            date_from_key("max(date_key)").alias("last_order_date"),
        )
    )


def customer_360(star: Star) -> DataFrame:
    """Compute each customer's purchase totals, top category by spend and unit return rate.

    A category with null spend ranks first, and ties are broken alphabetically. Sales are scanned once and aggregated
    both by order and by category; those subtotals and the returns are then rolled up in one aggregation by customer.
    """
    sales = with_category(star.sales, star.products)
    sales = sales.select(
        "customer_id", "order_id", "date_key", "quantity", "net_amount", "category"
    )
    lines = sales.unionByName(
        star.returns.select("customer_id", "return_quantity"), allowMissingColumns=True
    )
    return star.summarized(lines, "customer_id", _customer_summaries)


def _customer_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate by customer. Unlike grouping sets, ``stack`` needs no shuffle if lines are partitioned by customer."""
    dated_order = F.when(in_calendar("date_key"), F.col("order_id"))
    stack_expr = "stack(2, dated_order, NULL, return_quantity, NULL, category, NULL) AS (of_order, of_category, returned)"
    stacked = lines.withColumn("dated_order", dated_order).selectExpr("*", stack_expr)
    group_keys = (
        "customer_id",
        F.col("of_order").alias("dated_order"),
        F.col("of_category").alias("category"),
    )
    subtotals = stacked.groupBy(*group_keys).agg(
        F.sum("net_amount").alias("spent"),
        F.sum("quantity").alias("units"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
        F.sum("returned").alias("return_quantity"),
    )
    order_filter = "FILTER (WHERE dated_order IS NOT NULL)"
    customers = subtotals.groupBy("customer_id").agg(
        to_money(F.expr(f"sum(spent) {order_filter}")).alias("lifetime_value"),
        F.count("dated_order").alias("total_orders"),
        F.expr(f"sum(units) {order_filter} AS units"),
        date_from_key(f"(min(first_key) {order_filter})").alias("first_order_date"),
        date_from_key(f"(max(last_key) {order_filter})").alias("last_order_date"),
        F.expr(
            "(min(struct(-spent, category)) FILTER (WHERE category IS NOT NULL)).category AS preferred_category"
        ),
        F.sum("return_quantity").alias("returned"),
    )
    return customers.filter("total_orders > 0").select(
        "customer_id",
        "lifetime_value",
        "total_orders",
        F.col("lifetime_value").alias("total_spent"),
        ratio("lifetime_value", "total_orders").alias("average_order_value"),
        "first_order_date",
        "last_order_date",
        "preferred_category",
        percentage(zero_if_null("returned"), "units").alias("return_rate"),
    )


def targets_with_actuals(star: Star) -> DataFrame:
    """Join each target with a valid month to the store's ``actual_sales`` and ``actual_profit``, defaulting to 0."""
    keys = ["store_id", "year", "month"]
    targets = with_year_month(star.targets, "month_date_key").filter(
        "month BETWEEN 1 AND 12"
    )
    return targets.join(
        with_year_month(star.sales).groupBy(keys).agg(*_sales_aggregates()),
        keys,
        "left",
    ).select(
        *keys,
        to_money(zero_if_null("revenue")).alias("actual_sales"),
        "sales_target",
        to_money(zero_if_null("profit")).alias("actual_profit"),
        "profit_target",
    )


def store_target(star: Star) -> DataFrame:
    """Compare actual sales with each store's monthly target. Months without a target are excluded."""
    return targets_with_actuals(star).select(
        "store_id",
        "year",
        "month",
        "actual_sales",
        "sales_target",
        to_money(F.col("actual_sales") - F.col("sales_target")).alias(
            "target_variance"
        ),
        percentage("actual_sales", "sales_target").alias(
            "target_achievement_percentage"
        ),
    )


def monthly_store(star: Star) -> DataFrame:
    """Aggregate revenue, profit, units and distinct orders by month and store."""
    monthly_sales = with_year_month(star.sales).groupBy("year", "month", "store_id")
    monthly_sales = monthly_sales.agg(
        *_sales_aggregates(), F.count_distinct("order_id").alias("order_count")
    )
    return lookup(
        monthly_sales, star.stores.select("store_id", "store_name"), "store_id"
    ).selectExpr(
        "year AS year_number",
        "month AS month_number",
        "store_id",
        "store_name",
        "revenue",
        "profit",
        "units_sold",
        "order_count",
    )


MARTS: dict[str, Callable[[Star], DataFrame]] = {
    DAILY_SALES: daily_sales,
    MONTHLY_PRODUCT: monthly_product,
    CUSTOMER_360: customer_360,
    STORE_TARGET: store_target,
    MONTHLY_STORE: monthly_store,
}

# The monthly store summary is refreshed only on demand.
SCHEDULED_MARTS = (DAILY_SALES, MONTHLY_PRODUCT, CUSTOMER_360, STORE_TARGET)


def mart(star: Star, name: str) -> DataFrame:
    """Return a mart as of its last refresh, or compute it from the facts if it is not stored."""
    stored = star.stored(name)
    return MARTS[name](star) if stored is None else stored


def write_mart(warehouse: Warehouse, name: str, df: DataFrame) -> Change:
    """Overwrite a mart. Readers see the previous version until the change is committed."""
    return warehouse.overwrite(
        name,
        df.withColumn("refreshed_at", timestamp_ntz_literal(utc_now())),
        _LAYOUTS.get(name, DEFAULT_LAYOUT),
    )


def daily_sales_inputs(warehouse: Warehouse) -> UpstreamChanges:
    """Return the changes to the sales fact since the daily sales mart was last refreshed."""
    return UpstreamChanges(warehouse, DAILY_SALES, [FACT_SALES])


def run_mart_steps(run: Run, names: Iterable[str] = SCHEDULED_MARTS) -> None:
    """Refresh the marts concurrently; they are independent of each other."""
    warehouse = run.warehouse
    star = StoredStar(run.warehouse)

    def load_mart(name: str) -> LoadResult:
        progress = (
            daily_sales_inputs(warehouse).progress if name == DAILY_SALES else None
        )
        return replace(
            LoadResult.of(write_mart(warehouse, name, MARTS[name](star))),
            progress=progress,
        )

    run_concurrently(
        warehouse.spark,
        *(partial(run.step, name, partial(load_mart, name)) for name in names),
    )


def refresh_marts(
    warehouse: Warehouse,
    names: Iterable[str] = SCHEDULED_MARTS,
    batch_id: str | None = None,
) -> None:
    """Fully refresh the named marts from the stored facts and dimensions."""
    with audited_run(warehouse, "refresh", batch_id) as run:
        run_mart_steps(run, names)
