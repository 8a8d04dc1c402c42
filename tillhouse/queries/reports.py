"""Report queries computed directly from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import DIM_CUSTOMER
from tillhouse.queries.setting import (
    TODAY,
    commit_and_read,
    derive_star_schema,
    create_empty_warehouse,
)
from tillhouse.reports import customers, executive, orders, products, stores
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, read_raw


def report_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide totals for sales, profit, units, refunds, orders and customers."""
    return executive.headline_figures(derive_star_schema(spark, data_dir))


def report_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue with the target and the prior year."""
    return executive.revenue_trend(derive_star_schema(spark, data_dir))


def report_top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by revenue."""
    return products.best_and_worst_sellers(derive_star_schema(spark, data_dir))


def report_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and return rates per product category."""
    return products.category_performance(derive_star_schema(spark, data_dir))


def report_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and margin per category and discount level."""
    return products.discount_impact(derive_star_schema(spark, data_dir))


def return_rate_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product return rates, attributing returns to the month of sale so that no rate exceeds 100%."""
    return products.return_rates_by_sale_month(derive_star_schema(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return products.bought_together(derive_star_schema(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value."""
    return customers.top_customers(derive_star_schema(spark, data_dir))


def report_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders and revenue by current customer segment."""
    return customers.segment_revenue(derive_star_schema(spark, data_dir))


def report_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly customers, orders and revenue, split by new and returning customers."""
    return customers.new_and_returning(derive_star_schema(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(derive_star_schema(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value, with decile and cumulative revenue share."""
    return customers.rank_by_lifetime_value(derive_star_schema(spark, data_dir))


def customer_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions per year, with the average time spent in the previous segment."""
    return customers.segment_moves(
        DIM_CUSTOMER.daily_history(
            derive_star_schema(spark, data_dir).checked(CUSTOMERS)
        )
    )


def report_store_region_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and profitability per store, per region and in total."""
    return stores.profit_by_store_and_region(derive_star_schema(spark, data_dir))


def report_target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales and profit to date with its targets."""
    return stores.target_achievement(derive_star_schema(spark, data_dir), TODAY)


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per store, with rolling, year-to-date and prior-year totals."""
    return stores.rolling_revenue(derive_star_schema(spark, data_dir), TODAY)


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of the time from order placement to shipping and to delivery."""
    return orders.fulfilment_time_percentiles(derive_star_schema(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and currency."""
    return orders.order_value_percentiles(derive_star_schema(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with subtotals and a total, from stored daily HLL sketches."""
    warehouse = create_empty_warehouse(spark)
    sketches = orders.daily_customer_sketches(read_raw(spark, data_dir, ORDERS))
    return orders.estimate_active_customers(
        commit_and_read(warehouse, warehouse.append(orders.CUSTOMER_SKETCHES, sketches))
    )
