"""Staging queries for each feed's clean and rejected rows. Clean parent tables are derived from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.incremental import stage_new_rows
from tillhouse.plans.staging import stage_feed, write_rejects
from tillhouse.queries.setting import (
    END_OF_2025,
    TODAY,
    commit_and_read,
    derive_star_schema,
    create_empty_warehouse,
    create_warehouse_from_raw,
)
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
)


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated = derive_star_schema(spark, data_dir).screened().checked(feed)
    warehouse = create_empty_warehouse(spark)
    return commit_and_read(warehouse, stage_feed(warehouse, validated)).selectExpr(
        *feed.columns, "batch_id"
    )


def _get_rejected_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    rejects = commit_and_read(
        warehouse,
        write_rejects(warehouse, derive_star_schema(spark, data_dir).checked(feed)),
    )
    return rejects.drop("awaits", "raw_record", "rejected_at")


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each customer's latest record with a valid email."""
    return _stage_feed(spark, data_dir, CUSTOMERS)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each product's latest record with a category and a non-negative cost and price."""
    return _stage_feed(spark, data_dir, PRODUCTS)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each order's latest record with a clean customer, a known currency and a date no later than today."""
    return _stage_feed(spark, data_dir, ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each line's last loaded row with a clean order and product, positive quantity and non-negative price."""
    return _stage_feed(spark, data_dir, ORDER_ITEMS)


def stage_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each return's last loaded row with a clean order line, positive quantity and non-negative refund."""
    return _stage_feed(spark, data_dir, RETURNS)


def rejects_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw customer rows without an ID or a valid email."""
    return _get_rejected_rows(spark, data_dir, CUSTOMERS)


def rejects_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw product rows with a negative price or cost or a missing category, once per reason."""
    return _get_rejected_rows(spark, data_dir, PRODUCTS)


def rejects_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw order rows with a missing or unknown customer, future date or unknown currency, once per reason."""
    return _get_rejected_rows(spark, data_dir, ORDERS)


def rejects_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw order lines with an invalid quantity or price, or no clean order or product, once per reason."""
    return _get_rejected_rows(spark, data_dir, ORDER_ITEMS)


def rejects_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw returns with an invalid quantity or refund, or no clean order line, once per reason."""
    return _get_rejected_rows(spark, data_dir, RETURNS)


def customers_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers ingested through 2025, upsert only later rows, and return each customer with its merge action."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    for cutoff in (END_OF_2025, None):
        load = stage_new_rows(warehouse, CUSTOMERS, TODAY, cutoff)
        load.commit_to(warehouse)
    key, *attributes = CUSTOMERS.columns
    customers = warehouse.read(CUSTOMERS.clean_table).join(
        load.delta.select(key, "action"), key, "left"
    )
    return customers.selectExpr(
        key, "ifnull(action, 'kept') AS action", *attributes, "batch_id"
    )
