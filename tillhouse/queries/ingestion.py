"""Queries that ingest landing files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.ingestion import ingest, recover_skipped
from tillhouse.queries.setting import (
    INITIAL_WATERMARKS,
    create_empty_warehouse,
    create_warehouse_from_raw,
    with_initial_watermarks,
)
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SALES_TARGETS,
    STORES,
    Feed,
)
from tillhouse.sources.landing import read_landing_table


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    if feed in INITIAL_WATERMARKS:
        with_initial_watermarks(warehouse)
    ingest(warehouse, read_landing_table(spark, data_dir), feeds=[feed])
    return warehouse.read(feed.raw_table).drop("file_id")


def ingest_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer records updated after the watermark and return the raw rows."""
    return _ingest_feed(spark, data_dir, CUSTOMERS)


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first product delivery in full, then records updated after the watermark, and return the raw rows."""
    return _ingest_feed(spark, data_dir, PRODUCTS)


def ingest_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order versions updated after the watermark and return the raw rows."""
    return _ingest_feed(spark, data_dir, ORDERS)


def ingest_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered order lines and return the raw rows with their lineage columns and record hash."""
    return _ingest_feed(spark, data_dir, ORDER_ITEMS)


def ingest_returns_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered returns as raw rows, preserving the free-text return reason."""
    return _ingest_feed(spark, data_dir, RETURNS)


def ingest_stores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every store extract in full and return the raw rows."""
    return _ingest_feed(spark, data_dir, STORES)


def ingest_sales_targets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every sales target file in full and return the raw rows, preserving the source number formatting."""
    return _ingest_feed(spark, data_dir, SALES_TARGETS)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all seven feeds and return the file count, records read, rows loaded and watermark per delivery and feed."""
    load_stats = ingest(
        with_initial_watermarks(create_empty_warehouse(spark)),
        read_landing_table(spark, data_dir),
    )
    return load_stats.select(
        "delivered_at",
        "source_system",
        "files",
        "records_read",
        "rows_loaded",
        "batch_rows_loaded",
        "watermark",
    )


def recover_skipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order exports, then backfill and return the records that the watermark excluded from the raw table."""
    warehouse = with_initial_watermarks(create_warehouse_from_raw(spark, data_dir))
    landing_files = read_landing_table(spark, data_dir)
    ingest(warehouse, landing_files, feeds=[ORDERS])
    recovered = recover_skipped(warehouse, landing_files, ORDERS)
    return recovered.selectExpr(
        *ORDERS.columns, "delivered_at AS first_delivered_at", "copies"
    )
