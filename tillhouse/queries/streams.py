"""Streaming jobs that replay historical data in increments, with a stop and restart between increments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.setting import TODAY, derive_star_schema, create_empty_warehouse
from tillhouse.session import materialize
from tillhouse.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, read_raw
from tillhouse.sources.landing import read_landing_table
from tillhouse.streaming.items import (
    ITEM_QUALITY,
    read_line_match_status,
    match_lines_with_orders,
    monitor_item_quality,
)
from tillhouse.streaming.landing import read_file_ingestion_status, ingest_as_files_land
from tillhouse.streaming.orders import (
    count_daily_orders,
    daily_orders,
    start_order_upsert,
)
from tillhouse.streaming.replay import replay

_ARRIVAL = "ingestion_timestamp"


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return each file's status and stored row count."""
    warehouse = create_empty_warehouse(spark)
    replay(
        [read_landing_table(spark, data_dir)],
        "delivered_at",
        partial(ingest_as_files_land, warehouse),
    )
    return read_file_ingestion_status(warehouse)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed order updates into the clean orders table. The result matches batch staging."""
    star = derive_star_schema(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    customer_keys = materialize(star.keys(CUSTOMERS), "customers")
    start_query = partial(
        start_order_upsert,
        warehouse,
        customers=lambda: customer_keys,
        today=lambda: TODAY,
    )
    replay([star.raw(ORDERS)], _ARRIVAL, start_query)
    return warehouse.read(ORDERS.clean_table).select(*ORDERS.columns, "batch_id")


def stream_daily_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders, cancelled orders and late rows per store and creation date."""
    warehouse = create_empty_warehouse(spark)
    orders = read_raw(spark, data_dir, ORDERS).select(
        "order_id", "store_id", "order_status", "created_at", _ARRIVAL
    )
    replay([orders], _ARRIVAL, partial(count_daily_orders, warehouse))
    return daily_orders(warehouse)


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to orders and return each line's match time, marking those unmatched within a week as orphans."""
    warehouse = create_empty_warehouse(spark)
    items = read_raw(spark, data_dir, ORDER_ITEMS).select(
        "order_item_id", "order_id", _ARRIVAL
    )
    orders = read_raw(spark, data_dir, ORDERS).select("order_id", _ARRIVAL)
    replay([items, orders], _ARRIVAL, partial(match_lines_with_orders, warehouse))
    return read_line_match_status(warehouse)


def stream_item_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid order line rate over a one-week sliding window and flag rates above the alert threshold."""
    warehouse = create_empty_warehouse(spark)
    items = read_raw(spark, data_dir, ORDER_ITEMS).select(
        "quantity", "unit_price", _ARRIVAL
    )
    replay([items], _ARRIVAL, partial(monitor_item_quality, warehouse))
    return warehouse.read(ITEM_QUALITY)
