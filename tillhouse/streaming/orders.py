"""Streaming jobs for order updates: upserts into the clean orders table and live counts per store and day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.staging import (
    REJECTS,
    REJECTS_LAYOUT,
    PrescannedFeed,
    clean_table,
    merge_clean,
    write_rejects,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.warehouse import Change, Layout, Warehouse
from tillhouse.streaming.increments import start_stream

DAILY_STORE_ORDERS = "daily_store_orders"
COUNTED_ORDERS = "counted_orders"

_BY_MONTH = Layout(partition_by="month")
_STORE_DAY_KEYS = ["store_id", "order_day", "month"]
_COUNT_COLUMNS = ("order_count", "cancelled_orders", "late_rows")


def start_order_upsert(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: Callable[[], DataFrame],
    today: Callable[[], date],
    interval: str | None = None,
) -> StreamingQuery:
    """Validate a stream of raw orders with the staging rules, upsert the valid rows and append the rejects.

    ``customers`` and ``today`` are called for every micro-batch, as the clean customers and the date change over time.
    The stream replaces the build's ``orders_clean`` step; running both would record the rejects twice.
    A micro-batch rewrites only the files that contain its orders, pruning by order ID range to find them.
    """

    def write_batch(batch_df: DataFrame, _: int) -> list[Change]:
        validated_feed = PrescannedFeed(
            ORDERS, batch_df, {CUSTOMERS: customers().select(CUSTOMERS.key)}, today()
        )
        merge_result, rejects_change = run_concurrently(
            warehouse.spark,
            partial(merge_clean, warehouse, validated_feed),
            partial(write_rejects, warehouse, validated_feed, keep_earlier=True),
        )
        return [*merge_result.changes, rejects_change]

    tables_to_compact = {
        ORDERS.clean_table: clean_table(ORDERS).layout,
        REJECTS: REJECTS_LAYOUT,
    }
    return start_stream(
        warehouse, "clean_orders", orders, write_batch, tables_to_compact, interval
    )


def count_daily_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    allowed_lateness_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of distinct orders, cancelled orders and late rows per store and order creation date.

    A row is late if it was ingested more than ``allowed_lateness_days`` after its order was created. Unlike an
    event-time watermark, this depends only on the row itself. Orders already counted are tracked in a table, so
    no state accumulates on the executors, and each micro-batch reads only the month partitions it touches. Use
    :func:`daily_orders` to read the result.
    """

    def write_batch(batch_df: DataFrame, _: int) -> list[Change]:
        deltas_df = _BY_MONTH.arrange(_compute_count_deltas(warehouse, batch_df))
        deltas_change = warehouse.append(COUNTED_ORDERS, deltas_df, _BY_MONTH)
        counts_df = warehouse.preview(deltas_change).drop("order_id")
        months = list(deltas_change.folders)
        if warehouse.has(DAILY_STORE_ORDERS):
            counts_df = counts_df.unionByName(
                warehouse.read(DAILY_STORE_ORDERS, partitions=months)
            )
        counts_df = counts_df.groupBy(_STORE_DAY_KEYS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return [
            deltas_change,
            warehouse.overwrite(
                DAILY_STORE_ORDERS, _BY_MONTH.arrange(counts_df), _BY_MONTH, months
            ),
        ]

    typed_df = ORDERS.typed(orders).dropna(
        subset=["order_id", "store_id", "created_at"]
    )
    updates_df = typed_df.selectExpr(
        "store_id",
        "date(created_at) AS order_day",
        "year(created_at) * 100 + month(created_at) AS month",
        "order_id",
        "order_status = 'CANCELLED' AS is_cancelled",
        f"ingestion_timestamp - created_at > INTERVAL {allowed_lateness_days} DAYS AS is_late",
    )
    return start_stream(
        warehouse,
        DAILY_STORE_ORDERS,
        updates_df,
        write_batch,
        {COUNTED_ORDERS: _BY_MONTH},
        interval,
    )


def daily_orders(warehouse: Warehouse) -> DataFrame:
    """Return the current counts of distinct orders, cancelled orders and late rows per store and day."""
    return warehouse.read(DAILY_STORE_ORDERS).drop("month")


def _compute_count_deltas(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Compute per-order deltas to the daily store counts. Orders and cancellations count once; all late rows count."""
    keys = [*_STORE_DAY_KEYS, "order_id"]
    dedup_columns = ("order_count", "cancelled_orders")
    batch_counts_df = batch_df.groupBy(keys).agg(
        F.expr("least(count_if(NOT is_late), 1) AS order_count"),
        F.expr("least(count_if(NOT is_late AND is_cancelled), 1) AS cancelled_orders"),
        F.expr("count_if(is_late) AS late_rows"),
    )
    if not warehouse.has(COUNTED_ORDERS):
        return batch_counts_df
    pruning_aggs = F.min("order_day"), F.max("order_day"), F.collect_set("month")
    min_day, max_day, months = batch_df.filter("NOT is_late").agg(*pruning_aggs).first()
    counted_df = warehouse.read(COUNTED_ORDERS, partitions=months)
    previous_counts = counted_df.filter(
        F.col("order_day").between(min_day, max_day)
    ).groupBy(keys)
    previous_counts = previous_counts.agg(
        *(F.max(name).alias(f"earlier_{name}") for name in dedup_columns)
    )
    delta_exprs = (
        f"if(earlier_{name} = 1, 0, {name}) AS {name}" for name in dedup_columns
    )
    return batch_counts_df.join(previous_counts, keys, "left").selectExpr(
        *keys, *delta_exprs, "late_rows"
    )
