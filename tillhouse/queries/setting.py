"""Business dates and warehouse setup helpers shared by the queries."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.audit import LoadResult
from tillhouse.plans.ingestion import attach_raw_layer
from tillhouse.plans.star import DerivedStar
from tillhouse.plans.watermarks import write_watermark
from tillhouse.session import new_scratch_path
from tillhouse.sources.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.warehouse import Change, Warehouse

# The raw layer is loaded through TODAY; the landing files extend through LAST_DELIVERY_DAY.
TODAY = date(2026, 6, 30)
LAST_DELIVERY_DAY = date(2026, 9, 30)

END_OF_2024 = datetime.combine(date(2024, 12, 31), time.max)
END_OF_2025 = datetime.combine(date(2025, 12, 31), time.max)

# Watermarks as of the last raw load. The product feed has none yet.
INITIAL_WATERMARKS = dict.fromkeys((CUSTOMERS, ORDERS), datetime(2026, 6, 30, 23))


def derive_star_schema(spark: SparkSession, data_dir: str) -> DerivedStar:
    return DerivedStar.from_folder(spark, data_dir, TODAY)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_from_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only the raw tables in ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    attach_raw_layer(warehouse, data_dir)
    return warehouse


def with_initial_watermarks(warehouse: Warehouse) -> Warehouse:
    warehouse.commit(
        *(
            write_watermark(warehouse, feed, watermark)
            for feed, watermark in INITIAL_WATERMARKS.items()
        )
    )
    return warehouse


def commit_and_read(
    warehouse: Warehouse, pending_write: Change | LoadResult
) -> DataFrame:
    """Commit a change or a table's initial load, and read that table back."""
    load = (
        pending_write
        if isinstance(pending_write, LoadResult)
        else LoadResult.of(pending_write)
    )
    load.commit_to(warehouse)
    return warehouse.read(load.changes[0].table)
