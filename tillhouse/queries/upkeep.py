"""Warehouse maintenance jobs: batch rollback, compaction and data erasure."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.build import build
from tillhouse.plans.dimensions import DIM_CUSTOMER
from tillhouse.plans.erasure import erase_customers, find_expired_customers
from tillhouse.plans.raw_compaction import compact_raw_layer, rows_by_batch
from tillhouse.plans.rollback import roll_back
from tillhouse.queries.dimensions import CUSTOMER_RUNS, load_dimension_history
from tillhouse.queries.setting import (
    TODAY,
    derive_star_schema,
    create_warehouse_from_raw,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import CUSTOMERS, FEEDS

# Customer data is retained for three years after the last update or order.
RETENTION_CUTOFF = date(2023, 7, 1)


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, roll back every batch that loaded rows in December 2025, and report the changed clean and fact rows."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build(warehouse, TODAY)
    loads = union_by_name(
        warehouse.read(feed.raw_table).select("batch_id", "ingestion_timestamp")
        for feed in FEEDS
    )
    return roll_back(
        warehouse,
        loads.filter("date(ingestion_timestamp) BETWEEN '2025-12-01' AND '2025-12-31'"),
        TODAY,
    )


def raw_layer_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive duplicates in all raw tables. Return original, retained and archived row counts per table and batch."""
    compact_raw_layer(warehouse := create_warehouse_from_raw(spark, data_dir))
    return rows_by_batch(warehouse)


def customer_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customer data past retention from the raw, reject, clean and dimension tables. Return the dimension."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    star = derive_star_schema(spark, data_dir)
    expired, *_ = run_concurrently(
        spark,
        partial(
            materialize, find_expired_customers(star.raw, RETENTION_CUTOFF), "expired"
        ),
        partial(build, warehouse, TODAY, tables=[CUSTOMERS.clean_table]),
        partial(load_dimension_history, warehouse, DIM_CUSTOMER, star, CUSTOMER_RUNS),
    )
    erase_customers(warehouse, expired)
    versions = lookup(
        warehouse.read(DIM_CUSTOMER.table),
        expired.selectExpr("*", "true AS expired"),
        "customer_id",
    )
    attribute_columns = (
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "customer_segment",
    )
    validity_columns = ("effective_from", "effective_to", "is_current")
    is_erased = F.isnotnull("expired").alias("erased")
    return versions.select(
        "customer_id",
        "version",
        is_erased,
        *attribute_columns,
        *validity_columns,
        "record_hash",
    )
