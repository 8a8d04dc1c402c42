"""Queries that load the dimensions and assign surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.keys import next_dense_keys
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.dimensions import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STATUS,
    VersionedDimension,
    load_stores,
    ensure_date_dimension,
    ensure_code_dimensions,
)
from tillhouse.plans.facts import DEFAULT_CHANNEL
from tillhouse.plans.star import DerivedStar, ingested_after, ingested_until
from tillhouse.queries.setting import (
    END_OF_2024,
    END_OF_2025,
    commit_and_read,
    derive_star_schema,
    create_empty_warehouse,
)
from tillhouse.sources.feeds import ORDER_ITEMS, ORDERS, PRODUCTS, STORES, read_raw
from tillhouse.sources.warehouse import Warehouse

# Cutoffs for the earlier runs of each SCD2 dimension. The last customer cutoff is on the same day as the current run.
CUSTOMER_RUNS = (
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 6, 30, 12),
)
PRODUCT_RUNS = (END_OF_2024, END_OF_2025)

_PRODUCT_COLUMNS = (
    "product_name",
    "category",
    "subcategory",
    "brand",
    "supplier_id",
    "unit_cost",
    "list_price",
)
_VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")


def load_dimension_history(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    star: DerivedStar,
    earlier_runs: Sequence[datetime] = (),
) -> DataFrame:
    """Load an SCD2 dimension as of each earlier run and then as of today, and return the stored table."""
    for snapshot in (*map(star.as_of, earlier_runs), star):
        dimension.load(
            warehouse,
            snapshot.clean(dimension.feed, *dimension.attributes),
            snapshot.today,
        ).commit_to(warehouse)
    return warehouse.read(dimension.table)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and return each date with its raw order row count."""
    warehouse = create_empty_warehouse(spark)
    ensure_date_dimension(warehouse)
    dates = warehouse.read(DIM_DATE)
    order_counts = read_raw(spark, data_dir, ORDERS).groupBy("order_date").count()
    return dates.join(
        order_counts, F.expr("order_date = string(full_date)"), "left"
    ).select(*dates.columns, zero_if_null("count").alias("order_rows"))


def dim_channel_status_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the channel and order status dimensions and return each code with its raw order row count."""
    tables = {"channel": DIM_CHANNEL, "status": DIM_STATUS}
    warehouse = create_empty_warehouse(spark)
    ensure_code_dimensions(warehouse)
    codes = union_by_name(
        warehouse.read(table).selectExpr(
            f"'{name}' AS dimension",
            f"{name}_code AS code",
            "description",
            f"{name}_key AS surrogate_key",
        )
        for name, table in tables.items()
    )
    order_codes_sql = f"explode(map('channel', '{DEFAULT_CHANNEL}', 'status', order_status)) AS (dimension, code)"
    order_counts = (
        read_raw(spark, data_dir, ORDERS)
        .selectExpr(order_codes_sql)
        .groupBy("dimension", "code")
        .count()
    )
    return codes.join(order_counts, ["dimension", "code"], "left").select(
        *codes.columns, zero_if_null("count").alias("order_rows")
    )


def dim_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store dimension and return each store with the attributes from its latest extract."""
    warehouse = create_empty_warehouse(spark)
    stores = commit_and_read(
        warehouse, load_stores(warehouse, read_raw(spark, data_dir, STORES))
    )
    return stores.select("store_key", *STORES.columns)


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer SCD2 history after two year-end runs and two runs today."""
    versions = load_dimension_history(
        create_empty_warehouse(spark),
        DIM_CUSTOMER,
        derive_star_schema(spark, data_dir),
        CUSTOMER_RUNS,
    )
    attributes = (
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "country",
        "customer_segment",
        "registration_date",
    )
    return versions.select(
        "customer_key",
        "customer_id",
        "version",
        *attributes,
        *_VALIDITY_COLUMNS,
        "record_hash",
    )


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product SCD2 history after two year-end runs and one run today."""
    versions = load_dimension_history(
        create_empty_warehouse(spark),
        DIM_PRODUCT,
        derive_star_schema(spark, data_dir),
        PRODUCT_RUNS,
    )
    return versions.select(
        "product_key", "product_id", "version", *_PRODUCT_COLUMNS, *_VALIDITY_COLUMNS
    )


def product_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product versions that nightly runs would have created since the first raw load."""
    warehouse = create_empty_warehouse(spark)
    versions = commit_and_read(
        warehouse,
        DIM_PRODUCT.backfill(
            warehouse, derive_star_schema(spark, data_dir).checked(PRODUCTS)
        ),
    )
    return versions.select(
        "product_id", "version", *_PRODUCT_COLUMNS, *_VALIDITY_COLUMNS
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense surrogate keys to order line ids ingested through 2025, then to the rest, preserving existing keys."""
    warehouse = create_empty_warehouse(spark)
    table = "order_item_keys"
    raw_df = ORDER_ITEMS.text(read_raw(spark, data_dir, ORDER_ITEMS))
    for load_number, batch_df in enumerate(
        [ingested_until(raw_df, END_OF_2025), ingested_after(raw_df, END_OF_2025)], 1
    ):
        new_keys = next_dense_keys(
            warehouse.find(table), batch_df.select("order_item_id"), "surrogate_key"
        )
        warehouse.commit(
            warehouse.append(
                table, new_keys.withColumn("load_number", F.lit(load_number))
            )
        )
    return warehouse.read(table)
