"""Queries that load, reload, partition, cluster and search the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.keys import get_max_key
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.build import SALES_TABLES, build
from tillhouse.plans.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    load_stores,
    ensure_code_dimensions,
)
from tillhouse.plans.fact_loads import (
    RETURNS_TABLE,
    SALES_TABLE,
    build_returns_fact,
    build_sales_fact,
    load_targets,
    merge_sales,
)
from tillhouse.plans.facts import FACT_SALES, sales_at_historical_cost
from tillhouse.plans.sales_layout import (
    cluster_sales,
    date_range_sizes,
    find_sales,
    lookup_costs,
    sales_total,
)
from tillhouse.plans.star import DerivedStar, StoredStar
from tillhouse.queries.dimensions import load_dimension_history
from tillhouse.queries.setting import (
    END_OF_2025,
    TODAY,
    commit_and_read,
    derive_star_schema,
    create_empty_warehouse,
    create_warehouse_from_raw,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import PRODUCTS, SALES_TARGETS, STORES
from tillhouse.sources.warehouse import DEFAULT_LAYOUT, Warehouse


def populate_dimensions(
    warehouse: Warehouse,
    star: DerivedStar,
    customer_runs: Sequence[datetime] = (),
    product_runs: Sequence[datetime] = (),
) -> Warehouse:
    """Load all the dimensions that the fact tables reference."""
    run_concurrently(
        warehouse.spark,
        partial(load_dimension_history, warehouse, DIM_CUSTOMER, star, customer_runs),
        partial(load_dimension_history, warehouse, DIM_PRODUCT, star, product_runs),
        lambda: load_stores(warehouse, star.raw(STORES)).commit_to(warehouse),
        partial(ensure_code_dimensions, warehouse),
    )
    return warehouse


def populate_sales_fact(warehouse: Warehouse, star: DerivedStar) -> Warehouse:
    """Load the sales fact into a warehouse whose dimensions are already populated."""
    merge_sales(warehouse, star.screened()).commit_to(warehouse)
    return warehouse


def _build_unordered_sales_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with an unpartitioned, unclustered sales fact."""
    star = derive_star_schema(spark, data_dir)
    heap_table = replace(SALES_TABLE, layout=DEFAULT_LAYOUT, derive=None)
    warehouse = populate_dimensions(create_empty_warehouse(spark), star)
    heap_table.merge(warehouse, build_sales_fact(warehouse, star.screened())).commit_to(
        warehouse
    )
    return warehouse


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact: revenue, cost and profit for each clean order line with a known store and status."""
    star = derive_star_schema(spark, data_dir)
    sales = populate_sales_fact(
        populate_dimensions(create_empty_warehouse(spark), star), star
    ).read(FACT_SALES)
    dimension_keys = (
        "customer_key",
        "product_key",
        "store_key",
        "status_key",
        "channel_key",
    )
    return sales.drop(*dimension_keys, "loaded_at", "date_range")


def fact_returns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the returns fact: one row per clean return, with the customer, product and store of the original sale."""
    star = derive_star_schema(spark, data_dir)
    warehouse = populate_dimensions(create_empty_warehouse(spark), star)
    returns = commit_and_read(
        warehouse, RETURNS_TABLE.merge(warehouse, build_returns_fact(warehouse, star))
    )
    return returns.select(
        "return_key",
        "return_id",
        "order_item_id",
        "return_date_key",
        "customer_id",
        "product_id",
        "store_id",
        "return_quantity",
        "refund_amount",
        "return_reason",
        "batch_id",
    )


def fact_sales_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales target fact: the latest sales and profit targets for each known store and month."""
    star = derive_star_schema(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    load_stores(warehouse, star.raw(STORES)).commit_to(warehouse)
    targets = commit_and_read(
        warehouse, load_targets(warehouse, star.raw(SALES_TARGETS))
    )
    return targets.select(
        "target_key",
        "store_id",
        "month_date_key",
        "sales_target",
        "profit_target",
        "batch_id",
    )


def fact_sales_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build as of the end of 2025, then today, and label each line 'inserted', 'updated' (in both runs) or 'kept'."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build(warehouse, END_OF_2025.date(), tables=SALES_TABLES, cutoff=END_OF_2025)
    previous_max_key = get_max_key(warehouse.read(FACT_SALES), "sales_key")
    build(warehouse, TODAY, tables=SALES_TABLES)
    sales = warehouse.read(FACT_SALES)
    lines = KeySet.missing(
        sales, build_sales_fact(warehouse, StoredStar(warehouse)), "order_item_id"
    ).attached(sales)
    product_versions = warehouse.read(DIM_PRODUCT.table).selectExpr(
        "product_key", "version AS product_version"
    )
    return lookup(lines, product_versions, "product_key").selectExpr(
        "sales_key",
        "order_item_id",
        f"if(sales_key > {previous_max_key}, 'inserted', if(is_missing, 'kept', 'updated')) AS action",
        "order_id",
        "date_key",
        "customer_id",
        "product_id",
        "product_version",
        "store_id",
        "status_code",
        "quantity",
        "net_amount",
        "cost_amount",
        "profit_amount",
    )


def fact_sales_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact unpartitioned, migrate it to yearly range partitions, and return the partition sizes."""
    cluster_sales(warehouse := _build_unordered_sales_warehouse(spark, data_dir))
    return date_range_sizes(warehouse)


def fact_sales_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster an unordered sales fact into 64 or more files, and measure the scan cost of looking up each id."""
    warehouse = _build_unordered_sales_warehouse(spark, data_dir)
    cluster_sales(
        warehouse,
        rows_per_file=min(warehouse.read(FACT_SALES).count() // 64 + 1, 2_000_000),
    )
    return lookup_costs(warehouse)


def fact_sales_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and net amount for one store, one customer over a year, and one product over a month."""
    star = derive_star_schema(spark, data_dir)
    query_sales = partial(
        find_sales,
        populate_sales_fact(
            populate_dimensions(create_empty_warehouse(spark), star), star
        ),
    )
    lookups = {
        "store": query_sales(store_id="STORE0005"),
        "customer": query_sales(
            date(2025, 1, 1), date(2025, 12, 31), customer_id="CUST000000001"
        ),
        "product": query_sales(
            date(2025, 12, 1), date(2025, 12, 31), product_id="PROD000000001"
        ),
    }
    return union_by_name(
        sales_total(sales).select(F.lit(name).alias("lookup"), "*")
        for name, sales in lookups.items()
    )


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale at its product's cost as of the order date, and the restatement from using the current cost."""
    star = derive_star_schema(spark, data_dir)
    return sales_at_historical_cost(
        star.sales, DIM_PRODUCT.daily_history(star.checked(PRODUCTS))
    )
