"""End-to-end runs of the scheduled jobs, and fault injection scenarios that show they are safe to restart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.functions.values import timestamp_ntz_literal
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import marts
from tillhouse.plans.audit import STEP_AUDIT
from tillhouse.plans.build import TABLES, build
from tillhouse.plans.daily import run_daily
from tillhouse.plans.drills import FaultInjectingWarehouse, expect_injected_failure
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.ingestion import ingest
from tillhouse.plans.staging import REJECTS, STAGED_FEEDS
from tillhouse.plans.watermarks import WATERMARKS
from tillhouse.queries.setting import (
    END_OF_2025,
    LAST_DELIVERY_DAY,
    TODAY,
    create_empty_warehouse,
    create_warehouse_from_raw,
    with_initial_watermarks,
)
from tillhouse.sources.feeds import FEEDS, ORDERS, Feed
from tillhouse.sources.landing import filter_by_feeds, read_landing_table
from tillhouse.sources.warehouse import Warehouse

_FACT_AMOUNT_COLUMNS = {
    "fact_sales": "net_amount",
    "fact_returns": "refund_amount",
    "fact_sales_target": "sales_target",
}


def _compute_control_totals(
    warehouse: Warehouse, amount_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return each table's name, row count and the sum of its amount column, if it has one."""
    return union_by_name(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"cast({f'ifnull(sum({column}), 0)' if column else 'NULL'} AS {MONEY_TYPE}) AS control_total",
        )
        for table, column in amount_columns.items()
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the raw layer and return each table's row count and control total."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build(warehouse, TODAY)
    amount_columns = (
        dict.fromkeys((*TABLES, REJECTS))
        | {"orders_clean": "total_amount"}
        | _FACT_AMOUNT_COLUMNS
    )
    return _compute_control_totals(warehouse, amount_columns)


def nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build as of the end of 2025, yesterday and twice today. Return each run's dimension and fact audit metrics."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    control_totals = []
    amount_columns = (
        dict.fromkeys(("dim_store", "dim_customer", "dim_product"))
        | _FACT_AMOUNT_COLUMNS
    )
    for run, cutoff in enumerate(
        [
            END_OF_2025,
            datetime.combine(TODAY - timedelta(days=1), time.max),
            None,
            None,
        ],
        1,
    ):
        build(warehouse, cutoff.date() if cutoff else TODAY, str(run), cutoff=cutoff)
        control_totals.append(
            _compute_control_totals(warehouse, amount_columns).withColumn(
                "run", F.lit(run)
            )
        )
    audit_counts = warehouse.read(STEP_AUDIT).selectExpr(
        "int(batch_id) AS run",
        "step_name AS table_name",
        "rows_inserted AS inserted",
        "rows_updated AS updated",
    )
    return audit_counts.join(union_by_name(control_totals), ["run", "table_name"])


def incremental_staging_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all feeds through 2025, then only new and previously rejected rows. Return clean and reject counts."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    tables = [feed.clean_table for feed in STAGED_FEEDS]
    build(warehouse, END_OF_2025.date(), tables=tables, cutoff=END_OF_2025)
    build(warehouse, TODAY, tables=tables)

    def count_staged_rows(feed: Feed) -> DataFrame:
        reject_count = (
            warehouse.read(REJECTS)
            .filter(F.col("source_table") == feed.audit_name)
            .selectExpr("count(*)")
        )
        clean_count = warehouse.read(feed.clean_table).agg(
            F.count("*").alias("clean_rows")
        )
        return clean_count.select(
            F.lit(feed.clean_table).alias("table_name"),
            "*",
            reject_count.scalar().alias("reject_rows"),
        )

    return union_by_name(map(count_staged_rows, STAGED_FEEDS))


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, refresh the four marts twice, and return each mart's row count and sales total."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build(warehouse, TODAY)
    marts.refresh_marts(warehouse)
    marts.refresh_marts(warehouse)
    sales_columns = {
        marts.DAILY_SALES: "net_sales",
        marts.MONTHLY_PRODUCT: "revenue",
        marts.CUSTOMER_360: "lifetime_value",
        marts.STORE_TARGET: "actual_sales",
    }
    return _compute_control_totals(warehouse, sales_columns).toDF(
        "mart_name", "row_count", "sales_total"
    )


def files_to_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the landing files through every layer and return the daily sales mart."""
    warehouse = with_initial_watermarks(create_warehouse_from_raw(spark, data_dir))
    run_daily(warehouse, read_landing_table(spark, data_dir), LAST_DELIVERY_DAY)
    return warehouse.read(marts.DAILY_SALES).drop(*marts.AUDIT_COLUMNS)


def build_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure during the sales fact write, resume the build, and return the step audit."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    batch_id = "build_drill"
    with expect_injected_failure():
        build(FaultInjectingWarehouse(warehouse, FACT_SALES), TODAY, batch_id)
    restarted = Warehouse(spark, warehouse.location)
    build(restarted, TODAY, batch_id)
    return restarted.read(STEP_AUDIT).select(
        "step_name", "attempt", "status", "rows_processed", "rows_rejected"
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's raw row count, batch count and watermark after recovering from an injected failure.

    The latest delivery fails between the orders commit and its watermark write, then is restarted and resubmitted.
    """
    warehouse = with_initial_watermarks(create_empty_warehouse(spark))
    batch_id = "ingest_drill"
    files = filter_by_feeds(read_landing_table(spark, data_dir))
    is_latest = F.col("delivered_at") == timestamp_ntz_literal(
        files.agg(F.max("delivered_at")).first()[0]
    )
    ingest(warehouse, files.filter(~is_latest))
    with expect_injected_failure():
        ingest(
            FaultInjectingWarehouse(warehouse, WATERMARKS, ORDERS.source_system),
            files.filter(is_latest),
            batch_id,
        )
    restarted = Warehouse(spark, warehouse.location)
    ingest(restarted, files.filter(is_latest), batch_id)
    ingest(restarted, files.filter(is_latest), batch_id)

    count_exprs = ("count(*) AS raw_rows", "count(DISTINCT batch_id) AS batches")
    raw_counts = union_by_name(
        restarted.read(f.raw_table).selectExpr(
            f"'{f.source_system}' AS source_system", *count_exprs
        )
        for f in FEEDS
    )
    return raw_counts.join(
        restarted.read(WATERMARKS).select("source_system", "watermark"),
        "source_system",
        "left",
    )
