"""Data quality checks, reconciliation, and raw layer audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.build import SALES_TABLES, build
from tillhouse.plans.marts import DAILY_SALES, refresh_marts
from tillhouse.quality import (
    checks,
    keys,
    leakage,
    loads,
    reconciliation,
    restatement,
    values,
)
from tillhouse.queries.dimensions import CUSTOMER_RUNS, PRODUCT_RUNS
from tillhouse.queries.facts import populate_dimensions, populate_sales_fact
from tillhouse.queries.setting import (
    TODAY,
    commit_and_read,
    derive_star_schema,
    create_empty_warehouse,
    create_warehouse_from_raw,
)
from tillhouse.sources.feeds import ORDER_ITEMS


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve quality rules on the raw layer and a sales fact with multi-year dimension history."""
    star = derive_star_schema(spark, data_dir)
    warehouse = populate_sales_fact(
        populate_dimensions(
            create_warehouse_from_raw(spark, data_dir),
            star,
            CUSTOMER_RUNS,
            PRODUCT_RUNS,
        ),
        star,
    )
    return checks.run_checks(warehouse, TODAY).drop("batch_id", "checked_at")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer up to the daily mart and reconcile the stored layers."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build(warehouse, TODAY, tables=SALES_TABLES)
    refresh_marts(warehouse, [DAILY_SALES])
    return reconciliation.reconcile_layers(warehouse)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-close and current sales per store and month since the first load, with differences by cause."""
    return restatement.compute_restatements(
        derive_star_schema(spark, data_dir).screened(), date(2021, 1, 1), TODAY
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean orders whose total does not match the sum of their clean lines."""
    return reconciliation.find_order_total_mismatches(
        derive_star_schema(spark, data_dir)
    )


def return_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose returns or refunds exceed the sale, or whose returns predate the order."""
    return reconciliation.inconsistent_returns(derive_star_schema(spark, data_dir))


def sales_leakage_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order lines and gross sales by outcome: included in the marts, or the first reason for exclusion."""
    return leakage.summarize_line_outcomes(derive_star_schema(spark, data_dir), TODAY)


def quality_trend_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the raw quality rules per batch and flag failure spikes relative to the previous thirty batches."""
    return checks.trend_by_batch(derive_star_schema(spark, data_dir).raw, TODAY)


def batch_extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch and feed, and flag retried batches."""
    return loads.rows_per_batch(derive_star_schema(spark, data_dir).raw)


def watermark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past loads and report what a strict watermark would have loaded or skipped."""
    return loads.replay_watermarks(derive_star_schema(spark, data_dir).raw)


def raw_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's raw rows as loaded, superseded, rejected or dropped."""
    return loads.reconcile_row_counts(derive_star_schema(spark, data_dir), TODAY)


def record_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order line with its record hash, classified as new, changed or resent unchanged."""
    return loads.classify_changes(
        derive_star_schema(spark, data_dir).raw(ORDER_ITEMS), ORDER_ITEMS
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys with multiple raw rows, distinguishing harmless duplicates from conflicts."""
    return keys.duplicate_keys(derive_star_schema(spark, data_dir).raw)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and late-arriving parents for each foreign key between the raw feeds."""
    return keys.check_referential_integrity(derive_star_schema(spark, data_dir).raw)


def row_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five value rules on each distinct raw value."""
    return values.evaluate_value_rules(derive_star_schema(spark, data_dir).raw, TODAY)


def unreadable_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw values that cannot be parsed as their expected type and return the quarantine table."""
    warehouse = create_empty_warehouse(spark)
    return commit_and_read(
        warehouse,
        values.quarantine_unparseable_values(
            warehouse, derive_star_schema(spark, data_dir).raw
        ),
    )


def approx_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and approximate distinct counts for each raw business column."""
    return values.profile_columns(derive_star_schema(spark, data_dir).raw)
