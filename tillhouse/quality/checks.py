"""Twelve data quality checks: seven on the raw feeds, and five invariants of the dimensions and the sales fact.

All row-level checks on a table are evaluated in a single scan of only the required columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import SHARE_TYPE, zero_if_null, percentage
from tillhouse.functions.rules import is_future_date, is_valid_email
from tillhouse.functions.values import utc_now, timestamp_ntz_literal
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import Run, audited_run
from tillhouse.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.plans.star import StoredStar
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    RawLayer,
)
from tillhouse.sources.warehouse import Change, Warehouse

QUALITY_RESULTS = "data_quality_result"


@dataclass(frozen=True)
class Check:
    """A named rule with a failure condition and an optional row filter (``among``). A null result is not a failure."""

    rule_name: str
    fails: Column
    among: Column | None = None

    def counts(self) -> Column:
        in_scope = F.lit(True) if self.among is None else self.among
        return F.struct(
            F.lit(self.rule_name).alias("rule_name"),
            F.count_if(in_scope).alias("records_checked"),
            F.count_if(in_scope & self.fails).alias("records_failed"),
        )


def raw_checks(today: date) -> dict[Feed, list[Check]]:
    return {
        CUSTOMERS: [
            Check("customer_id_not_null", F.isnull("customer_id")),
            Check(
                "email_valid_format",
                ~is_valid_email(F.col("email")),
                among=F.isnotnull("customer_id"),
            ),
        ],
        PRODUCTS: [
            Check("list_price_non_negative", PRODUCTS.value("list_price") < 0),
            Check("unit_cost_non_negative", PRODUCTS.value("unit_cost") < 0),
            Check("category_not_null", F.isnull("category")),
        ],
        ORDER_ITEMS: [Check("quantity_positive", ORDER_ITEMS.value("quantity") <= 0)],
        ORDERS: [
            Check(
                "order_date_not_in_future",
                is_future_date(ORDERS.value("order_date"), today),
            )
        ],
    }


def count_failures(
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count checked and failed records per check, optionally grouped by ``by``, with extra aggregates from ``also``."""
    counts_df = df.groupBy(*by).agg(
        F.array(*(check.counts() for check in checks)).alias("counts"), *also
    )
    return counts_df.select(
        F.lit(table_name).alias("table_name"), F.inline("counts"), "*"
    ).drop("counts")


def _count_warehouse_failures(
    customers: DataFrame, products: DataFrame, sales: DataFrame
) -> list[DataFrame]:
    def check_unique(
        table_name: str,
        rule_name: str,
        df: DataFrame,
        key: str,
        condition: str = "true",
    ) -> DataFrame:
        key_counts = df.groupBy(key).agg(
            F.expr(f"count_if({condition}) AS occurrences")
        )
        return count_failures(
            table_name, key_counts, [Check(rule_name, F.expr("occurrences > 1"))]
        )

    is_current = "is_current = 1"
    effective_dates_check = Check(
        "effective_to_gte_effective_from",
        F.expr("effective_to < effective_from"),
        among=F.isnotnull("effective_to"),
    )
    return [
        check_unique(
            "DWH.DIM_CUSTOMER",
            "one_current_version_per_customer",
            customers,
            "customer_id",
            is_current,
        ),
        count_failures("DWH.DIM_CUSTOMER", customers, [effective_dates_check]),
        check_unique(
            "DWH.DIM_PRODUCT",
            "product_business_key_unique",
            products.filter(is_current),
            "product_id",
        ),
        count_failures(
            "DWH.FACT_SALES",
            sales,
            [Check("net_amount_non_negative", F.expr("net_amount < 0"))],
        ),
        check_unique(
            "DWH.FACT_SALES", "order_item_not_duplicated", sales, "order_item_id"
        ),
    ]


def _failure_percentage() -> Column:
    return zero_if_null(percentage("records_failed", "records_checked")).cast(
        SHARE_TYPE
    )


def evaluate_checks(warehouse: Warehouse, today: date) -> DataFrame:
    """Return the counts and status of all twelve checks. A check passes only if no record fails it."""
    star = StoredStar(warehouse)
    raw_counts = [
        count_failures(f.audit_name, f.text(star.raw(f)), checks)
        for f, checks in raw_checks(today).items()
    ]
    dwh_counts = _count_warehouse_failures(
        warehouse.read(DIM_CUSTOMER.table),
        warehouse.read(DIM_PRODUCT.table),
        star.sales,
    )
    status = F.expr("if(records_failed = 0, 'PASS', 'FAIL')")
    return union_by_name(raw_counts + dwh_counts).withColumns(
        {"failure_percentage": _failure_percentage(), "status": status}
    )


def run_quality_step(run: Run, today: date) -> None:
    def write_results() -> Change:
        metadata = {
            "batch_id": F.lit(run.batch_id),
            "checked_at": timestamp_ntz_literal(utc_now()),
        }
        return run.warehouse.append(
            QUALITY_RESULTS,
            evaluate_checks(run.warehouse, today).withColumns(metadata).coalesce(1),
        )

    run.step(QUALITY_RESULTS, write_results)


def run_checks(
    warehouse: Warehouse, today: date, batch_id: str | None = None
) -> DataFrame:
    """Run the checks, append this batch's results to the results table, and return them."""
    with audited_run(warehouse, "check", batch_id) as run:
        run_quality_step(run, today)
    return warehouse.read(QUALITY_RESULTS).filter(F.col("batch_id") == run.batch_id)


def trend_by_batch(
    raw: RawLayer,
    today: date,
    baseline_batches: int = 30,
    spike_factor: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Evaluate the raw checks per batch, comparing each batch with a rolling baseline of the preceding batches.

    A spike is a batch with at least ``min_failures`` failures and a failure rate more than ``spike_factor`` times
    the baseline rate. The window runs over one row per rule and batch.
    """
    first_load = [F.min("ingestion_timestamp").alias("first_load")]
    batch_counts = union_by_name(
        count_failures(
            feed.audit_name,
            feed.text(raw(feed)),
            checks,
            by=["batch_id"],
            also=first_load,
        )
        for feed, checks in raw_checks(today).items()
    ).filter("records_checked > 0")
    rule_window = Window.partitionBy("table_name", "rule_name").orderBy(
        "first_load", "batch_id"
    )
    baseline_window = rule_window.rowsBetween(-baseline_batches, -1)
    exceeds_threshold = (
        f"cast(records_failed AS decimal(19)) * baseline_checked"
        f" > cast(baseline_failed AS decimal(19)) * records_checked * {spike_factor}"
    )
    return batch_counts.select(
        "table_name",
        "rule_name",
        "batch_id",
        "records_checked",
        "records_failed",
        _failure_percentage().alias("failure_percentage"),
        zero_if_null(F.sum("records_checked").over(baseline_window)).alias(
            "baseline_checked"
        ),
        zero_if_null(F.sum("records_failed").over(baseline_window)).alias(
            "baseline_failed"
        ),
    ).withColumn(
        "spike", F.expr(f"records_failed >= {min_failures} AND {exceeds_threshold}")
    )
