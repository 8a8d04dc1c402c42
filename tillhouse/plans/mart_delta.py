"""Incremental refresh of the daily sales mart, recomputing only the store days with changed sales lines.

Sales fact loads log the old and new store day of each changed line. Only the fact files for those days are read,
and only the mart files that contain a changed row are rewritten.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import date_key, date_from_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.plans.audit import LoadResult, audited_run
from tillhouse.plans.facts import FACT_SALES, STORE_DAY_KEYS
from tillhouse.plans.keyed_tables import KeyedTable
from tillhouse.plans.marts import (
    DAILY_SALES,
    daily_sales_inputs,
    aggregate_daily_sales,
    with_year_month,
)
from tillhouse.plans.sales_layout import find_sales
from tillhouse.plans.star import StoredStar
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Layout, Warehouse

_KEYS = ("sales_date", "store_id", "channel_code")
_MEASURES = (
    "gross_sales",
    "net_sales",
    "profit",
    "order_count",
    "customer_count",
    "units_sold",
)
_MART = KeyedTable(
    DAILY_SALES, _KEYS, Layout(sort_by=("sales_date",)), stamp="refreshed_at"
)


def refresh_daily_sales_delta(
    warehouse: Warehouse, batch_id: str | None = None
) -> DataFrame:
    """Sync the daily sales mart with the stored sales fact and return the rows whose measures changed.

    Each row is an 'insert', 'update' or 'delete' with the ``old`` and ``new`` measures, exactly as committed.
    """
    with audited_run(warehouse, "update", batch_id) as run:
        result = run.do(f"{DAILY_SALES}_delta", partial(_update_mart, warehouse))
    measures = (
        f"if({side} IS NULL, NULL, struct({', '.join(f'{side}.{name}' for name in _MEASURES)})) AS {side}"
        for side in ("old", "new")
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
    return (
        result.delta.selectExpr(*_KEYS, *measures)
        .filter("old IS DISTINCT FROM new")
        .selectExpr("*", change_type)
    )


def _update_mart(warehouse: Warehouse) -> LoadResult:
    star = StoredStar(warehouse)
    upstream = daily_sales_inputs(warehouse)
    mart = warehouse.read(DAILY_SALES)
    sales, affected_keys = star.sales, None
    if upstream.are_logged:
        store_names = star.stores.selectExpr("store_id", "store_name AS present_name")
        renamed = lookup(mart, store_names, "store_id").filter(
            "store_name IS DISTINCT FROM present_name"
        )
        changed = with_year_month(upstream.changes(FACT_SALES)).withColumn(
            "sales_date", date_from_key("date_key")
        )
        affected_keys = KeySet.of(
            changed.select(*_KEYS).union(renamed.select(*_KEYS)), *_KEYS
        )
        sales = (
            _read_sales_for_store_days(warehouse, affected_keys)
            if affected_keys.count
            else sales.limit(0)
        )
    daily_totals = aggregate_daily_sales(sales, star.stores)
    if affected_keys is not None and affected_keys.count:
        # Materialize first, or Spark may push the join below the aggregation and onto the sales lines.
        daily_totals = affected_keys.among(materialize(daily_totals, "days"))
    result = _MART.merge(warehouse, daily_totals, affected_keys, complete=True)
    return replace(result, progress=upstream.progress)


def _read_sales_for_store_days(warehouse: Warehouse, store_days: KeySet) -> DataFrame:
    """Read a superset of the sales lines for these store days. Extra rows are cheaper to drop after aggregation."""
    fact_keys = KeySet.of_unique(
        store_days.rows.withColumn("date_key", date_key("sales_date")), *STORE_DAY_KEYS
    )
    return fact_keys.perhaps_among(
        find_sales(warehouse, store_days.lowest, store_days.highest), clustered=True
    )
