"""Warehouse maintenance between pipeline runs."""

from __future__ import annotations

from tillhouse.plans.audit import RUN_AUDIT, STEP_AUDIT
from tillhouse.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, STORE_TABLE
from tillhouse.plans.fact_loads import RETURNS_TABLE, SALES_TABLE, TARGETS_TABLE
from tillhouse.plans.ingestion import EXTRACT_LOG, QUARANTINE
from tillhouse.plans.staging import REJECTS, REJECTS_LAYOUT, STAGED_FEEDS, clean_table
from tillhouse.quality.checks import QUALITY_RESULTS
from tillhouse.sources.compaction import compact
from tillhouse.sources.warehouse import DEFAULT_LAYOUT, Warehouse

LOG_TABLES = (RUN_AUDIT, STEP_AUDIT, EXTRACT_LOG, QUARANTINE, QUALITY_RESULTS)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the small files that each run adds to the log, clean, dimension and fact tables, preserving all rows."""
    dimensions = STORE_TABLE, DIM_CUSTOMER.stored, DIM_PRODUCT.stored
    facts = SALES_TABLE, RETURNS_TABLE, TARGETS_TABLE
    layouts = {
        table.name: table.layout
        for table in (*map(clean_table, STAGED_FEEDS), *dimensions, *facts)
    }
    for table, layout in (
        dict.fromkeys(LOG_TABLES, DEFAULT_LAYOUT) | {REJECTS: REJECTS_LAYOUT} | layouts
    ).items():
        compact(warehouse, table, layout)


def create_views(warehouse: Warehouse) -> None:
    """Register each table's current snapshot as a temporary view of the same name, for SQL and dashboards."""
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(table)
