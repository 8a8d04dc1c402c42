"""The warehouse build: raw tables to clean tables and rejects, then dimensions, then facts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans.audit import LoadResult, Run, audited_run
from tillhouse.plans.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    load_stores,
    ensure_date_dimension,
    ensure_code_dimensions,
)
from tillhouse.plans.fact_loads import load_returns, load_sales, load_targets
from tillhouse.plans.incremental import stage_new_rows
from tillhouse.plans.keyed_tables import UpstreamChanges, LoadScope
from tillhouse.plans.staging import STAGED_FEEDS
from tillhouse.plans.star import ingested_until
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import SALES_TARGETS, STORES, Feed
from tillhouse.sources.warehouse import Warehouse

# The sales fact and its upstream dependencies, followed by the full list of tables.
SALES_TABLES = (
    "customers_clean",
    "products_clean",
    "orders_clean",
    "order_items_clean",
    "dim_store",
    "dim_customer",
    "dim_product",
    "fact_sales",
)
TABLES = (*SALES_TABLES, "returns_clean", "fact_returns", "fact_sales_target")


def build(
    warehouse: Warehouse,
    today: date,
    batch_id: str | None = None,
    tables: Collection[str] = TABLES,
    cutoff: datetime | None = None,
    rescan: bool = False,
) -> str:
    """Load the given tables from raw rows ingested up to the optional ``cutoff``, and return the batch ID.

    Loads are incremental: each table processes only upstream changes since its last load, and writes nothing if there
    are none. ``rescan`` reprocesses everything, which is required after a rule change. Each table is one audited step.
    To resume after a failure, rerun with the same batch ID.
    """
    with audited_run(warehouse, "build", batch_id) as run:
        run_build_steps(
            run, today, tables, cutoff, LoadScope.ALL if rescan else LoadScope.CHANGED
        )
    return run.batch_id


def run_build_steps(
    run: Run,
    today: date,
    tables: Collection[str] = TABLES,
    cutoff: datetime | None = None,
    scope: LoadScope = LoadScope.CHANGED,
    withdrawn: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Load the tables in dependency order, running independent loads concurrently.

    If the raw tables were fully staged and the only change since is the removal of the ``withdrawn`` rows, clean
    tables and facts recompute just the affected rows.
    """
    if unknown := set(tables) - set(TABLES):
        raise ValueError(f"the build has no step for {', '.join(sorted(unknown))}")
    warehouse = run.warehouse
    withdrawn_by_feed = withdrawn or {}

    def load_from_raw(
        table: str, feed: Feed, merge: Callable[..., LoadResult], *other_sources: str
    ) -> LoadResult:
        raw = ingested_until(warehouse.read(feed.raw_table), cutoff)
        upstream = UpstreamChanges(
            warehouse, table, [feed.raw_table, *other_sources], setting=str(cutoff)
        )
        return upstream.load(
            scope, partial(merge, warehouse, raw, complete=scope is LoadScope.EXACTLY)
        )

    loaders = {
        **{
            feed.clean_table: partial(
                stage_new_rows,
                warehouse,
                feed,
                today,
                cutoff,
                scope,
                withdrawn_by_feed.get(feed),
            )
            for feed in STAGED_FEEDS
        },
        "dim_store": partial(load_from_raw, "dim_store", STORES, load_stores),
        "dim_customer": partial(DIM_CUSTOMER.update, warehouse, today, scope),
        "dim_product": partial(DIM_PRODUCT.update, warehouse, today, scope),
        "fact_sales": partial(
            load_sales, warehouse, scope, by_log=bool(withdrawn_by_feed)
        ),
        "fact_returns": partial(
            load_returns, warehouse, scope, by_log=bool(withdrawn_by_feed)
        ),
        "fact_sales_target": partial(
            load_from_raw, "fact_sales_target", SALES_TARGETS, load_targets, "dim_store"
        ),
    }

    def load(*ordered_tables: str) -> None:
        for table in ordered_tables:
            if table in tables:
                run.step(table, loaders[table])

    run_parallel = partial(run_concurrently, warehouse.spark)
    run_parallel(
        partial(load, "customers_clean", "orders_clean"),
        partial(load, "products_clean", "dim_product"),
        partial(load, "dim_store", "fact_sales_target"),
        partial(ensure_code_dimensions, warehouse),
    )
    run_parallel(
        partial(load, "order_items_clean"),
        partial(load, "dim_customer"),
        partial(ensure_date_dimension, warehouse),
    )
    run_parallel(
        partial(load, "fact_sales"), partial(load, "returns_clean", "fact_returns")
    )
