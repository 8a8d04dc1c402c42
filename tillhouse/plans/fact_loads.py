"""Merge clean rows into the fact tables, resolving surrogate keys against the current dimension rows.

Facts store the business key alongside each surrogate key. Marts and reports group by the business keys, which
avoids shuffling a fact table just to join it to the customer dimension.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.merge import UPDATED
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.dimensions import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STATUS,
    DIM_STORE,
    STATUSES,
    VersionedDimension,
)
from tillhouse.plans.facts import (
    FACT_RETURNS,
    FACT_SALES,
    FACT_TARGETS,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    RETURN_COLUMNS,
    STORE_DAY_KEYS,
    prepare_orders,
    cost_amount_exprs,
    compute_sales_amounts,
    return_rows,
    build_target_rows,
)
from tillhouse.plans.keyed_tables import (
    InPlaceUpdate,
    UpstreamChanges,
    KeyedTable,
    LoadScope,
)
from tillhouse.plans.sales_layout import SALES_LAYOUT, with_date_range
from tillhouse.plans.star import PartialStar, Star, StoredStar
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
)
from tillhouse.sources.warehouse import Warehouse

SALES_TABLE = KeyedTable(
    FACT_SALES,
    ("order_item_id",),
    SALES_LAYOUT,
    "sales_key",
    STORE_DAY_KEYS,
    with_date_range,
)
RETURNS_TABLE = KeyedTable(FACT_RETURNS, ("return_id",), surrogate="return_key")
TARGETS_TABLE = KeyedTable(
    FACT_TARGETS, ("store_key", "month_date_key"), surrogate="target_key"
)

_LINE_SOURCES = (
    ORDER_ITEMS.clean_table,
    ORDERS.clean_table,
    DIM_CUSTOMER.table,
    DIM_PRODUCT.table,
    DIM_STORE,
)

# Change log filter for versioned dimensions: the business key itself was inserted or deleted, not just a version.
_KEY_INSERTED_OR_DELETED = f"version = 1 AND action != '{UPDATED}'"


def build_sales_fact(
    warehouse: Warehouse, star: Star, apply_layout: bool = False
) -> DataFrame:
    """Build sales fact rows from the star's clean order items, using current dimension versions and costs.

    Lines are kept narrow during shuffles, including the one for the fact's layout when ``apply_layout`` is set.
    Customer and store keys are looked up before the join fans orders out into lines. Amounts and broadcast
    lookups are added last.
    """
    statuses = F.broadcast(
        warehouse.read(DIM_STATUS).select("status_code", "status_key")
    )
    channels = F.broadcast(
        warehouse.read(DIM_CHANNEL).select("channel_code", "channel_key")
    )
    products = KeySet.of_unique(
        _product_keys(warehouse, star, "unit_cost"), "product_id"
    )
    orders = prepare_orders(star.clean(ORDERS, *ORDER_COLUMNS))
    columns = (*ITEM_COLUMNS, "batch_id")
    orders = lookup(orders, _customer_keys(warehouse, star), "customer_id", "inner")
    orders = lookup(orders, _store_keys(warehouse), "store_id", "inner")

    def maybe_apply_layout(lines: DataFrame) -> DataFrame:
        return SALES_LAYOUT.arrange(with_date_range(lines)) if apply_layout else lines

    if products.is_small:
        lines = maybe_apply_layout(
            lookup(star.clean(ORDER_ITEMS, *columns), orders, "order_id", "inner")
        )
        lines = lookup(lines, F.broadcast(products.rows), "product_id", "inner")
    else:
        lines = maybe_apply_layout(
            star.lines(orders, products.rows.hint("merge"), *columns)
        )
    sales = compute_sales_amounts(
        lines, "batch_id", "customer_key", "product_key", "store_key"
    )
    sales_with_keys = lookup(
        lookup(sales, statuses, "status_code"), channels, "channel_code"
    )
    return sales_with_keys.selectExpr(*sales.columns, "status_key", "channel_key")


def merge_sales(warehouse: Warehouse, star: Star, **options) -> LoadResult:
    """Merge a star's order lines into the sales fact, passing ``options`` to :meth:`KeyedTable.merge`."""
    is_initial_load = not warehouse.has(FACT_SALES)
    return SALES_TABLE.merge(
        warehouse,
        build_sales_fact(warehouse, star, is_initial_load),
        arranged=is_initial_load,
        **options,
    )


def build_returns_fact(warehouse: Warehouse, star: Star) -> DataFrame:
    """Build returns fact rows from the star's clean returns."""
    returns = return_rows(star.traced_returns(*RETURN_COLUMNS, "batch_id"))
    returns = lookup(returns, _store_keys(warehouse), "store_id", "inner")
    returns = lookup(returns, _customer_keys(warehouse, star), "customer_id", "inner")
    return lookup(returns, _product_keys(warehouse, star), "product_id", "inner")


def merge_returns(warehouse: Warehouse, star: Star, **options) -> LoadResult:
    """Merge a star's returns into the returns fact. See :func:`merge_sales` for the options."""
    return RETURNS_TABLE.merge(
        warehouse, build_returns_fact(warehouse, star), **options
    )


def load_sales(
    warehouse: Warehouse, scope: LoadScope = LoadScope.CHANGED, by_log: bool = False
) -> LoadResult:
    """Update the sales fact from the stored clean tables and dimensions.

    If ``by_log`` is set, rely on their change logs to identify the affected rows, even in a wider scope.
    """
    return _load_fact(warehouse, SALES_TABLE, ORDER_ITEMS, merge_sales, scope, by_log)


def load_returns(
    warehouse: Warehouse, scope: LoadScope = LoadScope.CHANGED, by_log: bool = False
) -> LoadResult:
    """Update the returns fact. See :func:`load_sales` for the options."""
    return _load_fact(warehouse, RETURNS_TABLE, RETURNS, merge_returns, scope, by_log)


def load_targets(
    warehouse: Warehouse, raw_targets: DataFrame, complete: bool = False
) -> LoadResult:
    """Merge the sales targets of known stores into the targets fact."""
    targets = lookup(
        build_target_rows(raw_targets), _store_keys(warehouse), "store_id", "inner"
    )
    return TARGETS_TABLE.merge(warehouse, targets, complete=complete)


def _load_fact(
    warehouse: Warehouse,
    table: KeyedTable,
    feed: Feed,
    merge_fn: Callable[..., LoadResult],
    scope: LoadScope,
    by_log: bool,
) -> LoadResult:
    upstream = UpstreamChanges(
        warehouse, table.name, [*_LINE_SOURCES, feed.clean_table]
    )
    complete = scope is LoadScope.EXACTLY

    def run_full_load() -> LoadResult:
        return merge_fn(warehouse, StoredStar(warehouse), complete=complete)

    def run_incremental_load() -> LoadResult:
        update_in_place = (
            table is SALES_TABLE
            and not complete
            and _dimensions_are_up_to_date(warehouse)
        )
        affected_keys, key_update = run_concurrently(
            warehouse.spark,
            partial(
                _find_affected_keys,
                warehouse,
                upstream,
                feed,
                complete,
                with_versions=not update_in_place,
            ),
            lambda: (
                _build_dimension_key_update(warehouse, upstream)
                if update_in_place
                else None
            ),
        )
        star = PartialStar(warehouse, feed, affected_keys)
        return merge_fn(
            warehouse,
            star,
            within=affected_keys,
            complete=complete,
            amendment=key_update,
        )

    return upstream.load(
        scope,
        run_incremental_load if by_log and upstream.are_logged else run_full_load,
        run_incremental_load,
    )


def _dimensions_are_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the customer and product dimensions are up to date with their clean tables.

    If they are, only an unknown store or status can exclude a clean order line from the fact.
    """
    return all(
        UpstreamChanges(warehouse, dim.table, [dim.feed.clean_table]).are_unchanged
        for dim in (DIM_CUSTOMER, DIM_PRODUCT)
    )


def _build_dimension_key_update(
    warehouse: Warehouse, upstream: UpstreamChanges
) -> InPlaceUpdate | None:
    """Build an in-place update of surrogate keys and costs for any new customer or product versions.

    A new version can affect years of sales rows, but updating them needs no data from their items or orders.
    Rows that a load would no longer produce are left unchanged.
    """

    def find_new_versions(dimension: VersionedDimension, *columns: str) -> KeySet:
        key = dimension.feed.key
        surrogate = dimension.surrogate
        changed_ids = KeySet.of(
            upstream.changes(dimension.table).filter(
                f"NOT ({_KEY_INSERTED_OR_DELETED})"
            ),
            key,
        )
        current_versions = dimension.current(warehouse).selectExpr(
            key, f"{surrogate} AS new_{surrogate}", *columns
        )
        return KeySet.of_unique(changed_ids.among(current_versions), key)

    def build_update_exprs(surrogate: str, **extra_exprs: str) -> dict[str, str]:
        condition = f"new_{surrogate} IS NOT NULL AND is_left IS NULL"
        new_values = {surrogate: f"new_{surrogate}", **extra_exprs}
        return {
            name: f"if({condition}, {value}, {name})"
            for name, value in new_values.items()
        }

    tasks = partial(find_new_versions, DIM_CUSTOMER), partial(
        find_new_versions, DIM_PRODUCT, "unit_cost"
    )
    customers, products = run_concurrently(warehouse.spark, *tasks)
    if customers.count == products.count == 0:
        return None
    unmatched_items = KeySet.of(_find_unmatched_orders(warehouse), ORDERS.key).among(
        warehouse.read(ORDER_ITEMS.clean_table)
    )
    excluded_keys = KeySet.of_unique(
        unmatched_items.selectExpr(ORDER_ITEMS.key, "true AS is_left"), ORDER_ITEMS.key
    )
    update_exprs = build_update_exprs("customer_key") | build_update_exprs(
        "product_key", **cost_amount_exprs()
    )
    return InPlaceUpdate([excluded_keys, customers, products], update_exprs)


def _find_affected_keys(
    warehouse: Warehouse,
    upstream: UpstreamChanges,
    feed: Feed,
    with_leftovers: bool,
    with_versions: bool,
) -> KeySet:
    """Return the feed's keys whose clean row changed or references a changed row, directly or transitively.

    Updates to store attributes keep the store key, so they affect no rows. ``with_leftovers`` also includes rows of
    orders with an unknown store or status, which upsert-only loads may have left in a fact. New versions of existing
    customers and products are included only if ``with_versions`` is set.
    """
    find_parent_keys = partial(
        _find_affected_keys,
        warehouse,
        upstream,
        with_leftovers=with_leftovers,
        with_versions=with_versions,
    )
    change_filter = "true" if with_versions else _KEY_INSERTED_OR_DELETED
    directly_affected = [upstream.changes(feed.clean_table)]
    if feed is ORDERS:
        directly_affected += (
            [_find_unmatched_orders(warehouse)] if with_leftovers else []
        )
        new_stores = upstream.changes(DIM_STORE).filter(f"action != '{UPDATED}'")
        customer_changes = upstream.changes(DIM_CUSTOMER.table).filter(change_filter)
        parent_tasks = [
            partial(KeySet.of, customer_changes, "customer_id"),
            partial(KeySet.of, new_stores, "store_id"),
        ]
    elif feed is ORDER_ITEMS:
        product_changes = upstream.changes(DIM_PRODUCT.table).filter(change_filter)
        parent_tasks = [
            partial(find_parent_keys, ORDERS),
            partial(KeySet.of, product_changes, "product_id"),
        ]
    else:
        parent_tasks = [partial(find_parent_keys, ORDER_ITEMS)]
    dependents = (
        keys.among(warehouse.read(feed.clean_table))
        for keys in run_concurrently(warehouse.spark, *parent_tasks)
    )
    return KeySet.of(
        union_by_name(
            rows.select(feed.key) for rows in (*directly_affected, *dependents)
        ),
        feed.key,
    )


def _find_unmatched_orders(warehouse: Warehouse) -> DataFrame:
    orders = KeySet.of_unique(_store_keys(warehouse), "store_id").attached(
        warehouse.read(ORDERS.clean_table)
    )
    return orders.filter(
        F.isnull("store_key")
        | F.isnull("order_status")
        | ~F.col("order_status").isin(*STATUSES)
    )


def _store_keys(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DIM_STORE).select("store_id", "store_key")


def _customer_keys(warehouse: Warehouse, star: Star) -> DataFrame:
    return star.own_part(
        CUSTOMERS, DIM_CUSTOMER.current(warehouse).select("customer_id", "customer_key")
    )


def _product_keys(warehouse: Warehouse, star: Star, *columns: str) -> DataFrame:
    return star.own_part(
        PRODUCTS,
        DIM_PRODUCT.current(warehouse).select("product_id", "product_key", *columns),
    )
