"""The star schema used by marts, reports and models, read from the warehouse or derived from the raw layer."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import summarize_per_key
from tillhouse.plans.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    current_stores,
)
from tillhouse.plans.facts import (
    FACT_RETURNS,
    FACT_SALES,
    FACT_TARGETS,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    RETURN_COLUMNS,
    SALE_DIMENSION_IDS,
    return_rows,
    sales_rows,
    build_target_rows,
)
from tillhouse.plans.staging import PARENTS, ValidatedFeed, PrescannedFeed
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SALES_TARGETS,
    STORES,
    Feed,
    RawLayer,
    read_raw,
)
from tillhouse.sources.warehouse import Warehouse


class Star(ABC):
    """Interface to the three fact tables (with business keys), current dimension rows, and raw and clean layers."""

    sales: DataFrame
    returns: DataFrame
    targets: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's raw table."""

    @abstractmethod
    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        """Return a feed's clean table with its key and the given columns (default: all)."""

    def lines(self, orders: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of the clean order items to tables with one row per clean order and product.

        Orders are joined last to keep each order's lines adjacent, so their shared columns compress well.
        """
        items = lookup(
            self.clean(ORDER_ITEMS, *columns), products, "product_id", "inner"
        )
        return lookup(items, orders, "order_id", "inner")

    @abstractmethod
    def traced_returns(self, *columns: str) -> DataFrame:
        """Select the given columns of the clean returns, plus the customer, product and store of each order line."""

    def narrowed_to_returns(self) -> Star:
        """Return a star for queries on returns. It may omit order lines that no return references."""
        return self

    def stored(self, table: str) -> DataFrame | None:
        """Return a mart or any other table, or None if it is not stored."""
        return None

    def own_part(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Return a table keyed like the feed (e.g. its dimension), possibly filtered to the keys this star needs."""
        return df

    def summarized(
        self, df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate rows derived from sales and returns. ``aggregate`` must not combine different ``key`` values."""
        return aggregate(df)

    def keys(self, feed: Feed) -> DataFrame:
        return self.clean(feed, feed.key)

    def parent_keys(self, feed: Feed) -> dict[Feed, DataFrame]:
        star = self.narrowed_to_returns() if feed is RETURNS else self
        return {parent: star.keys(parent) for parent in PARENTS[feed]}

    def check(self, feed: Feed, raw: DataFrame, today: date) -> ValidatedFeed:
        """Validate raw rows against the feed's rules and this star's clean parent keys."""
        return ValidatedFeed(feed, raw, self.parent_keys(feed), today)


def ingested_until(raw: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows ingested at or before the cutoff, or all rows if it is None."""
    return (
        raw
        if cutoff is None
        else raw.filter(F.col("ingestion_timestamp") <= timestamp_ntz_literal(cutoff))
    )


def ingested_after(raw: DataFrame, cutoff: datetime) -> DataFrame:
    return raw.filter(F.col("ingestion_timestamp") > timestamp_ntz_literal(cutoff))


class StoredStar(Star):
    """A star schema backed by stored warehouse tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return self._warehouse.read(feed.raw_table)

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        df = self._warehouse.read(feed.clean_table)
        return df.selectExpr(*dict.fromkeys([feed.key, *columns])) if columns else df

    def traced_returns(self, *columns: str) -> DataFrame:
        items = self.clean(ORDER_ITEMS, "order_id", "product_id")
        orders = self.clean(ORDERS, "customer_id", "store_id")
        returns = self.clean(RETURNS, *columns)
        returned_items = KeySet.of(returns, "order_item_id").among(items)
        # Force sort-merge joins: Spark underestimates a narrow projection of a compressed table, even with many rows.
        returns = lookup(
            returns, returned_items.hint("merge"), "order_item_id", "inner"
        )
        return lookup(returns, orders.hint("merge"), "order_id", "inner").drop(
            "order_id"
        )

    def stored(self, table: str) -> DataFrame | None:
        return self._warehouse.find(table)

    def summarized(
        self, df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return summarize_per_key(
            df, key, aggregate, self.sales.select(key).union(self.returns.select(key))
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self._warehouse.read(FACT_SALES)

    @cached_property
    def returns(self) -> DataFrame:
        return self._warehouse.read(FACT_RETURNS)

    @cached_property
    def targets(self) -> DataFrame:
        return self._warehouse.read(FACT_TARGETS)

    @cached_property
    def customers(self) -> DataFrame:
        return DIM_CUSTOMER.current(self._warehouse)

    @cached_property
    def products(self) -> DataFrame:
        return DIM_PRODUCT.current(self._warehouse)

    @cached_property
    def stores(self) -> DataFrame:
        return self._warehouse.read(DIM_STORE)


class PartialStar(StoredStar):
    """A stored star whose clean tables are filtered to a subset of one feed's keys and the rows they reference.

    Columns used only to rank rows for deduplication are dropped.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed, keys: KeySet) -> None:
        super().__init__(warehouse)
        self._keys: dict[Feed, KeySet] = {}
        self._rows: dict[Feed, DataFrame] = {}
        self._narrow(feed, keys)

    def own_part(self, feed: Feed, df: DataFrame) -> DataFrame:
        return self._keys[feed].among(df)

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        return (
            self._rows[feed].selectExpr(*dict.fromkeys([feed.key, *columns]))
            if columns
            else self._rows[feed]
        )

    def _narrow(self, feed: Feed, keys: KeySet) -> None:
        df = keys.among(super().clean(feed).drop("as_written", "ingestion_timestamp"))
        self._keys[feed], self._rows[feed] = keys, (
            materialize(df, feed.name) if PARENTS[feed] else df
        )

        def filter_parent(parent: Feed) -> None:
            self._narrow(parent, KeySet.of(self._rows[feed], parent.key))

        run_concurrently(
            self._warehouse.spark,
            *(partial(filter_parent, parent) for parent in PARENTS[feed]),
        )


class DerivedStar(Star):
    """The star that an initial build on ``today`` would store, as lazy query plans over the raw layer.

    Nothing is written, so Spark optimizes an ad hoc query end to end, from the raw scans to the result.
    The facts have no surrogate keys or lineage columns.
    """

    def __init__(self, raw: RawLayer, today: date) -> None:
        self._raw = raw
        self.today = today

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, today: date
    ) -> DerivedStar:
        """Create a star from a directory containing one Parquet dataset per raw table."""
        return cls(cache(partial(read_raw, spark, data_dir)), today)

    def as_of(self, cutoff: datetime) -> DerivedStar:
        """Return a point-in-time star, as if built at the cutoff from the rows ingested by then."""
        return DerivedStar(
            lambda feed: ingested_until(self.raw(feed), cutoff), cutoff.date()
        )

    def screened(self) -> PrescannedStar:
        """Return an equivalent star optimized for jobs that process all rows."""
        return PrescannedStar(self._raw, self.today)

    def raw(self, feed: Feed) -> DataFrame:
        return self._raw(feed)

    def checked(self, feed: Feed) -> ValidatedFeed:
        return self.check(feed, self.raw(feed), self.today)

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        return self.checked(feed).clean(*columns)

    def lines(self, orders: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
        parents = {ORDERS: orders, PRODUCTS: products}
        return ValidatedFeed(
            ORDER_ITEMS, self.raw(ORDER_ITEMS), parents, self.today
        ).clean(*columns)

    def traced_returns(self, *columns: str) -> DataFrame:
        lines = self.narrowed_to_returns().lines(
            self._orders, self._costs, "order_id", "product_id"
        )
        parents = {ORDER_ITEMS: lines.select("order_item_id", *SALE_DIMENSION_IDS)}
        return ValidatedFeed(RETURNS, self.raw(RETURNS), parents, self.today).clean(
            *columns
        )

    def narrowed_to_returns(self) -> DerivedStar:
        returned_item_ids = self.raw(RETURNS).select("order_item_id").distinct()
        items = lookup(
            self.raw(ORDER_ITEMS), returned_item_ids, "order_item_id", "left_semi"
        )
        return DerivedStar(
            lambda feed: items if feed is ORDER_ITEMS else self.raw(feed), self.today
        )

    def _of_known_stores(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.stores.select("store_id"), "store_id", "left_semi")

    @cached_property
    def _orders(self) -> DataFrame:
        return self.clean(ORDERS, *ORDER_COLUMNS)

    @cached_property
    def _costs(self) -> DataFrame:
        return self.products.select("product_id", "unit_cost")

    @cached_property
    def sales(self) -> DataFrame:
        return sales_rows(
            self._of_known_stores(self.lines(self._orders, self._costs, *ITEM_COLUMNS))
        )

    @cached_property
    def returns(self) -> DataFrame:
        return return_rows(self._of_known_stores(self.traced_returns(*RETURN_COLUMNS)))

    @cached_property
    def targets(self) -> DataFrame:
        return self._of_known_stores(build_target_rows(self.raw(SALES_TARGETS)))

    @cached_property
    def customers(self) -> DataFrame:
        return self.clean(CUSTOMERS, *DIM_CUSTOMER.attributes)

    @cached_property
    def products(self) -> DataFrame:
        return self.clean(PRODUCTS, *DIM_PRODUCT.attributes)

    @cached_property
    def stores(self) -> DataFrame:
        return current_stores(self.raw(STORES))


class PrescannedStar(DerivedStar):
    """A derived star that prescans a feed's ids with a few small jobs on first access, to reduce shuffling.

    Order lines are deduplicated before being joined to orders and products.
    """

    def __init__(self, raw: RawLayer, today: date) -> None:
        super().__init__(raw, today)
        self._checked: dict[Feed, PrescannedFeed] = {}

    def checked(self, feed: Feed) -> PrescannedFeed:
        if feed not in self._checked:
            parents = {
                parent: self.checked(parent).valid_keys() for parent in PARENTS[feed]
            }
            self._checked[feed] = PrescannedFeed(
                feed, self.raw(feed), parents, self.today
            )
        return self._checked[feed]

    def lines(self, orders: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
        return Star.lines(self, orders, products, *columns)
