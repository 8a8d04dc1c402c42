"""Dimension loads: static date, channel and status tables, SCD Type 1 stores, and SCD Type 2 customers and products."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.calendar import FIRST_DAY, LAST_DAY, date_key
from tillhouse.functions.hashing import delimited_hash, record_hash
from tillhouse.operators.history import (
    SCD2_COLUMNS,
    create_initial_versions,
    compute_scd2_changes,
    backfill_history,
)
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import deduplicate_by_rank
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.keyed_tables import UpstreamChanges, KeyedTable, LoadScope
from tillhouse.plans.staging import ValidatedFeed, load_rank_columns
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, STORES, Feed
from tillhouse.sources.warehouse import Layout, Warehouse

DIM_DATE = "dim_date"
DIM_CHANNEL = "dim_sales_channel"
DIM_STATUS = "dim_order_status"
DIM_STORE = "dim_store"

STORE_TABLE = KeyedTable(DIM_STORE, ("store_id",), surrogate="store_key")

# Sales channels and order statuses by code. Order matters: a code's position is its surrogate key.
CHANNELS = {
    "WEB": "Website",
    "MOBILE": "Mobile App",
    "STORE": "Physical Store",
    "PARTNER": "Partner Marketplace",
}
STATUSES = {
    "PLACED": "Order placed by customer",
    "SHIPPED": "Order shipped to customer",
    "DELIVERED": "Order delivered successfully",
    "CANCELLED": "Order cancelled before fulfillment",
    "RETURNED": "Order returned by customer",
}


def build_date_dimension(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day, using ISO weeks and calendar months, quarters and years."""
    days = spark.range(0, (end - start).days + 1, 1, 1).selectExpr(
        f"date_add(DATE'{start}', int(id)) AS full_date"
    )
    return days.select(date_key("full_date").alias("date_key"), "full_date").selectExpr(
        "*",
        "dayofmonth(full_date) AS day_number",
        "upper(date_format(full_date, 'EEEE')) AS day_name",
        "weekofyear(full_date) AS week_number",
        "month(full_date) AS month_number",
        "upper(date_format(full_date, 'MMMM')) AS month_name",
        "quarter(full_date) AS quarter_number",
        "year(full_date) AS year_number",
        "if(weekday(full_date) >= 5, 'Y', 'N') AS is_weekend",
        "'N' AS is_holiday",
    )


def _build_code_dimension(prefix: str, descriptions: Mapping[str, str]) -> pa.Table:
    keys = range(1, len(descriptions) + 1)
    codes = list(descriptions)
    return pa.table(
        {
            f"{prefix}_key": keys,
            f"{prefix}_code": codes,
            "description": list(descriptions.values()),
        }
    )


def ensure_date_dimension(warehouse: Warehouse) -> None:
    """Create the date dimension if it doesn't exist."""
    if not warehouse.has(DIM_DATE):
        warehouse.commit(
            warehouse.overwrite(DIM_DATE, build_date_dimension(warehouse.spark))
        )


def ensure_code_dimensions(warehouse: Warehouse) -> None:
    """Create the channel and status dimensions if they don't exist."""
    for table, prefix, descriptions in [
        (DIM_CHANNEL, "channel", CHANNELS),
        (DIM_STATUS, "status", STATUSES),
    ]:
        if not warehouse.has(table):
            warehouse.commit(
                warehouse.note(
                    table, _build_code_dimension(prefix, descriptions), key="codes"
                )
            )


def current_stores(raw: DataFrame) -> DataFrame:
    """Return each store's record from the latest extract that contains it."""
    stores = STORES.text(raw).filter("store_id IS NOT NULL")
    return deduplicate_by_rank(
        stores, ["store_id"], load_rank_columns(STORES)
    ).selectExpr(*STORES.values_sql())


def load_stores(
    warehouse: Warehouse, raw: DataFrame, complete: bool = False
) -> LoadResult:
    """Upsert stores (SCD Type 1), preserving existing surrogate keys."""
    return STORE_TABLE.merge(warehouse, current_stores(raw), complete=complete)


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD Type 2 dimension that opens a new version when a ``tracked`` column changes.

    The ``untracked`` columns keep the values they had when the version was opened.
    """

    table: str
    feed: Feed
    surrogate: str
    tracked: tuple[str, ...]
    untracked: tuple[str, ...]
    change_hash: Callable[[Iterable[str]], Column]

    @property
    def stored(self) -> KeyedTable:
        """The underlying table. Closed versions have their own partition, which regular loads only append to."""
        return KeyedTable(
            self.table, (self.feed.key, "version"), Layout("is_current"), self.surrogate
        )

    def update(
        self, warehouse: Warehouse, today: date, scope: LoadScope = LoadScope.CHANGED
    ) -> LoadResult:
        """Update the dimension from the stored clean table, processing only changed keys by default."""
        upstream = UpstreamChanges(warehouse, self.table, [self.feed.clean_table])
        clean = warehouse.read(self.feed.clean_table)
        full_load = (
            self.correct
            if scope is LoadScope.EXACTLY and warehouse.has(self.table)
            else self.load
        )
        return upstream.load(
            scope,
            lambda: full_load(warehouse, clean, today),
            lambda: self.load(
                warehouse,
                clean,
                today,
                KeySet.of(upstream.changes(self.feed.clean_table), self.feed.key),
            ),
        )

    def load(
        self,
        warehouse: Warehouse,
        clean: DataFrame,
        today: date,
        changed_keys: KeySet | None = None,
    ) -> LoadResult:
        """Close the versions superseded by the clean rows and open the new versions in one atomic change."""
        source = self._source(clean)
        if not warehouse.has(self.table):
            return self.stored.merge(warehouse, create_initial_versions(source, today))
        current = warehouse.read(self.table, with_file=True).filter("is_current = 1")
        if changed_keys is not None:
            source = changed_keys.among(source)
            current = changed_keys.among(current)
        return self.stored.apply(
            warehouse, compute_scd2_changes(current, source, self.feed.key, today)
        )

    def correct(
        self, warehouse: Warehouse, clean: DataFrame, today: date
    ) -> LoadResult:
        """Correct bad data: overwrite current versions with the clean values and delete keys missing from ``clean``.

        Closed versions of the remaining keys are preserved as a record of what was known at the time.
        """
        key = self.feed.key
        target = warehouse.read(self.table)
        source = self._source(clean)
        validity = target.filter("is_current = 1").select(key, *SCD2_COLUMNS)
        initial_versions = create_initial_versions(
            source.join(validity, key, "left_anti"), today
        )
        current_versions = initial_versions.unionByName(source.join(validity, key))
        closed_versions = (
            target.filter("is_current = 0")
            .join(source, key, "left_semi")
            .select(current_versions.columns)
        )
        return self.stored.merge(
            warehouse, current_versions.unionByName(closed_versions), complete=True
        )

    def backfill(self, warehouse: Warehouse, validated: ValidatedFeed) -> LoadResult:
        """Initialize the dimension from :meth:`daily_history`. Must run before any fact references it."""
        if warehouse.has(self.table):
            raise ValueError(
                f"{self.table} already exists, and facts may hold the keys that a backfill would replace"
            )
        return self.stored.merge(warehouse, self.daily_history(validated))

    def daily_history(self, validated: ValidatedFeed) -> DataFrame:
        """Return the versions :meth:`load` would have created if run at the end of each day with a raw load."""
        states = validated.ranked().selectExpr(
            *self.feed.values_sql(), "date(ingestion_timestamp) AS day", "rank"
        )
        states = states.withColumn("record_hash", self.change_hash(self.tracked))
        return backfill_history(states, self.feed.key, "day", ["rank"]).selectExpr(
            *self._source_columns, *SCD2_COLUMNS
        )

    def current(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table).filter("is_current = 1")

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.tracked + self.untracked

    def _source(self, clean: DataFrame) -> DataFrame:
        return clean.withColumn(
            "record_hash", self.change_hash(self.tracked)
        ).selectExpr(*self._source_columns)

    @property
    def _source_columns(self) -> list[str]:
        return [self.feed.key, *self.attributes, "record_hash"]


DIM_CUSTOMER = VersionedDimension(
    "dim_customer",
    CUSTOMERS,
    "customer_key",
    tracked=("first_name", "last_name", "email", "city", "customer_segment"),
    untracked=("phone", "country", "registration_date"),
    change_hash=delimited_hash,
)
DIM_PRODUCT = VersionedDimension(
    "dim_product",
    PRODUCTS,
    "product_key",
    tracked=(
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_cost",
        "list_price",
    ),
    untracked=("supplier_id",),
    change_hash=record_hash,
)
