"""Definitions of the seven source feeds: file formats, schemas and raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.values import (
    AMOUNT,
    DATE,
    INTEGER,
    LARGE_AMOUNT,
    TEXT,
    TIME,
    ValueType,
)

LINEAGE_COLUMNS = {
    "source_file": "string",
    "source_system": "string",
    "ingestion_timestamp": "timestamp_ntz",
    "batch_id": "string",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. The first column is the business key."""

    name: str
    source_system: str
    file_format: str
    columns: dict[str, ValueType]
    hashed: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"

    @property
    def audit_name(self) -> str:
        """The raw table name used in rejected records and data quality results."""
        return f"RAW.{self.name.upper()}"

    @property
    def versioned(self) -> bool:
        """Whether records have an ``updated_at`` timestamp, which enables incremental loads."""
        return "updated_at" in self.columns

    @property
    def typed_columns(self) -> list[str]:
        """The names of the numeric, date and timestamp columns."""
        return [
            name for name, value_type in self.columns.items() if value_type is not TEXT
        ]

    @property
    def raw_columns(self) -> dict[str, str]:
        """The raw table's column types: business columns as strings, followed by the lineage columns."""
        return {**dict.fromkeys(self.columns, "string"), **LINEAGE_COLUMNS}

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.raw_columns.items()
        )

    def text(self, raw_df: DataFrame) -> DataFrame:
        """Select the business and lineage columns present in ``raw_df``, converting empty business values to null."""
        names = (name for name in self.raw_columns if name in raw_df.columns)
        return raw_df.selectExpr(
            *(
                name if name in LINEAGE_COLUMNS else f"nullif({name}, '') AS {name}"
                for name in names
            )
        )

    def value(self, column: str) -> Column:
        """Parse a business column of :meth:`text` as its declared type, returning null if parsing fails."""
        return self.columns[column].read(column)

    def values_sql(self, columns: Iterable[str] = ()) -> list[str]:
        """Build SQL expressions that parse ``columns`` of :meth:`text` (default: all business columns) by type."""
        return [
            f"{self.columns.get(name, TEXT).read_sql(name)} AS {name}"
            for name in columns or self.columns
        ]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast raw columns to their declared types without validating rows. Empty or unparseable values become null."""
        text_df = self.text(raw_df)
        return text_df.selectExpr(*self.values_sql(text_df.columns))


CUSTOMERS = Feed(
    "customers",
    "customers_json",
    "json",
    {
        "customer_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "city": TEXT,
        "country": TEXT,
        "registration_date": DATE,
        "customer_segment": TEXT,
        "updated_at": TIME,
    },
)
PRODUCTS = Feed(
    "products",
    "products_csv",
    "csv",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "brand": TEXT,
        "supplier_id": TEXT,
        "unit_cost": AMOUNT,
        "list_price": AMOUNT,
        "active_flag": TEXT,
        "updated_at": TIME,
    },
)
ORDERS = Feed(
    "orders",
    "orders_api",
    "json",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "store_id": TEXT,
        "order_date": DATE,
        "order_status": TEXT,
        "currency": TEXT,
        "total_amount": LARGE_AMOUNT,
        "created_at": TIME,
        "updated_at": TIME,
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    "order_items_csv",
    "csv",
    {
        "order_item_id": TEXT,
        "order_id": TEXT,
        "product_id": TEXT,
        "quantity": INTEGER,
        "unit_price": AMOUNT,
        "discount_amount": AMOUNT,
        "tax_amount": AMOUNT,
    },
)
RETURNS = Feed(
    "returns",
    "returns_csv",
    "csv",
    {
        "return_id": TEXT,
        "order_item_id": TEXT,
        "return_date": DATE,
        "return_reason": TEXT,
        "return_quantity": INTEGER,
        "refund_amount": AMOUNT,
    },
)
STORES = Feed(
    "stores",
    "stores_csv",
    "csv",
    {
        "store_id": TEXT,
        "store_name": TEXT,
        "store_type": TEXT,
        "city": TEXT,
        "country": TEXT,
        "region": TEXT,
        "opening_date": DATE,
    },
    hashed=False,
)
SALES_TARGETS = Feed(
    "sales_targets",
    "sales_targets_csv",
    "csv",
    {
        "store_id": TEXT,
        "year": TEXT,
        "month": TEXT,
        "sales_target": LARGE_AMOUNT,
        "profit_target": LARGE_AMOUNT,
    },
    hashed=False,
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, RETURNS, STORES, SALES_TARGETS)

# Returns a feed's raw table, regardless of where it is stored.
RawLayer = Callable[[Feed], DataFrame]


def raw_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.raw_table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table from a folder containing one Parquet dataset per table."""
    return spark.read.schema(feed.raw_schema).parquet(raw_path(data_dir, feed))


def read_raw_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the same dataset as :func:`read_raw` as a stream, picking up new files as they arrive."""
    return spark.readStream.schema(feed.raw_schema).parquet(raw_path(data_dir, feed))
