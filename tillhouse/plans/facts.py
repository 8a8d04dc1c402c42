"""Transformations for the three fact tables: sales (revenue, cost and profit), returns and monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key, date_from_key
from tillhouse.functions.measures import LINE_MONEY_TYPE
from tillhouse.functions.values import is_full_match
from tillhouse.operators.joins import lookup_as_of
from tillhouse.operators.rows import deduplicate_by_rank
from tillhouse.plans.dimensions import STATUSES
from tillhouse.sources.feeds import SALES_TARGETS

FACT_SALES = "fact_sales"
FACT_RETURNS = "fact_returns"
FACT_TARGETS = "fact_sales_target"

# The order feed has no channel column, so every sale is attributed to this channel.
DEFAULT_CHANNEL = "WEB"

# Columns that the facts read from the clean tables.
ORDER_COLUMNS = ("customer_id", "store_id", "order_date", "order_status")
ITEM_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "tax_amount",
)
RETURN_COLUMNS = (
    "order_item_id",
    "return_date",
    "return_quantity",
    "refund_amount",
    "return_reason",
)
SALE_DIMENSION_IDS = ("customer_id", "product_id", "store_id")
STORE_DAY_KEYS = ("date_key", "store_id", "channel_code")


def _cast_money_sql(expression: str) -> str:
    return f"try_cast({expression} AS {LINE_MONEY_TYPE})"


def _aliased_amount_sql(expression: str, alias: str) -> str:
    return f"{_cast_money_sql(expression)} AS {alias}"


def cost_amount_exprs() -> dict[str, str]:
    """Return SQL expressions for the sales amounts that depend on the product's ``unit_cost``."""
    cost_sql = _cast_money_sql("quantity * unit_cost")
    return {
        "cost_amount": cost_sql,
        "profit_amount": _cast_money_sql(f"net_amount - {cost_sql}"),
    }


def derived_amount_exprs(sales: DataFrame) -> dict[str, str]:
    """Return SQL expressions for the sales amounts that can be derived from other columns without changing type."""
    column_types = dict(sales.dtypes)
    if (
        not {"quantity", "unit_price", "discount_amount", "tax_amount", "cost_amount"}
        <= column_types.keys()
    ):
        return {}
    gross_sql = _cast_money_sql("quantity * unit_price")
    net_sql = _cast_money_sql(f"{gross_sql} - discount_amount + tax_amount")
    exprs = {
        "gross_amount": gross_sql,
        "net_amount": net_sql,
        "profit_amount": _cast_money_sql(f"{net_sql} - cost_amount"),
    }
    return {
        name: sql
        for name, sql in exprs.items()
        if column_types.get(name) == LINE_MONEY_TYPE
    }


def sales_rows(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Build sales fact rows from clean order items enriched with ``ORDER_COLUMNS`` and the product's ``unit_cost``.

    Lines with an unknown status are dropped. An amount is null if an operand is null or the result overflows.
    """
    return compute_sales_amounts(prepare_orders(lines), *extra_columns)


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Filter orders or order lines to known statuses and add ``date_key``."""
    return orders.filter(F.col("order_status").isin(*STATUSES)).withColumn(
        "date_key", date_key("order_date")
    )


def compute_sales_amounts(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the :func:`sales_rows` output for lines whose orders have been through :func:`prepare_orders`."""
    base_exprs = (
        _aliased_amount_sql("quantity * unit_price", "gross_amount"),
        _aliased_amount_sql("quantity * unit_cost", "cost_amount"),
    )
    return (
        lines.selectExpr("*", *base_exprs)
        .selectExpr(
            "*",
            _aliased_amount_sql(
                "gross_amount - discount_amount + tax_amount", "net_amount"
            ),
        )
        .selectExpr(
            "order_item_id",
            "order_id",
            "date_key",
            "customer_id",
            "product_id",
            "store_id",
            f"'{DEFAULT_CHANNEL}' AS channel_code",
            "order_status AS status_code",
            "quantity",
            "unit_price",
            "gross_amount",
            _aliased_amount_sql("discount_amount", "discount_amount"),
            _aliased_amount_sql("tax_amount", "tax_amount"),
            "net_amount",
            "cost_amount",
            _aliased_amount_sql("net_amount - cost_amount", "profit_amount"),
            *extra_columns,
        )
    )


def return_rows(returns: DataFrame) -> DataFrame:
    """Build returns fact rows from clean returns enriched with ``SALE_DIMENSION_IDS``, regardless of order status."""
    return returns.withColumn("return_date_key", date_key("return_date")).drop(
        "return_date"
    )


def build_target_rows(raw_targets: DataFrame) -> DataFrame:
    """Return the latest ingested target for each store and month, dropping rows with a non-numeric year or month."""
    has_year_month = is_full_match(F.col("year"), "[0-9]{4}") & is_full_match(
        F.col("month"), "[0-9]{1,2}"
    )
    rank_columns = ["ingestion_timestamp", "sales_target", "profit_target", "batch_id"]
    month_key_sql = "try_cast(year AS int) * 10000 + try_cast(month AS int) * 100 + 1 AS month_date_key"
    targets = (
        SALES_TARGETS.typed(raw_targets)
        .filter(has_year_month)
        .selectExpr("store_id", month_key_sql, *rank_columns)
    )
    return deduplicate_by_rank(
        targets, ["store_id", "month_date_key"], rank_columns
    ).drop("ingestion_timestamp")


def sales_at_historical_cost(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Cost each sale using the product version as of its order date, and compute the restatement at current cost.

    Sales that predate the product's first version use that first version.
    """
    versions = product_versions.select(
        "product_id", "effective_from", "version", "category", "unit_cost"
    )
    sales_with_date = sales.withColumn("order_date", date_from_key("date_key"))
    return (
        lookup_as_of(
            sales_with_date, versions, "product_id", "order_date", "effective_from"
        )
        .selectExpr("*", _aliased_amount_sql("quantity * unit_cost", "cost_then"))
        .selectExpr(
            "order_item_id",
            "product_id",
            "date_key",
            "version AS product_version",
            "order_date < effective_from AS before_first_version",
            "category",
            "unit_cost",
            "cost_then AS cost_amount",
            _aliased_amount_sql("net_amount - cost_then", "profit_amount"),
            _aliased_amount_sql("cost_amount - cost_then", "cost_restatement"),
        )
    )
