"""Sales leakage between the order line feed and the marts, broken down by root cause.

Reject records only show that a line's order or product isn't clean, and the facts and marts drop lines
silently. This module traces each line to the data quality issue that needs fixing in the source system.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import FIRST_DAY, LAST_DAY
from tillhouse.functions.measures import total
from tillhouse.functions.rules import (
    holds,
    is_known_currency,
    is_non_negative,
    is_positive_quantity,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_rank
from tillhouse.plans.dimensions import STATUSES
from tillhouse.plans.facts import ORDER_COLUMNS
from tillhouse.plans.star import Star
from tillhouse.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def summarize_line_outcomes(star: Star, today: date) -> DataFrame:
    """Return the distinct order line count and gross amount per outcome (``fate``). 'reported' lines reach the marts.

    Each line is classified by its clean row or, if it has none, by its most recently ingested row.
    """
    items = lookup(
        ORDER_ITEMS.text(star.raw(ORDER_ITEMS)),
        _classify_order_outcomes(star, today),
        "order_id",
    )
    items = lookup(
        items,
        star.keys(PRODUCTS).withColumn("is_clean_product", F.lit(True)),
        "product_id",
    )
    failure_reason = _first_failed_condition(
        {
            "bad quantity": is_positive_quantity(ORDER_ITEMS.value("quantity")),
            "bad price": is_non_negative(ORDER_ITEMS.value("unit_price")),
            "product missing or invalid": F.col("is_clean_product"),
            "order missing": F.isnotnull("order_fate"),
        }
    )
    classified = items.filter("order_item_id IS NOT NULL").withColumn(
        "line_fault", failure_reason
    )
    outcome_exprs = (
        "line_fault IS NULL AND is_clean_order AS is_valid",
        "ifnull(line_fault, order_fate) AS fate",
    )
    tiebreakers = [
        "ingestion_timestamp",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
    ]
    classified = classified.selectExpr("order_item_id", *tiebreakers, *outcome_exprs)
    lines = deduplicate_by_rank(
        classified, ["order_item_id"], ["is_valid", *tiebreakers]
    )
    gross_amount = ORDER_ITEMS.value("quantity") * ORDER_ITEMS.value("unit_price")
    return lines.groupBy("fate").agg(
        F.count("*").alias("line_count"), total(gross_amount).alias("gross_amount")
    )


def _classify_order_outcomes(star: Star, today: date) -> DataFrame:
    """Return the outcome of each raw order id, using its most recently ingested row if it has no clean row."""
    customers = star.keys(CUSTOMERS).withColumn("is_clean_customer", F.lit(True))
    failure_reason = _first_failed_condition(
        {
            "customer missing or invalid": F.col("is_clean_customer"),
            "bad order date": F.col("order_date") <= F.lit(today),
            "bad currency": is_known_currency(F.col("currency")),
        }
    )
    invalid = lookup(
        ORDERS.typed(star.raw(ORDERS)), customers, "customer_id"
    ).withColumn("order_fate", failure_reason)
    invalid = invalid.selectExpr(
        "order_id", "false AS is_clean_order", "ingestion_timestamp", "order_fate"
    ).dropna()

    stores = star.stores.selectExpr("store_id", "true AS is_known_store")
    exclusion_reason = _first_failed_condition(
        {
            "unknown store": F.col("is_known_store"),
            "unknown status": F.col("order_status").isin(*STATUSES),
            "outside the calendar": F.col("order_date").between(FIRST_DAY, LAST_DAY),
        }
    )
    clean = lookup(star.clean(ORDERS, *ORDER_COLUMNS), stores, "store_id").withColumn(
        "omission", exclusion_reason
    )
    clean = clean.selectExpr(
        "order_id",
        "true AS is_clean_order",
        "ifnull(omission, 'reported') AS order_fate",
    )
    outcomes = invalid.unionByName(clean, allowMissingColumns=True)
    outcomes = deduplicate_by_rank(
        outcomes, ["order_id"], ["is_clean_order", "ingestion_timestamp"]
    )
    return outcomes.drop("ingestion_timestamp")


def _first_failed_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first condition that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~holds(condition), name) for name, condition in conditions.items())
    )
