"""Value-level audits of the raw layer: column profiles, validation rule results and unparseable values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.measures import SKETCH_BITS
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    Feed,
    RawLayer,
)
from tillhouse.sources.warehouse import Change, Warehouse

VALUE_QUARANTINE = "value_quarantine"


def evaluate_value_rules(raw: RawLayer, today: date) -> DataFrame:
    """Return the rule result and row count for each distinct raw value that a validation rule applies to."""

    def evaluate_rule(
        rule_name: str, rule: Callable[[Column], Column], feed: Feed, column: str
    ) -> DataFrame:
        value_counts = (
            feed.text(raw(feed)).groupBy(column).agg(F.count("*").alias("row_count"))
        )
        return value_counts.select(
            F.lit(rule_name).alias("rule_name"),
            F.col(column).alias("raw_value"),
            rule(feed.value(column)).alias("verdict"),
            "row_count",
        )

    return union_by_name(
        [
            evaluate_rule("is_valid_email", rules.is_valid_email, CUSTOMERS, "email"),
            evaluate_rule(
                "is_known_currency", rules.is_known_currency, ORDERS, "currency"
            ),
            evaluate_rule(
                "is_future_date",
                partial(rules.is_future_date, today=today),
                ORDERS,
                "order_date",
            ),
            evaluate_rule(
                "is_non_negative", rules.is_non_negative, ORDER_ITEMS, "unit_price"
            ),
            evaluate_rule(
                "is_positive_quantity",
                rules.is_positive_quantity,
                ORDER_ITEMS,
                "quantity",
            ),
        ]
    )


def unreadable_values(raw: RawLayer) -> DataFrame:
    """Return one row per raw row and column whose non-null value can't be parsed as the expected type."""
    return union_by_name(_find_unparseable_in_feed(raw(feed), feed) for feed in FEEDS)


def _find_unparseable_in_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    parse_checks_sql = ", ".join(
        f"""if({name} IS NOT NULL AND {feed.columns[name].read_sql(name)} IS NULL,
               struct('{name}' AS column_name, '{feed.columns[name].name}' AS expected_type, {name} AS raw_value),
               NULL)""" for name in feed.typed_columns
    )
    check_results = feed.text(raw_df).selectExpr(
        f"{feed.key} AS record_key", "batch_id", f"inline(array({parse_checks_sql}))"
    )
    return check_results.filter("column_name IS NOT NULL").selectExpr(
        f"'{feed.raw_table}' AS table_name",
        "column_name",
        "expected_type",
        "record_key",
        "raw_value",
        "batch_id",
    )


def quarantine_unparseable_values(warehouse: Warehouse, raw: RawLayer) -> Change:
    """Quarantine all unparseable values in the raw layer, which the loads would otherwise silently read as null."""
    return warehouse.overwrite(VALUE_QUARANTINE, unreadable_values(raw))


def profile_columns(raw: RawLayer) -> DataFrame:
    """Compute each column's null count, min and max length, and approximate distinct count in a single scan."""
    return union_by_name(_profile_feed(raw(feed), feed) for feed in FEEDS)


def _profile_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    profiles_sql = ", ".join(f"""struct(
                '{feed.raw_table}' AS table_name,
                '{name}' AS column_name,
                count(*) AS row_count,
                count(*) - count({name}) AS missing_rows,
                min(length({name})) AS min_length,
                max(length({name})) AS max_length,
                hll_sketch_estimate(hll_sketch_agg(xxhash64({name}), {SKETCH_BITS}) FILTER (WHERE {name} IS NOT NULL))
                    AS distinct_values
            )""" for name in feed.columns)
    return (
        feed.text(raw_df)
        .selectExpr(f"array({profiles_sql}) AS profiles")
        .selectExpr("inline(profiles)")
    )
