"""Business key audits for the raw layer, which enforces neither uniqueness nor referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import fingerprint
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.staging import STAGED_FEEDS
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
)

# All foreign keys between feeds, as (child, parent) pairs. The child column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, STORES),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (RETURNS, ORDER_ITEMS),
    (SALES_TARGETS, STORES),
)


def duplicate_keys(raw: RawLayer) -> DataFrame:
    """Return the keys with multiple rows. ``conflict`` flags keys with rows that differ but have equal timestamps."""
    return union_by_name(
        _find_feed_duplicates(raw(feed), feed) for feed in STAGED_FEEDS
    )


def _find_feed_duplicates(raw: DataFrame, feed: Feed) -> DataFrame:
    df = feed.text(raw)
    duplicate_keys = df.groupBy(feed.key).count().filter("count > 1").select(feed.key)
    column_groups = {
        "record": list(feed.columns)[1:],
        "batch": ["batch_id"],
        "moment": ["ingestion_timestamp", *(["updated_at"] if feed.versioned else [])],
    }
    hashed_df = df.select(
        feed.key,
        *(fingerprint(columns).alias(name) for name, columns in column_groups.items()),
    )
    # Count each row by its record, batch and timestamp hashes. The first shuffle includes these hashes, which spreads
    # a hot key's rows across partitions, and the second shuffle moves only counts.
    hash_counts = (
        lookup(hashed_df, duplicate_keys, feed.key, "left_semi")
        .unpivot(
            [feed.key, F.col("record.high").alias("content")],
            list(column_groups),
            "aspect",
            "value",
        )
        .groupBy(feed.key, "aspect", "value.high", "value.low")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(content) < max(content) AS differ"),
        )
    )
    key_stats = hash_counts.groupBy(F.col(feed.key).alias("record_key")).agg(
        F.expr("sum(if(aspect = 'record', copies, 0)) AS row_count"),
        F.expr("count_if(aspect = 'record') AS distinct_records"),
        F.expr("count_if(aspect = 'batch') AS batches"),
        F.expr("bool_or(aspect = 'moment' AND differ) AS conflict"),
    )
    return key_stats.selectExpr(f"'{feed.raw_table}' AS table_name", "*")


def check_referential_integrity(raw: RawLayer) -> DataFrame:
    """For each foreign key, count null references, orphans, and rows ingested on an earlier day than their parent."""
    return union_by_name(
        _check_foreign_key(raw, child, parent) for child, parent in FOREIGN_KEYS
    )


def _check_foreign_key(raw: RawLayer, child: Feed, parent: Feed) -> DataFrame:
    def select_key_dates(feed: Feed) -> DataFrame:
        return feed.text(raw(feed)).selectExpr(
            f"{parent.key} AS key", "date(ingestion_timestamp) AS day"
        )

    # Pre-aggregate by day, so each join key has at most one child row per calendar day.
    child_counts = (
        select_key_dates(child)
        .groupBy("key", "day")
        .agg(F.count("*").alias("row_count"))
    )
    parent_first_seen = (
        select_key_dates(parent).groupBy("key").agg(F.min("day").alias("known_since"))
    )
    key_stats = (
        child_counts.join(parent_first_seen, "key", "left")
        .groupBy("key")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("key IS NOT NULL AND count(known_since) = 0 AS is_orphan"),
            F.expr("sum(row_count) FILTER (WHERE day < known_since) AS early"),
        )
    )
    return key_stats.selectExpr(
        f"'{child.raw_table}' AS child_table",
        f"'{parent.key}' AS child_column",
        "ifnull(sum(row_count), 0) AS child_rows",
        "ifnull(sum(row_count) FILTER (WHERE key IS NULL), 0) AS null_rows",
        "ifnull(sum(row_count) FILTER (WHERE is_orphan), 0) AS orphan_rows",
        "count_if(is_orphan) AS orphan_keys",
        "ifnull(sum(early), 0) AS early_rows",
    )
