"""Audits of the raw layer's load history: batch row counts, watermark replay and change detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import record_hash
from tillhouse.functions.rules import holds
from tillhouse.functions.values import parse_time_to_second
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.running import with_preceding_max
from tillhouse.plans.staging import STAGED_FEEDS, ValidatedFeed
from tillhouse.plans.star import Star
from tillhouse.plans.watermarks import is_new
from tillhouse.session import materialize
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SALES_TARGETS,
    STORES,
    Feed,
    RawLayer,
)

_COUNT_COLUMNS = {
    CUSTOMERS: "customer_rows",
    PRODUCTS: "product_rows",
    ORDERS: "order_rows",
    ORDER_ITEMS: "order_item_rows",
    RETURNS: "return_rows",
    STORES: "store_rows",
    SALES_TARGETS: "target_rows",
}


def rows_per_batch(raw: RawLayer) -> DataFrame:
    """Count each batch's rows per feed and in total. ``retried`` flags a batch loaded into one table at different times."""
    raw_df = union_by_name(
        raw(feed).selectExpr(
            f"'{feed.name}' AS feed", "batch_id", "ingestion_timestamp"
        )
        for feed in FEEDS
    )
    load_stats = raw_df.groupBy("batch_id", "feed").agg(
        F.count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("earliest"),
        F.max("ingestion_timestamp").alias("latest"),
    )
    return load_stats.groupBy("batch_id").agg(
        *(
            F.expr(f"sum(if(feed = '{feed.name}', row_count, 0)) AS {name}")
            for feed, name in _COUNT_COLUMNS.items()
        ),
        F.sum("row_count").alias("rows_extracted"),
        F.min("earliest").alias("first_load"),
        F.max("latest").alias("last_load"),
        F.expr("bool_or(earliest < latest) AS retried"),
    )


def replay_watermarks(raw: RawLayer) -> DataFrame:
    """Count the rows a strict watermark would have kept and skipped in each load of the incremental feeds.

    ``runs_ahead`` flags loads after which a future-dated ``updated_at`` leaves the watermark ahead of ingestion time.
    """
    updates = union_by_name(
        raw(feed).select(
            F.lit(feed.name).alias("feed"), "ingestion_timestamp", "updated_at"
        )
        for feed in FEEDS
        if feed.versioned
    ).withColumn("edited", parse_time_to_second(F.col("updated_at")))
    load_keys = ["feed", "ingestion_timestamp"]
    max_update_times = updates.groupBy(load_keys).agg(F.max("edited").alias("reach"))
    watermarks = with_preceding_max(
        max_update_times, *load_keys, value="reach", result="threshold"
    )
    return (
        lookup(updates, watermarks, load_keys)
        .withColumn("is_new", is_new(F.col("edited"), F.col("threshold")))
        .groupBy(load_keys)
        .agg(
            F.expr("count_if(is_new) AS rows_kept"),
            F.expr("count_if(NOT is_new) AS rows_skipped"),
            F.expr("count_if(is_new IS NULL) AS rows_unreadable"),
            F.expr("max(greatest(threshold, reach)) AS watermark"),
        )
        .withColumn("runs_ahead", holds(F.expr("watermark > ingestion_timestamp")))
    )


def reconcile_row_counts(star: Star, today: date) -> DataFrame:
    """Split the raw row count of each staged feed and batch into four categories that sum to the total.

    A row is ``rejected`` if it fails a rule, ``dropped`` if it is invalid without failing one, ``loaded`` if
    it is the valid row kept for its key by deduplication, and ``superseded`` if it is any other valid row.
    """
    return union_by_name(
        _reconcile_feed_counts(star.check(feed, star.raw(feed), today))
        for feed in STAGED_FEEDS
    )


def _reconcile_feed_counts(validated: ValidatedFeed) -> DataFrame:
    validation_counts = validated.rows.groupBy("batch_id").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(validated.is_valid).alias("valid"),
        F.count_if(validated.is_rejected).alias("rejected"),
    )
    loaded_counts = (
        validated.clean("batch_id")
        .groupBy("batch_id")
        .agg(F.count("*").alias("chosen"))
    )
    return validation_counts.join(loaded_counts, "batch_id", "left").selectExpr(
        f"'{validated.feed.name}' AS feed",
        "batch_id",
        "raw_rows",
        "ifnull(chosen, 0) AS loaded",
        "valid - ifnull(chosen, 0) AS superseded",
        "rejected",
        "raw_rows - valid - rejected AS dropped",
    )


def classify_changes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the record hash and ``change_type`` of each raw row.

    The type is 'resent' if an earlier load had the same record, 'changed' if one had the same key, else 'new'.
    """

    def with_first_load_time(df: DataFrame, column: str) -> DataFrame:
        """Add the first load time of values seen in multiple loads. Most load once and get null, keeping the lookup small."""
        earliest = F.min("ingestion_timestamp")
        latest = F.max("ingestion_timestamp")
        repeated = (
            df.groupBy(column)
            .agg(F.when(earliest < latest, earliest).alias(f"{column}_since"))
            .dropna()
        )
        return lookup(df, repeated, column)

    columns = (feed.key, "ingestion_timestamp", "batch_id", "record_hash")
    hashed = with_first_load_time(feed.text(raw_df), feed.key).withColumn(
        "record_hash", record_hash(feed.columns)
    )
    hashed = materialize(hashed.select(*columns, f"{feed.key}_since"), "hashed")
    may_be_duplicate = F.isnull(feed.key) | F.isnotnull(f"{feed.key}_since")
    change_type_sql = f"""CASE WHEN record_hash_since < ingestion_timestamp THEN 'resent'
                           WHEN {feed.key}_since < ingestion_timestamp THEN 'changed'
                           ELSE 'new' END AS change_type"""
    classified = with_first_load_time(
        hashed.filter(may_be_duplicate), "record_hash"
    ).selectExpr(*columns, change_type_sql)
    return classified.unionByName(
        hashed.filter(~may_be_duplicate).selectExpr(*columns, "'new' AS change_type")
    )
