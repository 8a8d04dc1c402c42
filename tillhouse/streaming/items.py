"""Streaming jobs for order lines: data quality alerts and matching lines to their orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import SHARE_TYPE, percentage
from tillhouse.functions.rules import is_non_negative, is_positive_quantity
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import ORDER_ITEMS, ORDERS
from tillhouse.sources.warehouse import Change, Layout, Warehouse
from tillhouse.streaming.increments import start_stream

ITEM_QUALITY = "item_quality_periods"
ORDER_ARRIVALS = "order_arrivals"
LINE_MATCHES = "line_matches"

_STATUS = "if(matched_at IS NULL, 'orphan', 'matched') AS status"
_SPANS_PER_PERIOD = 8
_BY_PERIOD = Layout(partition_by="period")


def monitor_item_quality(
    warehouse: Warehouse,
    items: DataFrame,
    window_days: int = 7,
    threshold_percent: int = 4,
    min_bad_rows: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the percentage of lines with an invalid quantity or price over windows that slide by one day.

    A window raises an alert when it has at least ``min_bad_rows`` bad rows and they exceed ``threshold_percent``.
    The streaming state holds two counts per day. Windows are aggregated from those counts, not from the rows.
    """
    is_valid = is_positive_quantity(F.col("quantity")) & is_non_negative(
        F.col("unit_price")
    )
    daily_counts = ORDER_ITEMS.typed(items).groupBy(
        F.to_date("ingestion_timestamp").alias("day")
    )
    daily_counts = daily_counts.agg(
        F.count("*").alias("row_count"), F.count_if(~is_valid).alias("bad_rows")
    )
    should_alert = F.expr(
        f"bad_rows >= {min_bad_rows} AND 100 * bad_rows > {threshold_percent} * row_count"
    )

    def write_batch(daily_counts_df: DataFrame, _: int) -> list[Change]:
        windows_df = (
            daily_counts_df.selectExpr(
                "*",
                f"explode(sequence(date_sub(day, {window_days - 1}), day)) AS period_start",
            )
            .groupBy("period_start")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("bad_rows").alias("bad_rows"),
            )
            .withColumn(
                "bad_percentage", percentage("bad_rows", "row_count", SHARE_TYPE)
            )
            .withColumn("alert", should_alert)
        )
        # Coalescing would make one task set up the aggregation of every shuffle partition.
        return [warehouse.overwrite(ITEM_QUALITY, windows_df.repartition(1))]

    return start_stream(
        warehouse,
        ITEM_QUALITY,
        daily_counts,
        write_batch,
        {},
        interval,
        output_mode="complete",
    )


def match_lines_with_orders(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    tolerance_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each line to an order row ingested within ``tolerance_days`` of it, recording when both had arrived.

    A stream-stream join would pair every row of an order with every one of its lines. Instead, time is bucketed
    into spans of ``tolerance_days``, and only an order's first and last arrival in each span are stored. These
    determine every match, and each line joins to at most one row. A micro-batch reads only the partitions covering
    its own and adjacent spans. Writes are append-only, so a line's later result supersedes its earlier one; use
    :func:`read_line_match_status` to read the current status.
    """
    span_expr = (
        f"floor(unix_date(date(ingestion_timestamp)) / {tolerance_days}) AS span"
    )
    arrival_exprs = ("order_id", "ingestion_timestamp AS seen_at", span_expr)
    lines_df = (
        ORDER_ITEMS.text(items)
        .filter("order_item_id IS NOT NULL")
        .selectExpr("order_item_id", *arrival_exprs)
    )
    orders_df = ORDERS.text(orders).selectExpr(
        "string(NULL) AS order_item_id", *arrival_exprs
    )
    period = F.floor(F.col("span") / _SPANS_PER_PERIOD)

    def append_partitioned(table: str, df: DataFrame) -> Change:
        return warehouse.append(
            table, _BY_PERIOD.arrange(df.withColumn("period", period)), _BY_PERIOD
        )

    def write_batch(batch_df: DataFrame, _: int) -> list[Change]:
        new_lines_df = batch_df.filter("order_item_id IS NOT NULL")
        new_orders_df = batch_df.filter("order_item_id IS NULL").groupBy(
            "order_id", "span"
        )
        new_orders_df = new_orders_df.agg(
            F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
        )
        if warehouse.has(LINE_MATCHES):
            spans_df = batch_df.selectExpr(
                "explode(sequence(span - 1, span + 1)) AS span"
            )
            min_span, max_span, periods = spans_df.agg(
                F.min("span"), F.max("span"), F.collect_set(period)
            ).first()
            existing_orders_df, existing_lines_df = (
                warehouse.read(table, partitions=periods)
                .filter(F.col("span").between(min_span, max_span))
                .drop("period")
                for table in (ORDER_ARRIVALS, LINE_MATCHES)
            )
            all_orders_df = new_orders_df.unionByName(existing_orders_df)
            pending_df = existing_lines_df.filter("matched_at IS DISTINCT FROM seen_at")
            rematched_df = _match_lines(
                pending_df.select(batch_df.columns).distinct(),
                new_orders_df,
                tolerance_days,
            )
            results_df = _match_lines(
                new_lines_df, all_orders_df, tolerance_days
            ).unionByName(rematched_df.filter("status = 'matched'"))
        else:
            results_df = _match_lines(new_lines_df, new_orders_df, tolerance_days)
        appends = partial(append_partitioned, LINE_MATCHES, results_df), partial(
            append_partitioned, ORDER_ARRIVALS, new_orders_df
        )
        return run_concurrently(warehouse.spark, *appends)

    arrivals_df = lines_df.unionByName(orders_df).filter("order_id IS NOT NULL")
    tables_to_compact = dict.fromkeys([LINE_MATCHES, ORDER_ARRIVALS], _BY_PERIOD)
    return start_stream(
        warehouse, LINE_MATCHES, arrivals_df, write_batch, tables_to_compact, interval
    )


def _match_lines(
    lines_df: DataFrame, orders: DataFrame, tolerance_days: int
) -> DataFrame:
    order_bounds_df = (
        orders.selectExpr("*", "explode(array(-1, 0, 1)) AS spans_ahead")
        .groupBy("order_id", F.expr("span - spans_ahead AS span"))
        .agg(
            F.expr("max(last_seen) FILTER (WHERE spans_ahead < 0) AS last_before_span"),
            F.expr(
                "min(first_seen) FILTER (WHERE spans_ahead >= 0) AS first_from_span"
            ),
        )
    )
    tolerance = f"INTERVAL {tolerance_days} DAYS"
    matched_at = f"""CASE WHEN seen_at - last_before_span <= {tolerance} THEN seen_at
                          WHEN first_from_span - seen_at <= {tolerance} THEN greatest(seen_at, first_from_span) END"""
    joined_df = lookup(lines_df, order_bounds_df, ["order_id", "span"]).selectExpr(
        *lines_df.columns, f"{matched_at} AS matched_at"
    )
    return joined_df.selectExpr("*", _STATUS)


def read_line_match_status(warehouse: Warehouse) -> DataFrame:
    """Return each order line's first arrival time, earliest match time (null for orphans) and match status."""
    grouped_lines = warehouse.read(LINE_MATCHES).groupBy("order_item_id", "order_id")
    earliest_df = grouped_lines.agg(
        F.min("seen_at").alias("first_seen"), F.min("matched_at").alias("matched_at")
    )
    return earliest_df.selectExpr("*", _STATUS)
