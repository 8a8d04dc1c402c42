"""Streaming ingestion of feed files from the landing zone."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.rows import union_by_name
from tillhouse.plans.ingestion import (
    IS_RECORD,
    QUARANTINE,
    to_quarantine_rows,
    raw_rows,
)
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.landing import FILE_COLUMNS, filter_by_feeds, parse
from tillhouse.sources.landing_folder import read_listed_files
from tillhouse.sources.warehouse import DEFAULT_LAYOUT, Change, Warehouse
from tillhouse.streaming.increments import start_stream

LANDED_FILES = "landed_files"


def ingest_as_files_land(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append every record from a stream of files to its raw table, and quarantine unreadable files.

    The stream's progress tracks which files are loaded, so no watermark applies. Each micro-batch is one ingestion
    batch. ``files`` either includes a ``content`` column or is the listing of a watched directory.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> list[Change]:
        batch_df = (
            batch_df if "content" in batch_df.columns else read_listed_files(batch_df)
        )
        batch_id_col = F.lit(f"stream_{batch_id:08d}").alias("batch_id")

        def load_feed(feed: Feed) -> list[Change]:
            records_df = parse(batch_df, feed).select("*", batch_id_col)
            raw_df = raw_rows(records_df.filter(IS_RECORD), feed)
            if feed.file_format == "csv":
                return [warehouse.append(feed.raw_table, raw_df)]
            with cached(records_df):
                quarantine_df = to_quarantine_rows(
                    records_df.filter("unreadable_text IS NOT NULL"), feed
                )
                return [
                    warehouse.append(feed.raw_table, raw_df),
                    warehouse.append(QUARANTINE, quarantine_df),
                ]

        def record_files() -> list[Change]:
            return [
                warehouse.append(
                    LANDED_FILES,
                    batch_df.select(*FILE_COLUMNS, batch_id_col).distinct(),
                )
            ]

        return list(
            chain(
                *run_concurrently(
                    warehouse.spark,
                    record_files,
                    *(partial(load_feed, feed) for feed in FEEDS),
                )
            )
        )

    tables_to_compact = dict.fromkeys(
        [LANDED_FILES, QUARANTINE, *(feed.raw_table for feed in FEEDS)], DEFAULT_LAYOUT
    )
    return start_stream(
        warehouse,
        "landing",
        filter_by_feeds(files),
        write_batch,
        tables_to_compact,
        interval,
    )


def read_file_ingestion_status(warehouse: Warehouse) -> DataFrame:
    """Return each processed file's status (loaded or quarantined) with its row and distinct key counts."""
    join_keys = ["file_id", "batch_id"]
    raw_df = union_by_name(
        warehouse.read(feed.raw_table).selectExpr(*join_keys, f"{feed.key} AS key")
        for feed in FEEDS
    )
    counts_df = raw_df.groupBy(join_keys).agg(
        F.count("*").alias("row_count"), F.count_distinct("key").alias("key_count")
    )
    quarantine_df = (
        warehouse.read(QUARANTINE)
        .filter("position IS NULL")
        .select(*join_keys, "reason")
        .distinct()
    )
    return (
        warehouse.read(LANDED_FILES)
        .join(quarantine_df, join_keys, "left")
        .join(counts_df, join_keys, "left")
        .selectExpr(
            "file_id",
            "source_system",
            "if(reason IS NULL, 'loaded', 'quarantined') AS status",
            "ifnull(row_count, 0) AS rows_loaded",
            "ifnull(key_count, 0) AS distinct_keys",
        )
    )
