"""Streaming jobs must reach the same final state regardless of arrival order, failures and restarts."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support.by_hand import parse_records
from tests.support.shop import VALID_ROWS
from tests.support.tables import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    raw_table,
    read_rows,
    collect_records,
)
from tillhouse.plans.staging import REJECTS
from tillhouse.queries.setting import TODAY, derive_star_schema
from tillhouse.queries.streams import stream_landing_ingest
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, read_raw
from tillhouse.sources.landing import read_landing_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import increments
from tillhouse.streaming.items import (
    ITEM_QUALITY,
    read_line_match_status,
    match_lines_with_orders,
    monitor_item_quality,
)
from tillhouse.streaming.landing import read_file_ingestion_status, ingest_as_files_land
from tillhouse.streaming.orders import (
    count_daily_orders,
    daily_orders,
    start_order_upsert,
)


class CrashingWarehouse(Warehouse):
    """Fails either just before a commit, or after it but before Spark checkpoints the micro-batch."""

    after_commit = False

    def commit(self, *changes, progress=None) -> None:
        if self.after_commit:
            super().commit(*changes, progress=progress)
        raise RuntimeError("crash")


@pytest.fixture
def stream_roughly(spark, warehouse, tmp_path):
    """Stream DataFrames in three out-of-order micro-batches, crashing and restarting in the second and third."""

    def run(job: Callable, *dfs: DataFrame) -> None:
        sources = {str(tmp_path / f"inbox{index}"): df for index, df in enumerate(dfs)}
        for batch_index in range(3):
            for input_dir, df in sources.items():
                df.filter(
                    f"pmod(hash({', '.join(df.columns)}), 3) = {batch_index}"
                ).write.parquet(input_dir, "append")
            streams = [
                spark.readStream.schema(df.schema).parquet(input_dir)
                for input_dir, df in sources.items()
            ]
            if batch_index > 0:
                crashing_warehouse = CrashingWarehouse(spark, warehouse.location)
                crashing_warehouse.after_commit = batch_index == 1
                with pytest.raises(StreamingQueryException, match="crash"):
                    job(crashing_warehouse, *streams).awaitTermination()
            job(Warehouse(spark, warehouse.location), *streams).awaitTermination()
        warehouse.refresh()

    return run


def reference_outcomes(data_dir: str) -> list[dict]:
    feeds = {feed.source_system: feed for feed in FEEDS}
    outcomes = []
    for file in read_rows(data_dir, "landing_files"):
        if feed := feeds.get(file["source_system"]):
            records = parse_records(file["content"], feed)
            keys = [record[feed.key] for record in records or []]
            status = "quarantined" if records is None else "loaded"
            counts = {
                "status": status,
                "rows_loaded": len(keys),
                "distinct_keys": len(set(keys) - {None}),
            }
            outcomes.append(
                {"file_id": file["file_id"], "source_system": feed.source_system}
                | counts
            )
    return outcomes


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_replayed_deliveries_load_every_readable_file(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        collect_records(stream_landing_ingest(spark, data_dir)),
        reference_outcomes(data_dir),
    )


def test_landing_files_are_ingested_exactly_once(
    spark, odd_dir, warehouse, stream_roughly
):
    stream_roughly(ingest_as_files_land, read_landing_table(spark, odd_dir))
    assert_same_rows(
        collect_records(read_file_ingestion_status(warehouse)),
        reference_outcomes(odd_dir),
    )


def test_streamed_orders_and_rejects_match_batch_staging(
    spark, odd_dir, warehouse, stream_roughly
):
    star = derive_star_schema(spark, odd_dir)
    job = partial(
        start_order_upsert, customers=lambda: star.keys(CUSTOMERS), today=lambda: TODAY
    )
    stream_roughly(job, star.raw(ORDERS))
    for table, query_name in {
        ORDERS.clean_table: "stage_orders",
        REJECTS: "rejects_orders",
    }.items():
        expected = run_reference_sql(odd_dir, query_name)
        assert_same_table(
            warehouse.read(table).select(expected.column_names).toArrow(), expected
        )


def test_daily_order_counts_deduplicate_orders(
    spark, odd_dir, warehouse, stream_roughly
):
    stream_roughly(count_daily_orders, read_raw(spark, odd_dir, ORDERS))
    expected = run_reference_sql(odd_dir, "stream_daily_store_orders")
    assert_same_table(daily_orders(warehouse).toArrow(), expected)


def test_lines_match_orders_regardless_of_arrival_order(
    spark, odd_dir, warehouse, stream_roughly
):
    stream_roughly(
        match_lines_with_orders,
        read_raw(spark, odd_dir, ORDER_ITEMS),
        read_raw(spark, odd_dir, ORDERS),
    )
    assert_same_table(
        read_line_match_status(warehouse).toArrow(),
        run_reference_sql(odd_dir, "stream_order_item_match"),
    )


@pytest.mark.parametrize("job", ["clean_orders", "daily_orders", "line_matches"])
def test_stream_compaction_bounds_file_count_and_commit_size(
    spark, warehouse, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(increments, "INCREMENTS_PER_COMPACTION", 3)
    num_batches, streams = 15, {}
    for feed in (ORDERS, ORDER_ITEMS):
        (input_dir := tmp_path / feed.name).mkdir()
        for index in range(num_batches):
            ingested_at = datetime(2025, 1, 1) + timedelta(hours=index)
            row = VALID_ROWS[feed] | {
                "order_id": f"O{index:02d}",
                "ingestion_timestamp": ingested_at,
            }
            pq.write_table(raw_table(feed, [row]), input_dir / f"{index:02d}.parquet")
        streams[feed] = (
            spark.readStream.schema(feed.raw_schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    start_query, read_result = {
        "clean_orders": (
            partial(
                start_order_upsert,
                warehouse,
                streams[ORDERS],
                lambda: customers,
                lambda: TODAY,
            ),
            lambda wh: wh.read(ORDERS.clean_table),
        ),
        "daily_orders": (
            partial(count_daily_orders, warehouse, streams[ORDERS]),
            lambda wh: daily_orders(wh).selectExpr("explode(sequence(1, order_count))"),
        ),
        "line_matches": (
            partial(
                match_lines_with_orders,
                warehouse,
                streams[ORDER_ITEMS],
                streams[ORDERS],
            ),
            read_line_match_status,
        ),
    }[job]
    start_query().awaitTermination()

    assert read_result(warehouse).count() == num_batches
    assert all(
        len(warehouse.read(table).inputFiles()) <= 2
        for table in warehouse.tables()
        if "_changes" not in table
    )
    commits = [
        json.loads(file.read_text())
        for file in sorted(Path(warehouse.location).glob("_commits/*.json"))
    ]
    for table in (table for table in warehouse.tables() if "_changes" not in table):
        assert (
            max(
                len(sum(commit["tables"][table]["folders"].values(), []))
                for commit in commits
            )
            <= 1 + 3
        )


def test_quality_monitor_includes_late_rows(spark, odd_dir, warehouse, stream_roughly):
    stream_roughly(monitor_item_quality, read_raw(spark, odd_dir, ORDER_ITEMS))
    assert_same_table(
        warehouse.read(ITEM_QUALITY).toArrow(),
        run_reference_sql(odd_dir, "stream_item_quality_monitor"),
    )
