from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

import pytest

from tests.support.by_hand import Batch, batches, parse_update_time
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_records,
    collect_sorted_rows,
)
from tillhouse.plans.audit import RUN_AUDIT, STEP_AUDIT, RowCountError
from tillhouse.plans.drills import InjectedFailure, FaultInjectingWarehouse
from tillhouse.plans.ingestion import QUARANTINE, ingest, recover_skipped
from tillhouse.plans.watermarks import WATERMARKS, read_watermark
from tillhouse.queries import ingestion, runs
from tillhouse.queries.setting import INITIAL_WATERMARKS, TODAY
from tillhouse.sources.feeds import FEEDS, ORDERS, Feed
from tillhouse.sources.landing import FILE_SCHEMA
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(params=["odd_dir", "small_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_batches(data_dir: str, feed: Feed) -> list[Batch]:
    return list(
        batches(
            read_rows(data_dir, "landing_files"), feed, INITIAL_WATERMARKS.get(feed)
        )
    )


def create_delivery_df(spark, day: int, **update_times: str | None):
    text = json.dumps(
        [
            {"order_id": order_id, "updated_at": time}
            for order_id, time in update_times.items()
        ]
    )
    return spark.createDataFrame(
        [(day, "orders_api", "orders.json", datetime(2026, 7, day), text)], FILE_SCHEMA
    )


def read_order_ids(warehouse: Warehouse) -> list[str]:
    return [
        order_id
        for (order_id,) in collect_sorted_rows(
            warehouse.read(ORDERS.raw_table), "order_id"
        )
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_ingestion_matches_reference(spark, data_dir, feed):
    actual = collect_records(
        getattr(ingestion, f"ingest_{feed.name}_{feed.file_format}")(spark, data_dir)
    )
    batch_ids = {(row["ingestion_timestamp"], row.pop("batch_id")) for row in actual}
    hashes = {
        (tuple(row[name] for name in feed.columns), row.pop("record_hash"))
        for row in actual
        if feed.hashed
    }
    for pairs in (batch_ids, hashes):
        assert len(pairs) == len(dict(pairs)) == len({label for _, label in pairs})
    assert_same_rows(
        actual,
        [
            record
            for batch in reference_batches(data_dir, feed)
            for record in batch.loaded
        ],
    )


def test_all_feeds_report_counts_and_watermarks(spark, data_dir):
    loads = [
        (feed, batch) for feed in FEEDS for batch in reference_batches(data_dir, feed)
    ]
    expected = (
        {
            "delivered_at": batch.delivered_at,
            "source_system": feed.source_system,
            "files": batch.files,
            "records_read": len(batch.read),
            "rows_loaded": len(batch.loaded),
            "batch_rows_loaded": sum(
                len(b.loaded) for _, b in loads if b.delivered_at == batch.delivered_at
            ),
            "watermark": batch.watermark,
        }
        for feed, batch in loads
    )
    assert_same_rows(
        collect_records(ingestion.ingest_all_feeds(spark, data_dir)), expected
    )


def test_restarted_batch_matches_uninterrupted_run(spark, data_dir):
    expected = (
        {
            "source_system": feed.source_system,
            "raw_rows": sum(len(batch.loaded) for batch in loads),
            "batches": sum(bool(batch.loaded) for batch in loads),
            "watermark": loads[-1].watermark if loads else INITIAL_WATERMARKS.get(feed),
        }
        for feed, loads in {
            feed: reference_batches(data_dir, feed) for feed in FEEDS
        }.items()
    )
    assert_same_rows(
        collect_records(runs.ingest_restart_after_stop(spark, data_dir)), expected
    )


def test_recovery_finds_records_never_loaded(spark, data_dir):
    def get_field_values(record: dict) -> tuple:
        return tuple(record[name] or None for name in ORDERS.columns)

    loads = reference_batches(data_dir, ORDERS)
    loaded = {
        *map(get_field_values, read_rows(data_dir, "raw_orders")),
        *(get_field_values(r) for batch in loads for r in batch.loaded),
    }
    skipped = defaultdict(list)
    for record in (record for batch in loads for record in batch.read):
        if parse_update_time(record) and get_field_values(record) not in loaded:
            skipped[get_field_values(record)].append(record["ingestion_timestamp"])
    expected = (
        dict(
            zip(ORDERS.columns, values),
            first_delivered_at=min(timestamps),
            copies=len(timestamps),
        )
        for values, timestamps in skipped.items()
    )
    assert_same_rows(
        collect_records(ingestion.recover_skipped_orders(spark, data_dir)), expected
    )


def test_watermark_is_exclusive_at_second_precision_and_unchanged_by_empty_load(
    spark, warehouse
):
    ingest(
        warehouse,
        create_delivery_df(spark, 1, first="2026-06-01T10:00:00.2", undated=None),
        feeds=[ORDERS],
    )
    late_arrivals = {
        "older": "2026-05-01T00:00:00",
        "same_second": "2026-06-01T10:00:00.9",
    }
    counts_df = ingest(
        warehouse, create_delivery_df(spark, 2, **late_arrivals), feeds=[ORDERS]
    )
    assert collect_sorted_rows(counts_df, "rows_loaded", "rows_skipped") == [(0, 2)]
    assert read_watermark(warehouse, ORDERS) == datetime(2026, 6, 1, 10)
    ingest(
        warehouse,
        create_delivery_df(spark, 3, next_second="2026-06-01T10:00:01"),
        feeds=[ORDERS],
    )
    assert read_order_ids(warehouse) == ["first", "next_second"]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "reason", "position") == [
        ("unreadable updated_at", 1)
    ]


@pytest.mark.parametrize(
    "cap, expected", [(False, ["ahead"]), (True, ["ahead", "ordinary"])]
)
def test_future_timestamp_skips_later_records_unless_watermarks_are_capped(
    spark, warehouse, cap, expected
):
    for files_df in (
        create_delivery_df(spark, 1, ahead="2030-01-01T00:00:00"),
        create_delivery_df(spark, 3, ordinary="2026-07-02T00:00:00"),
    ):
        ingest(warehouse, files_df, feeds=[ORDERS], cap_watermarks=cap)
    assert read_order_ids(warehouse) == expected


def test_recovery_is_idempotent_and_preserves_watermark(spark, warehouse):
    files_df = create_delivery_df(spark, 1, new="2026-06-02T00:00:00").union(
        create_delivery_df(spark, 2, late="2026-06-01T00:00:00")
    )
    ingest(warehouse, files_df, feeds=[ORDERS])
    assert [recover_skipped(warehouse, files_df, ORDERS).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert (read_order_ids(warehouse), read_watermark(warehouse, ORDERS)) == (
        ["late", "new"],
        datetime(2026, 6, 2),
    )


def test_recovery_writes_reported_rows_when_batch_id_is_reused(spark, warehouse):
    ingest(
        warehouse,
        create_delivery_df(spark, 1, new="2026-06-02T00:00:00"),
        "night",
        [ORDERS],
    )
    for order_id in ("late", "later"):
        recovered_df = recover_skipped(
            warehouse,
            create_delivery_df(spark, 2, **{order_id: "2026-06-01T00:00:00"}),
            ORDERS,
            "night",
        )
        assert collect_sorted_rows(recovered_df, "order_id") == [
            (order_id,)
        ] and order_id in read_order_ids(warehouse)


@pytest.mark.parametrize("leaking", [ORDERS.raw_table, QUARANTINE])
def test_dropped_record_fails_run_before_commit(spark, warehouse, monkeypatch, leaking):
    def append(table, rows, **options):
        return Warehouse.append(
            warehouse, table, rows.limit(0) if table == leaking else rows, **options
        )

    monkeypatch.setattr(warehouse, "append", append)
    with pytest.raises(RowCountError, match="raw_orders: read 2 records"):
        ingest(
            warehouse,
            create_delivery_df(spark, 1, one="2026-06-01T00:00:00", undated=None),
            feeds=[ORDERS],
        )
    assert not warehouse.has(ORDERS.raw_table) and collect_sorted_rows(
        warehouse.read(RUN_AUDIT), "status"
    ) == [("FAILED",)]


def test_total_row_count_is_reconciled_against_written_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        warehouse,
        "preview",
        lambda change: Warehouse.preview(warehouse, change).limit(0),
    )
    with pytest.raises(RowCountError, match="all feeds: read 1 records, but loaded 0"):
        ingest(
            warehouse,
            create_delivery_df(spark, 1, one="2026-06-01T00:00:00"),
            feeds=[ORDERS],
        )


def test_each_delivery_is_audited_under_its_batch_id(spark, warehouse):
    second_delivery_df = create_delivery_df(
        spark,
        2,
        late="2026-05-01T00:00:00",
        two="2026-06-02T00:00:00",
        three="2026-06-03T00:00:00",
    )
    ingest(
        warehouse,
        create_delivery_df(spark, 1, one="2026-06-01T00:00:00").union(
            second_delivery_df
        ),
        "b",
        [ORDERS],
    )
    audit_df = warehouse.read(RUN_AUDIT)
    assert collect_sorted_rows(audit_df, "rows_extracted", "rows_loaded") == [
        (0, 0),
        (1, 1),
        (3, 2),
    ]
    batch_counts = collect_sorted_rows(
        warehouse.read(ORDERS.raw_table).groupBy("batch_id").count()
    )
    assert collect_sorted_rows(audit_df, "batch_id", "rows_loaded") == [
        ("b", 0),
        *batch_counts,
    ]


def test_failure_before_watermark_is_audited_and_restart_only_saves_watermark(
    spark, warehouse
):
    files_df = create_delivery_df(spark, 1, one="2026-06-01T00:00:00", undated="n/a")
    with pytest.raises(InjectedFailure):
        ingest(
            FaultInjectingWarehouse(warehouse, WATERMARKS), files_df, "night", [ORDERS]
        )
    warehouse.refresh()
    assert (read_order_ids(warehouse), read_watermark(warehouse, ORDERS)) == (
        ["one"],
        None,
    )

    ingest(warehouse, files_df, "night", [ORDERS])
    assert (read_order_ids(warehouse), read_watermark(warehouse, ORDERS)) == (
        ["one"],
        datetime(2026, 6, 1),
    )
    assert collect_sorted_rows(
        warehouse.read(STEP_AUDIT), "step_name", "attempt", "status"
    ) == [
        ("orders_watermark", 1, "FAILED"),
        ("orders_watermark", 2, "SUCCESS"),
        ("raw_orders", 1, "SUCCESS"),
    ]
    columns = (
        "status",
        "rows_extracted",
        "rows_loaded",
        "rows_rejected",
        "startswith(error_message, 'DrillStop')",
    )
    assert collect_sorted_rows(warehouse.read(RUN_AUDIT), *columns) == [
        ("FAILED", 2, 1, 1, True),
        ("SUCCESS", 0, 0, 0, None),
    ]
