from __future__ import annotations

import json
import re
from datetime import datetime

from tests.support.shop import VALID_ROWS
from tests.support.tables import create_raw_df, collect_sorted_rows
from tillhouse.plans.ingestion import find_missing_records
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.landing import FILE_SCHEMA


def test_finds_missing_records_despite_hash_collision_without_broadcasting_full_rows(
    spark, explained
):
    ingested_record = VALID_ROWS[ORDERS] | {"customer_id": "X", "store_id": None}
    colliding_record = ingested_record | {"customer_id": None, "store_id": "X"}
    file_row = (
        1,
        ORDERS.source_system,
        "orders.json",
        datetime(2026, 7, 1),
        json.dumps([ingested_record, colliding_record]),
    )
    missing_df = find_missing_records(
        spark.createDataFrame([file_row], FILE_SCHEMA),
        create_raw_df(spark, ORDERS, ingested_record),
        ORDERS,
    )
    assert not re.search(r"BroadcastExchange.*string", explained(missing_df))
    assert collect_sorted_rows(missing_df, "customer_id", "store_id") == [(None, "X")]
