from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.shop import VALID_ROWS
from tests.support.tables import write_tables
from tillhouse.sources.feeds import ORDER_ITEMS


@pytest.fixture
def large_tables(configure) -> SparkSession:
    """Disable automatic broadcast joins so queries are planned as if every table were large."""
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return configure(dict.fromkeys(threshold_keys, "-1"))


@pytest.fixture
def explained(capsys) -> Callable[[DataFrame], str]:
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(warehouse, explained, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each warehouse table."""
    plans, original_append = {}, warehouse.append

    def append_spy(table: str, df: DataFrame, *args):
        plans[table] = explained(df)
        return original_append(table, df, *args)

    monkeypatch.setattr(warehouse, "append", append_spy)
    return plans


@pytest.fixture(scope="session")
def line_count() -> int:
    return 20_000


@pytest.fixture(scope="session")
def many_lines_dir(tmp_path_factory, line_count) -> str:
    """Write ``line_count`` line items for a single order, plus one valid row for every other feed."""
    valid_rows = {
        feed: row | {"ingestion_timestamp": datetime(2025, 1, 20)}
        for feed, row in VALID_ROWS.items()
    }
    line_items = [
        valid_rows[ORDER_ITEMS] | {"order_item_id": f"I{i}"} for i in range(line_count)
    ]
    rows_by_feed = {feed: [row] for feed, row in valid_rows.items()} | {
        ORDER_ITEMS: line_items
    }
    return write_tables(tmp_path_factory.mktemp("lines"), rows_by_feed)
