from __future__ import annotations

from functools import partial

from tests.support.tables import create_raw_df, collect_sorted_rows
from tillhouse.sources.feeds import ORDER_ITEMS
from tillhouse.streaming.items import ITEM_QUALITY, monitor_item_quality
from tillhouse.streaming.replay import replay


def test_period_aggregation_is_not_coalesced_into_single_task(
    spark, warehouse, written_plans
):
    replay(
        [create_raw_df(spark, ORDER_ITEMS, {})],
        "ingestion_timestamp",
        partial(monitor_item_quality, warehouse),
        1,
    )
    assert (
        "HashAggregate" in written_plans[ITEM_QUALITY]
        and "Coalesce" not in written_plans[ITEM_QUALITY]
    )
    periods_df = warehouse.read(ITEM_QUALITY)
    assert (
        collect_sorted_rows(periods_df, "bad_rows") == [(1,)] * 7
        and len(periods_df.inputFiles()) == 1
    )
