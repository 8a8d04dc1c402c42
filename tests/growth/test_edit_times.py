from __future__ import annotations

from tests.support.shop import append_raw_rows
from tillhouse.plans.build import build
from tillhouse.queries.setting import TODAY


def test_update_timestamp_is_not_shuffled_as_both_string_and_timestamp(
    warehouse, written_plans
):
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=["customers_clean"])
    post_shuffle_plan, pre_shuffle_plan = written_plans["customers_clean"].split(
        "Exchange rangepartitioning"
    )
    assert "edited" in post_shuffle_plan and "edited" not in pre_shuffle_plan
