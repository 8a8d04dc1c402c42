from __future__ import annotations

import re
from itertools import takewhile

import pytest

from tests.support.shop import append_raw_rows
from tests.support.tables import collect_sorted_rows
from tillhouse.operators import key_sets
from tillhouse.plans.build import SALES_TABLES, build
from tillhouse.plans.facts import FACT_SALES
from tillhouse.queries.setting import TODAY


@pytest.mark.parametrize("broadcast_bytes", [key_sets.MAX_BROADCAST_BYTES, 0])
def test_derived_columns_are_added_after_final_shuffle(
    large_tables, warehouse, written_plans, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast_bytes)
    append_raw_rows(warehouse)
    build(warehouse, TODAY, tables=SALES_TABLES)
    post_shuffle_plan, remaining_plan = written_plans[FACT_SALES].split(
        "Exchange rangepartitioning(date_range"
    )
    exchange_indent = len(post_shuffle_plan.splitlines()[-1])
    pre_shuffle_plan = "".join(
        takewhile(
            lambda line: line.find("- ") > exchange_indent,
            remaining_plan.splitlines()[1:],
        )
    )
    assert (
        "Exchange hashpartitioning" not in post_shuffle_plan
        and "quantity" in pre_shuffle_plan
    )
    assert not re.search(
        "gross_amount|net_amount|cost_amount|profit_amount|status_key|channel_key",
        pre_shuffle_plan,
    )
    assert ("unit_cost" in pre_shuffle_plan) == (broadcast_bytes == 0)
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "net_amount", "profit_amount", "status_key"
    ) == [(18, 10, 1)]
