"""Tests comparing approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support.tables import run_reference_sql, collect_records, collect_sorted_rows
from tillhouse.queries.quality import approx_raw_column_profile
from tillhouse.queries.reports import (
    approx_active_customers,
    approx_order_value_percentiles,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, name",
    [
        (approx_active_customers, "exact_active_customers"),
        (approx_raw_column_profile, "exact_column_profile"),
    ],
)
def test_distinct_counts_are_within_five_percent_and_other_columns_are_exact(
    spark, data_dir, query, name
):
    estimated, exact = (
        {tuple(other_values): count for *other_values, count in map(dict.values, rows)}
        for rows in (
            collect_records(query(spark, data_dir)),
            run_reference_sql(data_dir, name).to_pylist(),
        )
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_empty_tables_yield_zero_count_profile_and_no_active_customers(
    spark, empty_dir
):
    profile_df = approx_raw_column_profile(spark, empty_dir)
    assert (
        collect_sorted_rows(profile_df, "row_count", "max_length", "distinct_values")
        == [(0, None, 0)] * 54
    )
    assert approx_active_customers(spark, empty_dir).isEmpty()


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals = defaultdict(list)
    for order in run_reference_sql(data_dir, "stage_orders").to_pylist():
        if order["total_amount"] is not None:
            totals[order["order_date"].year, order["currency"]].append(
                order["total_amount"]
            )
    for row in approx_order_value_percentiles(spark, data_dir).collect():
        values = sorted(totals.pop((row.year, row.currency)))
        assert (row.order_count, row.min_amount, row.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not totals
