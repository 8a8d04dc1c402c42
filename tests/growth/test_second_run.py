from __future__ import annotations

from tillhouse.queries.facts import fact_sales_second_run


def test_second_run_identifies_retained_rows_without_shuffling_fact_by_item_id(
    large_tables, many_lines_dir, line_count, explained
):
    sales_df = fact_sales_second_run(large_tables, many_lines_dir)
    assert "hashpartitioning(order_item_id" not in explained(sales_df)
    assert sales_df.count() == line_count
