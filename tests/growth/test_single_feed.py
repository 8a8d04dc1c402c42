from __future__ import annotations

from tillhouse.queries.staging import stage_order_items


def test_staging_only_line_items_shuffles_each_row_once(
    large_tables, many_lines_dir, line_count, shuffled_rows
):
    def check_staged_count() -> None:
        assert stage_order_items(large_tables, many_lines_dir).count() == line_count

    assert shuffled_rows(large_tables, check_staged_count) < 1.5 * line_count
