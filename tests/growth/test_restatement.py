from __future__ import annotations

from tillhouse.quality.restatement import closing_sales
from tillhouse.queries.setting import TODAY, derive_star_schema


def test_closing_sales_shuffles_line_items_once_by_key_and_once_by_order(
    large_tables, many_lines_dir, line_count, shuffled_rows
):
    def check_closing_sales() -> None:
        assert (
            closing_sales(
                derive_star_schema(large_tables, many_lines_dir).raw, TODAY
            ).count()
            == line_count
        )

    assert shuffled_rows(large_tables, check_closing_sales) < 2.5 * line_count
