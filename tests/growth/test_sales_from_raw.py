from __future__ import annotations

import re

from tillhouse.plans.facts import FACT_SALES
from tillhouse.queries.facts import populate_dimensions, populate_sales_fact
from tillhouse.queries.setting import derive_star_schema


def test_line_items_are_deduplicated_before_enrichment(
    spark, many_lines_dir, line_count, warehouse, written_plans
):
    star = derive_star_schema(spark, many_lines_dir)
    assert (
        populate_sales_fact(populate_dimensions(warehouse, star), star)
        .read(FACT_SALES)
        .count()
        == line_count
    )
    dedup_nodes = re.findall(r"key=\[order_item_id#.*", written_plans[FACT_SALES])
    assert dedup_nodes and not any("customer_id" in node for node in dedup_nodes)
