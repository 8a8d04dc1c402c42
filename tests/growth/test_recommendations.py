from __future__ import annotations

import re
from datetime import date

from tests.support.shop import VALID_ROWS
from tests.support.tables import write_tables
from tillhouse.models import recommendations
from tillhouse.queries.setting import derive_star_schema


def test_ranking_partitions_scale_with_recommendation_count(spark, tmp_path, explained):
    star = derive_star_schema(
        spark, write_tables(tmp_path, {feed: [row] for feed, row in VALID_ROWS.items()})
    )
    plan = explained(
        recommendations.recommend(star, date(2026, 1, 1), count=500_000_000)
    )
    assert (
        int(re.search(r"Exchange hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])
        >= 500
    )
