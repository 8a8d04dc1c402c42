from __future__ import annotations

import random
from string import ascii_lowercase

from tests.support.tables import collect_sorted_rows
from tillhouse.operators.similarity import edges_by_single_edit
from tillhouse.session import materialize


def test_edit_patterns_are_not_broadcast_and_only_generated_for_texts_with_matching_half(
    spark, shuffled_rows, explained
):
    rng, plans = random.Random(7), []
    texts = [
        "oakridge",
        "oakrdige",
        *("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(1000)),
    ]
    df = materialize(
        spark.createDataFrame(
            [(n, "x", text) for n, text in enumerate(texts)], ["n", "block", "text"]
        )
    )

    def check_edges() -> None:
        edges_df = edges_by_single_edit(df, "n", "block", "text", 5)
        plans.append(explained(edges_df))
        assert set(collect_sorted_rows(edges_df)) == {(1, 0)}

    assert shuffled_rows(spark, check_edges) < 6 * len(texts)
    assert "Broadcast" not in plans[0]
