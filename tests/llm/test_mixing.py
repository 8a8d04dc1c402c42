from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    executed_plan,
    normalize_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import mixing, queries

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, words long"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def reference_cyclic_weights(sources) -> dict:
    return {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(sources, key=lambda name: (name is None, name))
        )
    }


def sum_by_source(rows, value_fn) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row.source] += value_fn(row)
    return sums


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    counts = {
        "hot": 3000,
        "Zoo": 400,
        "éclair": 330,
        "": 150,
        "a": 5,
        "b": 210,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (-1, "wordless", 0), (-2, "hot", None), (-3, "hot", 40_000)],
        SIZED_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def plan(sized):
    return mixing.plan_mix(
        sized, mixing.cyclic_weights(sized, (1, 2, 3)), "words"
    ).collect()


def test_targets_are_capped_and_excess_is_redistributed(plan):
    sizes = sum_by_source(plan, lambda row: row.size)
    expected = reference_targets(sizes, reference_cyclic_weights(sizes))
    assert sum(target == 3 * sizes[source] for source, target in expected.items()) >= 3
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {row.source: row.source_size for row in plan} == sizes


def test_rates_meet_targets_with_one_exponential_tilt_per_source(plan):
    expected_words = sum_by_source(plan, lambda row: row.rate * row.size)
    assert expected_words == pytest.approx(
        {row.source: row.target for row in plan}, rel=mixing.TOLERANCE
    )
    for source in expected_words:
        unclipped_rows = [
            row
            for row in plan
            if row.source == source and row.size and 0 < row.rate < 3
        ]
        tilts = [math.log(row.rate) / row.size for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_are_rounded_rates_and_approximate_targets(plan):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    sampled_words = sum_by_source(plan, lambda row: row.copies * row.size)
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.005
    )


def test_plan_is_independent_of_partitioning(many_partitions, sized, plan):
    rerun_df = mixing.plan_mix(
        sized.repartition(13), mixing.cyclic_weights(sized, (1, 2, 3)), "words"
    )
    assert normalize_rows(rerun_df.collect()) == normalize_rows(plan)


def test_reaches_target_just_below_cap(spark):
    docs = spark.createDataFrame(
        [(power, "only", 3**power) for power in range(12)], SIZED_DOCUMENT_SCHEMA
    )
    actual = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, (1,)), "words", share=2.999
    ).collect()
    assert sum(row.rate * row.size for row in actual) == pytest.approx(
        actual[0].target, rel=mixing.TOLERANCE
    )


def test_mix_upsamples_edge_case_rows_unchanged_without_shuffling_text(spark):
    rare_rows = [(1, "a b", None), (1, "a b", None), (None, "c", None)]
    other_rows = [
        (2, None, "web"),
        (3, "word " * 100_000, "web"),
        (4, "never taken", "unlisted"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            rare_rows + other_rows, "doc_id long, text string, source string"
        )
    )
    mixed_df = mixing.mix_sources(
        docs,
        spark.createDataFrame([(None, 1), ("web", 1)], "source string, weight int"),
    )
    assert mixed_df.columns == docs.columns
    assert normalize_rows(row[:3] for row in mixed_df.collect()) == normalize_rows(
        rare_rows * 3 + other_rows[:2]
    )
    assert {value for row in mixed_df.collect() for value in row[3:]} == {"mine"}
    assert "Exchange hashpartitioning" not in executed_plan(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, "web", 0)]])
def test_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    actual = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, (1, 2, 3)), "words"
    ).collect()
    assert actual == [(*row, 0, 0, 0.0, 1.0, 1) for row in rows]


def test_mix_meets_targets_on_sample_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    actual = queries.source_mix(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(actual) == docs.count() and all(
        row.size == len(split_words(row.text)) for row in actual
    )
    sizes = sum_by_source(actual, lambda row: row.size)
    assert sum_by_source(actual, lambda row: row.taken) == pytest.approx(
        reference_targets(sizes, reference_cyclic_weights(sizes)), rel=0.03
    )
