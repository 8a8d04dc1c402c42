"""Tests that compare the generic operators with brute-force results on data that includes a hot key."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support.tables import collect_sorted_rows
from tillhouse.operators.components import connected_components, edges_by_shared_token
from tillhouse.operators.joins import lookup_as_of
from tillhouse.operators.keys import assign_surrogate_keys, next_dense_keys
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.rows import deduplicate_by_rank
from tillhouse.operators.running import exact_percentiles, with_global_position
from tillhouse.operators.similarity import edges_by_single_edit
from tillhouse.plans.dimensions import DIM_CUSTOMER
from tillhouse.plans.keyed_tables import KeyedTable


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def reference_groups(nodes, edges) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_deduplicate_ranks_nulls_lowest_and_breaks_ties_on_other_columns(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("b", None, None),
        (None, 2, "n"),
    ]
    actual_df = deduplicate_by_rank(
        spark.createDataFrame(rows, "key string, rank int, other string"),
        ["key"],
        ["rank"],
    )
    assert collect_sorted_rows(actual_df) == [
        (None, 2, "n"),
        ("a", 1, "y"),
        ("b", None, None),
    ]


def test_merge_upserts_skips_stale_rows_and_preserves_surrogate_keys(spark, warehouse):
    rows = [(5, "a", 1), (6, "b", 1), (7, "same", None), (9, "c", 3)]
    warehouse.commit(
        warehouse.overwrite(
            "ages", spark.createDataFrame(rows, "number bigint, key string, age int")
        )
    )
    source_df = spark.createDataFrame(
        [("b", 2), ("c", 2), ("d", None), ("same", None)], "key string, age int"
    )
    table = KeyedTable("ages", ("key",), surrogate="number")
    load = table.merge(warehouse, source_df, rank=lambda row: F.col(f"{row}.age"))
    load.commit_to(warehouse)
    *existing_rows, (new_surrogate_key, *new_values) = collect_sorted_rows(
        warehouse.read("ages"), "number", "key", "age"
    )
    assert existing_rows == [(5, "a", 1), (6, "b", 2), (7, "same", None), (9, "c", 3)]
    assert new_values == ["d", None] and new_surrogate_key > 9
    assert collect_sorted_rows(load.delta, "key", "action") == [
        ("b", "updated"),
        ("c", "stale"),
        ("d", "inserted"),
    ]
    assert (+load.counts, load.rows_processed) == (
        {"rows_inserted": 1, "rows_updated": 1},
        5,
    )


def test_new_surrogate_keys_are_unique_across_tasks_without_exhausting_key_space(spark):
    keyed_df = assign_surrogate_keys(
        spark.range(0, 1000, 1, 20).selectExpr("nullif(id % 2 * id, 0) AS key"),
        "key",
        after=999,
    )
    keys = [key for (key,) in keyed_df.collect()]
    assert keys[1::2] == list(range(1, 1000, 2))
    assert len(set(keys)) == 1000 and min(keys[::2]) == 1000 and max(keys) < 2**33


def test_scd2_handles_unchanged_rows_missing_keys_and_same_day_changes(
    spark, warehouse
):
    first_date = date(2026, 1, 1)
    second_date = date(2026, 2, 1)
    runs = [
        (first_date, {"a": "1", "b": "1"}),
        (second_date, {"a": "1"}),
        (second_date, {"a": "2"}),
        (second_date, {"a": "1"}),
    ]
    dimension = replace(
        DIM_CUSTOMER, surrogate="number", tracked=("city",), untracked=()
    )
    for run_date, cities in runs:
        clean_df = spark.createDataFrame(
            list(cities.items()), "customer_id string, city string"
        )
        dimension.load(warehouse, clean_df, run_date).commit_to(warehouse)
    stored_df = warehouse.read(dimension.table).withColumnRenamed("customer_id", "key")
    end_date = second_date - timedelta(days=1)
    assert collect_sorted_rows(
        stored_df, "key", "version", "effective_from", "effective_to", "is_current"
    ) == [
        ("a", 1, first_date, end_date, 0),
        ("a", 2, second_date, end_date, 0),
        ("a", 3, second_date, None, 1),
        ("b", 1, first_date, None, 1),
    ]
    assert stored_df.select("number").distinct().count() == 4


def test_dense_keys_continue_after_existing_keys_in_code_point_order(many_partitions):
    stored_df = many_partitions.createDataFrame(
        [("m", 1), ("z", 2)], "id string, key bigint"
    )
    ids_df = many_partitions.createDataFrame(
        [(i,) for i in ["😀", "a", "m", None, "a", "B", "￮"]], "id string"
    )
    assert collect_sorted_rows(next_dense_keys(stored_df, ids_df, "key")) == [
        ("B", 3),
        ("a", 4),
        ("￮", 5),
        ("😀", 6),
    ]


def test_positions_and_running_sums_span_partitions(many_partitions, chance):
    rows = sorted(
        (chance.choice([0, 0, chance.randint(-50, 50)]), row_id)
        for row_id in range(500)
    )
    df = many_partitions.createDataFrame(
        chance.sample(rows, len(rows)), "value int, id int"
    )
    actual_df = with_global_position(df, [F.asc("value"), F.asc("id")], summing="value")
    sums = list(accumulate(value for value, _ in rows))
    assert collect_sorted_rows(actual_df) == [
        (*row, i + 1, 500, sums[i], sums[-1]) for i, row in enumerate(rows)
    ]


def test_exact_percentiles_across_blocks(spark, chance):
    rows = [
        (chance.choice("aab"), chance.choice([7, None, chance.randint(-90, 90)]))
        for _ in range(600)
    ] + [("c", 1)]
    df = spark.createDataFrame(rows, "name string, amount int")
    expected = []
    for name in "abc":
        values = sorted(
            value for key, value in rows if key == name and value is not None
        )
        expected.append(
            (
                name,
                len(values),
                *(values[math.ceil(len(values) * p / 100) - 1] for p in (10, 50, 100)),
            )
        )
    assert (
        collect_sorted_rows(
            exact_percentiles(
                df, ["name"], "amount", {"low": 10, "mid": 50, "top": 100}, 16
            )
        )
        == expected
    )


def test_as_of_lookup_returns_effective_version_or_falls_back_to_earliest(spark):
    versions_df = spark.createDataFrame(
        [("a", 10, "old"), ("a", 20, "new")], "key string, since int, name string"
    )
    df = spark.createDataFrame(
        [("a", day) for day in (9, 10, 19, 20, 20)] + [("b", 1)], "key string, day int"
    )
    actual = collect_sorted_rows(
        lookup_as_of(df, versions_df, "key", "day", "since"), "key", "day", "name"
    )
    assert [name for *_, name in actual] == ["old", "old", "old", "new", "new", None]


@pytest.mark.parametrize("giant_size", [8, 1000])
def test_frequent_pairs_are_exact_with_and_without_oversized_baskets(
    spark, chance, giant_size
):
    baskets = [
        chance.sample(range(30), chance.choice([1, 2, 3, 3, 6, 12])) for _ in range(60)
    ]
    baskets += [range(30), range(25), range(5, 60)]
    items_df = spark.createDataFrame(
        [(n, i) for n, items in enumerate(baskets) for i in items],
        "basket int, item int",
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    assert (
        collect_sorted_rows(
            frequent_pairs(items_df, 5, block_size=4, giant_size=giant_size)
        )
        == expected
    )


@pytest.mark.parametrize("chunk_size", [3, 1_000_000])
def test_connected_components_of_path_star_and_sparse_graphs(
    many_partitions, chance, chunk_size
):
    nodes = chance.sample(range(900), 900)
    edges = list(zip(nodes[:300], nodes[1:300])) + [
        (nodes[300], node) for node in nodes[301:600]
    ]
    edges += [tuple(chance.sample(nodes[600:], 2)) for _ in range(150)]
    create_df = many_partitions.createDataFrame
    actual_df = connected_components(
        create_df(zip(nodes), "id int"),
        "id",
        create_df(edges, "a int, b int"),
        chunk_size,
    )
    assert collect_sorted_rows(actual_df) == reference_groups(nodes, edges)


def test_shared_token_creates_one_edge_per_node_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [(n, "hot") for n in range(100)] + [(200, None), (201, None)],
        "id int, token string",
    )
    assert collect_sorted_rows(edges_by_shared_token(df, "id", ["token"])) == [
        (n, 0) for n in range(1, 100)
    ]


def test_strings_are_linked_iff_edit_distance_is_one(spark):
    def is_one_edit_apart(left: str, right: str) -> bool:
        short, long = sorted((left, right), key=len)
        positions = range(len(long))
        transpositions = {
            long[:i] + long[i + 1 : i + 2] + long[i] + long[i + 2 :] for i in positions
        }
        single_char_edits = {
            long[:i] + letter + long[i + 1 :]
            for i in positions
            for letter in ("", "a", "*", "😀")
        }
        return len(long) >= 3 and short in transpositions | single_char_edits

    texts = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("a*😀", repeat=length)
    ]
    pairs = list(combinations(texts, 2))
    rows = [
        (2 * block + side, block, text)
        for block, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    edges_df = edges_by_single_edit(
        spark.createDataFrame(rows, "id int, block int, text string"),
        "id",
        "block",
        "text",
        3,
    )
    assert {pairs[a // 2] for a, _ in edges_df.collect()} == {
        pair for pair in pairs if is_one_edit_apart(*pair)
    }
