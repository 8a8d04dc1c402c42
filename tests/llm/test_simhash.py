from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    reference_components,
    executed_plan,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    normalize_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.hamming import bucket_masks, find_close_pairs, find_hamming_edges
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def brute_force_groups(values: set[int], radius: int = 4) -> dict[int, set[int]]:
    return reference_components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius),
    )


def generate_clustered_fingerprints(
    count: int, num_clusters: int, max_flips: int
) -> list[int]:
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(count)
    )
    return [(rng.choice(centres) ^ flip_mask) - 2**63 for flip_mask in flip_masks]


def generate_near_duplicates() -> list[str]:
    words = generate_text(1, 4000).split()
    return [
        " ".join([*words[: 300 * i], "changed", *words[300 * i + 1 :]])
        for i in range(6)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_matches_popcount(radius):
    values = generate_clustered_fingerprints(300, 3, 6)
    rng = np.random.default_rng(radius)
    starts, ends = rng.integers(0, 301, (2, 300))
    actual = find_close_pairs(np.array(values), starts, ends, radius)
    expected = [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if hamming_distance(values[i], values[j]) <= radius
    ]
    assert sorted(zip(*(indices.tolist() for indices in actual))) == expected


@pytest.mark.parametrize(
    ("count", "masks"), [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_close_fingerprints_share_a_bucket_at_every_corpus_size(count, masks):
    actual_masks = bucket_masks(count, 4, 1024)
    rng = random.Random(count)
    assert len(actual_masks) == masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in actual_masks)


@pytest.mark.parametrize("tile_size", [16, 1024])
def test_connected_components_match_brute_force_regardless_of_tile_size(
    many_partitions, tile_size
):
    values = set(generate_clustered_fingerprints(900, 3, 7))
    fingerprints_df = many_partitions.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert reference_components(
        values, find_hamming_edges(fingerprints_df, 4, tile_size).collect()
    ) == brute_force_groups(values)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_rows(
        generate_text(2, 70_000),
        "same " * 70_000,
        "a b c d e",
        "A\tB  C\nD E",
        *generate_near_duplicates(),
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = brute_force_groups(set(fingerprints))
    assert len(groups[fingerprints[-2]]) > 1

    def get_min_doc_id(fp: int) -> int:
        return min(
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp] and doc_id is not None
        )

    actual = near_duplicate_groups(
        with_conflicting_columns(create_texts_df(spark, rows))
    ).collect()
    expected = [
        (doc_id, fp, get_min_doc_id(fp)) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert normalize_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == normalize_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert normalize_rows(
        row[:2] for row in deduplicated_df.collect()
    ) == normalize_rows([(5, text_a), (5, text_b), (None, text_c), (8, " ")])


def test_heavily_duplicated_row_triggers_skew_join(configure):
    spark = configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    rows = [(doc_id, generate_text(doc_id, 8)) for doc_id in range(20)]
    deduplicated_df = drop_near_duplicates(
        create_texts_df(spark, rows + rows[:1] * 30_000)
    )
    assert "skew=true" in executed_plan(deduplicated_df)
    assert normalize_rows(deduplicated_df.collect()) == normalize_rows(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).collect() == []
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_documents(spark, small_dir):
    fingerprints = {
        doc.doc_id: fingerprint(doc.text)
        for doc in queries.read_table(spark, small_dir, "documents").collect()
    }
    groups = brute_force_groups(set(fingerprints.values()))
    min_doc_ids = {
        fp: min(
            doc_id for doc_id, other_fp in fingerprints.items() if other_fp in group
        )
        for fp, group in groups.items()
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in fingerprints.items()
    ]
    assert normalize_rows(
        queries.simhash_groups(spark, small_dir).collect()
    ) == normalize_rows(expected)
