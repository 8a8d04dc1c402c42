from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    reference_components,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import cover_tree, queries
from tillhouse.llm.cover_tree import CoverTree, find_linked_nodes
from tillhouse.llm.embedding_dedup import find_embedding_duplicates

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors in clusters of widely varying spread, including exact duplicates."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 6, count)
    noise_scales = np.array([0, 1e-8, 0.01, 0.1, 0.3, 5])
    centres = np.random.default_rng(0).normal(size=(6, dimensions))
    points = centres[cluster_ids] + noise_scales[cluster_ids, None] * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_duplicates(rows: list[tuple], threshold: float) -> list[tuple]:
    def normalize_vector(vector: list | None) -> np.ndarray | None:
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = {
        i: unit_vector
        for i, row in enumerate(rows)
        if row[2] is not None and (unit_vector := normalize_vector(row[1])) is not None
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    components = reference_components(range(len(rows)), edges)
    min_ids = [
        min({rows[member][0] for member in components[i]} - {None}, default=None)
        for i in components
    ]
    return [
        (vec_id, int(degree), min_id, vec_id is not None and vec_id == min_id)
        for (vec_id, *_), degree, min_id in zip(rows, degrees, min_ids)
    ]


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    points = generate_clustered_vectors(1, 400, 5)
    tree, order = CoverTree.build(points)
    assert sorted(order) == list(range(400))
    for node in tree.nodes[tree.nodes["radius"] > 1e-4]:
        children = tree.children_of(node[None])
        scale = 2.0 ** (math.ceil(math.log2(node["radius"])) - 1)
        assert (
            children["start"][0] == node["start"]
            and children["size"].sum() == node["size"]
        )
        assert children["radius"].max() <= scale + 1e-7
        assert all(
            np.linalg.norm(a - b) > scale - 1e-7
            for a, b in combinations(tree.points[children["start"]], 2)
        )


@pytest.mark.parametrize(
    ("dimensions", "threshold"),
    [(2, 0.9999), (3, 0.93), (8, 0.5), (64, 0.93), (4, -0.5)],
)
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, threshold):
    (left_tree, _), (right_tree, _) = (
        CoverTree.build(generate_clustered_vectors(seed, 150, dimensions))
        for seed in (1, 2)
    )
    pair_counts = np.zeros((150, 150), int)
    for left_nodes, right_nodes, match_mask in find_linked_nodes(
        left_tree, right_tree, threshold
    ):
        for a, b in (
            (left_nodes[i], right_nodes[j]) for i, j in np.argwhere(match_mask)
        ):
            pair_counts[
                a["start"] : a["start"] + a["size"], b["start"] : b["start"] + b["size"]
            ] += 1
    assert np.array_equal(
        pair_counts, left_tree.points @ right_tree.points.T >= threshold
    )


def test_pruning_skips_most_distance_computations_for_clustered_vectors(monkeypatch):
    (tree, _), distance_counts, original_distance_at = (
        CoverTree.build(generate_clustered_vectors(1, 1500, 4)),
        [],
        cover_tree.distance_at,
    )
    monkeypatch.setattr(
        cover_tree,
        "distance_at",
        lambda cos: distance_counts.append(np.size(cos)) or original_distance_at(cos),
    )
    assert list(find_linked_nodes(tree, tree, 0.99))
    assert sum(distance_counts) < 0.1 * 1500**2


@pytest.mark.parametrize("cell_size", [60, 1024])
def test_edge_cases_match_brute_force_regardless_of_cell_size(spark, cell_size):
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(3 * generate_clustered_vectors(1, 600, 6))
    ]
    chain = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e300, 1e299],
        [1e-310, 0.0],
        *chain,
    ]
    rows += [(900 - i, vector, 0) for i, vector in enumerate(edge_case_vectors)]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (None, None, None),
        (950, [1.0, 0.0], None),
        (951, [1.0, 0.0], None),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    actual = find_embedding_duplicates(df, 0.93, cell_size=cell_size).collect()
    assert normalize_rows(actual) == normalize_rows(brute_force_duplicates(rows, 0.93))


def test_cosine_threshold_is_inclusive_and_labels_are_optional(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0], None), (2, [2.0, 2.0, 2.0, 2.0], 7)],
        EMBEDDING_SCHEMA,
    )
    assert sorted(find_embedding_duplicates(df, 0.5, label=None).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_empty_output(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDING_SCHEMA), 0.93
        ).collect()
        == []
    )


def test_sample_embedding_groups_match_brute_force(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    assert normalize_rows(
        queries.embedding_groups(spark, small_dir).collect()
    ) == normalize_rows(brute_force_duplicates(rows, 0.93))
