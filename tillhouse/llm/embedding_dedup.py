"""Near-duplicate detection for embeddings, using an exact cosine similarity join over cover trees.

The upper levels of the dual-tree traversal run as Spark joins. Vectors are recursively partitioned around pivots
into cells, and a cell pair is pruned or fully linked as soon as its centres and covering radii allow. Once cells
are small enough, a cover tree is built for each, and tasks traverse the two trees of every remaining candidate pair.

Pruning depends on clustered data. Exact duplicates and tight clusters take linear time regardless of size, but
uniformly distributed high-dimensional vectors need almost all pairwise comparisons, in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.columns import as_column, let
from tillhouse.llm.cover_tree import (
    NODE_DTYPE,
    EPSILON,
    CoverTree,
    distance_at,
    find_linked_nodes,
)
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

MAX_PIVOTS = 16


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``key``, ``n_links``, ``component_id`` (its connected component's smallest key) and ``kept``.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least ``threshold``.
    Without a ``label`` column all rows are compared. ``cell_size`` never changes the result: larger cells mean
    longer tasks, but each vector is replicated to fewer of them.

    Rows with a null label are never linked, nor are vectors that are null, empty or zero, contain a null or
    non-finite value, or differ in dimension. Duplicate rows link to each other and are all kept if their key is the
    smallest. A row with a null key is linked normally, but never supplies a component id and is not kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 < threshold < 1 - EPSILON or cell_size < 2:
        raise ValueError(
            "the threshold must lie between -1 and 1, and a cell hold at least two vectors"
        )
    ship_package(embeddings.sparkSession)
    normalized = embeddings.select(
        as_column(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        (as_column(label) if label else F.lit(0)).alias("label"),
        unit_vector(vector).alias("unit"),
    )
    normalized = materialize(normalized, "unit_vectors")
    points = normalized.dropna(subset=["label", "unit"]).groupBy("label", "unit")
    points = points.agg(
        F.min("row").alias("point"),
        F.count("*").alias("weight"),
        F.min("key").alias("first_key"),
    )
    points = materialize(points, "points")
    links = materialize(_find_links(points, threshold, cell_size), "links")

    edges = links.filter("point != partner").selectExpr("point AS a", "partner AS b")
    components = connected_components(
        points.select("point", "first_key"), "point", edges
    )
    min_keys = components.groupBy("group_id").agg(F.min("first_key").alias("least_key"))
    link_counts = links.groupBy("point").agg((F.sum("reached") - 1).alias("n_links"))
    point_results = lookup(components, min_keys, "group_id").join(link_counts, "point")
    rows_with_points = lookup(
        normalized, points.select("label", "unit", "point"), ["label", "unit"]
    )
    component_id = F.coalesce("least_key", "key")
    return lookup(rows_with_points, point_results, "point").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("key"), F.lit(False)).alias("kept"),
    )


def unit_vector(vector: Column | str) -> Column:
    """L2-normalize a vector without overflow or underflow. Return null if it cannot be normalized."""

    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    def normalize(values: Column) -> Column:
        max_abs = F.greatest(F.array_max(values), -F.array_min(values))
        is_valid = (
            (F.size(F.array_compact(values)) == F.size(values))
            & (max_abs > 0)
            & (max_abs < float("inf"))
        )
        return F.when(
            is_valid,
            let(
                divide(values, max_abs), lambda scaled: divide(scaled, _l2_norm(scaled))
            ),
        )

    return let(as_column(vector).cast("array<double>"), normalize)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return _l2_norm(F.zip_with(left, right, lambda x, y: x - y))


def _find_links(points: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    """Return rows of a ``point``, a partial count of matching rows (``reached``), and a connected ``partner``.

    The counts for each point sum to the number of rows within the threshold, including its own.
    """
    dimension = F.size("unit").alias("dimension")
    cells = points.groupBy("label", dimension).agg(
        F.min("point").alias("cell"), F.count("*").alias("size")
    )
    cells = materialize(cells, "cells")
    members = lookup(points.select("*", dimension), cells, ["label", "dimension"])
    members = members.select("point", "weight", "unit", "cell")
    pairs = cells.selectExpr("cell AS a", "cell AS b")
    links = []
    for level in count():
        if cells.filter(F.col("size") > cell_size).isEmpty():
            break
        members = materialize(_split_cells(members, cells, cell_size, level), "members")
        cells = materialize(_describe_cells(members), "cells")
        child_pairs = materialize(
            _prune_child_pairs(pairs, cells, float(distance_at(threshold))),
            "cell_pairs",
        )
        links.append(_expand_fully_linked_cells(child_pairs.filter("whole"), members))
        pairs = child_pairs.filter("NOT whole").select("a", "b")
        unresolved_cells = pairs.select(
            F.explode(F.array("a", "b")).alias("cell")
        ).distinct()
        cells = cells.join(unresolved_cells, "cell")
        members = members.select("point", "weight", "unit", "cell")
    members = members.join(cells, "cell", "left_semi")
    return reduce(
        DataFrame.unionByName,
        links,
        _find_links_by_tree_search(members, pairs, threshold),
    )


def _split_cells(
    members: DataFrame, cells: DataFrame, cell_size: int, level: int
) -> DataFrame:
    """Assign each member of an oversized cell to the nearest randomly sampled pivot, whose id is its new ``cell``.

    A small cell is unchanged, as its only pivot is the point that identifies it. Members of cells missing from
    ``cells`` are already resolved and are dropped. No step relies on partitioning by cell, so Spark can split a
    skewed one.
    """
    with_sizes = lookup(members, cells.select("cell", "size"), "cell", "inner")
    sample_hash = F.xxhash64("point", F.lit(level))
    bucket_count = F.least(F.ceil(F.col("size") * 2 / cell_size), F.lit(MAX_PIVOTS))
    candidates = with_sizes.filter(f"size > {cell_size} OR point = cell")
    by_bucket = candidates.groupBy(
        F.struct("cell", F.pmod(sample_hash, bucket_count)).alias("slot")
    )
    sampled = by_bucket.agg(
        F.min_by(F.struct("point", "unit"), sample_hash).alias("pivot")
    )
    pivots = materialize(
        sampled.groupBy("slot.cell").agg(F.collect_list("pivot").alias("pivots")),
        "pivots",
    )

    def score_pivot(pivot: Column) -> Column:
        tie_breaker = F.when(
            pivot["point"] != F.col("point"), F.xxhash64("point", pivot["point"])
        )
        return F.struct(
            _euclidean_distance("unit", pivot["unit"]).alias("distance"),
            tie_breaker,
            pivot["point"].alias("cell"),
        )

    assigned = lookup(members, pivots, "cell", "inner").withColumn(
        "nearest", F.array_min(F.transform("pivots", score_pivot))
    )
    return assigned.selectExpr(
        "point", "weight", "unit", "cell AS parent", "nearest.cell", "nearest.distance"
    )


def _describe_cells(members: DataFrame) -> DataFrame:
    cell_stats = members.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("distance").alias("radius"),
    )
    return cell_stats.join(
        members.filter("point = cell").selectExpr("cell", "unit AS centre"), "cell"
    )


def _prune_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand unresolved pairs into the child pairs that may contain a link, flagging fully linked ones as ``whole``."""
    children = cells.select(
        "parent", F.struct("cell", "centre", "radius", "weight").alias("child")
    )
    child_pairs = pairs.join(children.toDF("a", "one"), "a").join(
        children.toDF("b", "other"), "b"
    )
    with_distances = child_pairs.filter("a != b OR one.cell <= other.cell").select(
        F.col("one.cell").alias("a"),
        F.col("other.cell").alias("b"),
        F.col("one.weight").alias("weight_a"),
        F.col("other.weight").alias("weight_b"),
        _euclidean_distance("one.centre", "other.centre").alias("gap"),
        (F.col("one.radius") + F.col("other.radius") + EPSILON).alias("radii"),
    )
    distance, radii = F.col("gap"), F.col("radii")
    return with_distances.filter(distance - radii <= max_distance).withColumn(
        "whole", distance + radii <= max_distance
    )


def _expand_fully_linked_cells(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count the paired cell's rows as matches for each member, and emit member-centre and centre-centre edges."""
    forward_counts = pairs.selectExpr("a AS cell", "weight_b AS reached")
    cell_counts = (
        forward_counts.union(pairs.filter("a != b").select("b", "weight_a"))
        .groupBy("cell")
        .sum("reached")
    )
    member_counts = lookup(
        members, cell_counts.toDF("cell", "reached"), "cell", "inner"
    )
    return member_counts.selectExpr("point", "reached", "cell AS partner").union(
        pairs.selectExpr("a", "0L", "b")
    )


def _find_links_by_tree_search(
    members: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    schema = "cell long, tree struct<ids: binary, weights: binary, points: binary, nodes: binary>"
    trees = (
        members.select("cell", "point", "weight", "unit")
        .groupBy("cell")
        .applyInArrow(_build_tree, schema)
    )
    trees = materialize(trees, "cover_trees")
    # The pairs are few but expensive to process. Force sort-merge joins so the shuffle spreads the work across tasks.
    tree_pairs = pairs.join(trees.toDF("a", "one").hint("merge"), "a").join(
        trees.toDF("b", "other").hint("merge"), "b"
    )
    return tree_pairs.mapInArrow(
        partial(_traverse_pairs, threshold=threshold),
        "point long, reached long, partner long",
    )


def _build_tree(members: pa.Table) -> pa.Table:
    values, _ = arrays.flatten_lists(members["unit"].combine_chunks())
    tree, order = CoverTree.build(values.reshape(len(members), -1))
    ids, weights = (members[name].to_numpy()[order] for name in ("point", "weight"))
    fields = {
        "ids": ids,
        "weights": weights,
        "points": tree.points,
        "nodes": tree.nodes,
    }
    serialized = pa.StructArray.from_arrays(
        [pa.array([field.tobytes()]) for field in fields.values()], list(fields)
    )
    return pa.table({"cell": members["cell"][:1], "tree": serialized})


class _TraversalState:
    """One tree of a pair, with the number of rows in the other tree that each of its points has matched."""

    def __init__(self, serialized: dict[str, bytes]) -> None:
        self.ids = np.frombuffer(serialized["ids"], np.int64)
        points = np.frombuffer(serialized["points"]).reshape(len(self.ids), -1)
        self.tree = CoverTree(points, np.frombuffer(serialized["nodes"], NODE_DTYPE))
        self.reached = np.zeros(len(self.ids), np.int64)
        self._weight_before = arrays.lengths_to_offsets(
            np.frombuffer(serialized["weights"], np.int64)
        )

    def weight_of(self, nodes: np.ndarray) -> np.ndarray:
        return (
            self._weight_before[nodes["start"] + nodes["size"]]
            - self._weight_before[nodes["start"]]
        )

    def credit(
        self, nodes: np.ndarray, match_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add each node's match count to all of its points. Return indices of the updated points and their centres."""
        nodes = nodes[match_counts > 0]
        match_counts = match_counts[match_counts > 0]
        points = arrays.concat_ranges(nodes["start"], nodes["size"])
        self.reached[points] += np.repeat(match_counts, nodes["size"])
        return points, np.repeat(nodes["start"], nodes["size"])


def _traverse_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each cell pair, yield per-point match counts and a spanning forest instead of the full set of links."""
    for pair in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        left = _TraversalState(pair["one"])
        right = _TraversalState(pair["other"])
        ids = np.concatenate([left.ids, right.ids])
        right_offset = len(left.ids)
        roots = np.arange(len(ids))
        for left_nodes, right_nodes, linked in find_linked_nodes(
            left.tree, right.tree, threshold
        ):
            left_points, left_centres = left.credit(
                left_nodes, linked @ right.weight_of(right_nodes)
            )
            right_points, right_centres = right.credit(
                right_nodes, left.weight_of(left_nodes) @ linked
            )
            row, column = np.nonzero(linked)
            sources = np.concatenate(
                [left_points, right_points + right_offset, left_nodes["start"][row]]
            )
            targets = np.concatenate(
                [
                    left_centres,
                    right_centres + right_offset,
                    right_nodes["start"][column] + right_offset,
                ]
            )
            arrays.union_groups(roots, sources, targets)
        # A cell paired with itself finds every link from both sides, so count only the left side.
        match_counts = np.concatenate(
            [left.reached, right.reached * (pair["a"] != pair["b"])]
        )
        yield pa.record_batch(
            {"point": ids, "reached": match_counts, "partner": ids[roots]}
        ).filter(match_counts > 0)
