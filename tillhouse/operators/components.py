"""Connected components over nodes linked by shared values, robust to long chains and skewed values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def edges_by_shared_token(df: DataFrame, node: str, token_cols: list[str]) -> DataFrame:
    """Build edges ``a``, ``b`` from each node to the smallest node with the same token, avoiding all-pairs edges."""
    hubs = (
        df.groupBy(token_cols)
        .agg(F.min(node).alias("b"), F.max(node).alias("greatest"))
        .filter("b < greatest")
    )
    return (
        lookup(df, hubs.drop("greatest"), token_cols, "inner")
        .selectExpr(f"{node} AS a", "b")
        .filter("a != b")
    )


def connected_components(
    nodes: DataFrame, node: str, edges: DataFrame, chunk_size: int = 1_000_000
) -> DataFrame:
    """Add ``group_id`` (the smallest node in the component) and ``group_size`` to each of the distinct ``nodes``."""
    labels = materialize(
        _label_components(edges, chunk_size).withColumnRenamed("node", node), "labels"
    )
    components = labels.groupBy("label").agg(
        F.min(node).alias("least"), F.count("*").alias("size")
    )
    return lookup(nodes, lookup(labels, components, "label"), node).selectExpr(
        *nodes.columns,
        f"ifnull(least, {node}) AS group_id",
        "ifnull(size, 1) AS group_size",
    )


def _label_components(edges: DataFrame, chunk_size: int, level: int = 0) -> DataFrame:
    """Return every ``node`` in ``edges`` with a ``label`` that uniquely identifies its connected component.

    Each task contracts every component within a chunk of its edges to one root. Roots that share a node form the
    next, smaller graph. Roots are chosen at random, so even a path graph loses a third of its nodes per level.
    """
    rebalanced = edges.distinct().hint("rebalance", "b")
    schema = f"node {dict(edges.dtypes)['a']}, root {dict(edges.dtypes)['a']}"
    hashed_edges = rebalanced.selectExpr(
        "a", "b", f"xxhash64(a, {level}) AS draw_a", f"xxhash64(b, {level}) AS draw_b"
    )
    roots = materialize(
        hashed_edges.mapInArrow(_make_root_finder(chunk_size), schema), "roots"
    )
    root_edges = materialize(edges_by_shared_token(roots, "root", ["node"]), "edges")
    node_roots = roots.groupBy("node").agg(F.min("root").alias("root"))
    if root_edges.isEmpty():
        return node_roots.withColumnRenamed("root", "label")
    root_labels = materialize(
        _label_components(root_edges, chunk_size, level + 1).withColumnRenamed(
            "node", "root"
        ),
        "labels",
    )
    return lookup(node_roots, root_labels, "root").selectExpr(
        "node", "ifnull(label, root) AS label"
    )


def _make_root_finder(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. As a closure it is pickled by value, so executors don't need this package."""

    def find_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_hashes = np.empty(len(endpoints.dictionary), np.int64)
        node_hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [chunk["draw_a"], chunk["draw_b"]]
        )
        hash_order = node_hashes.argsort()
        a, b = hash_order.argsort()[endpoints.indices.to_numpy()].reshape(2, -1)
        root = np.arange(len(node_hashes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def find_roots_by_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield find_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield find_roots(pa.Table.from_batches(buffer))

    return find_roots_by_chunk
