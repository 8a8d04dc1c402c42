"""Exact search for 64-bit fingerprints within a given Hamming distance.

When split into more than ``radius`` bands, two fingerprints within the radius differ in at most ``radius`` bands.
Spark buckets the fingerprints by each combination of bands, and a bit-sliced comparison verifies the candidates,
64 per machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

ALL_LANES = ~np.uint64(0)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values within Hamming distance ``radius``.

    Tasks return spanning forests rather than all pairs, which gives exactly the same connected components.
    To handle skew, buckets larger than ``tile_size`` are hash-partitioned into tiles and each pair of tiles is
    compared separately, so no match is missed and no task receives an entire large bucket.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    ship_package(fingerprints.sparkSession)
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in bucket_masks(fingerprints.count(), radius, tile_size)
        )
    )
    members = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    members = members.select(
        "fingerprint", F.expr("xxhash64(mask, fingerprint & mask) AS bucket")
    )
    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    replicated = lookup(
        members, materialize(tile_counts.filter("tiles > 1"), "large_buckets"), "bucket"
    ).selectExpr(
        "bucket",
        "fingerprint",
        "pmod(xxhash64(fingerprint), ifnull(tiles, 1)) AS own",
        "explode(sequence(0, ifnull(tiles, 1) - 1)) AS other",
    )
    paired = replicated.selectExpr(
        "*", "least(own, other) AS low", "greatest(own, other) AS high"
    ).drop("other")
    tile_pairs = (
        paired.repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE own = low) AS first"),
            F.expr("collect_list(fingerprint) FILTER (WHERE own != low) AS second"),
        )
    )
    tiles = tile_pairs.selectExpr(
        "concat(first, second) AS members", "size(second) AS in_second"
    ).filter("size(members) > 1")
    return tiles.mapInArrow(
        partial(_compare_tiles, radius=radius, portion=4 * tile_size), "a long, b long"
    )


def bucket_masks(fingerprint_count: int, radius: int, tile_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks, so that unrelated fingerprints fill at most about half a tile per bucket.
    """
    band_count = radius + 1
    while (
        band_count < 64
        and fingerprint_count / 2 ** (64 * (band_count - radius) / band_count)
        > tile_size / 2
    ):
        band_count += 1
    band_masks = [
        (1 << 64 * (band + 1) // band_count) - (1 << 64 * band // band_count)
        for band in range(band_count)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(band_masks, band_count - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_close_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices ``i`` and ``j``, with ``starts[i] <= j < ends[i]``, of signed values within ``radius``.

    Each block of 64 values is stored as 64 bit planes. The distances from one value to a block are held in 64
    bit-sliced counters, which a carry-save adder updates two planes at a time. The counters are initialised to
    overflow once the distance exceeds the radius, and a block is pruned when all of its counters have overflowed.
    """
    planes = _bit_planes(values)
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    query, block = np.repeat(
        np.arange(len(values)), block_counts
    ), arrays.concat_ranges(starts // 64, block_counts)
    unused_low = np.maximum(starts[query] - 64 * block, 0).astype(np.uint64)
    unused_high = np.maximum(64 * (block + 1) - ends[query], 0).astype(np.uint64)
    match_mask = (ALL_LANES << unused_low) & (ALL_LANES >> unused_high)
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(query), ALL_LANES if bias >> k & 1 else 0, np.uint64)
        for k in range(counter_width)
    ]
    for byte in range(8):
        query_values = values[query]
        for bit in range(8 * byte, 8 * byte + 8, 2):
            x, y = (
                planes[pos][block] ^ (query_values << (63 - pos) >> 63).view(np.uint64)
                for pos in (bit, bit + 1)
            )
            counter_bits[0], carry = counter_bits[0] ^ x ^ y, (x & y) | (
                counter_bits[0] & (x ^ y)
            )
            for k in range(1, counter_width):
                counter_bits[k], carry = (
                    counter_bits[k] ^ carry,
                    counter_bits[k] & carry,
                )
            match_mask &= ~carry
        active = np.flatnonzero(match_mask)
        query, block, match_mask, counter_bits = (
            query[active],
            block[active],
            match_mask[active],
            [bits[active] for bits in counter_bits],
        )
    match_idx, lane = np.nonzero(_unpack_bits(match_mask))
    return query[match_idx], 64 * block[match_idx] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[bit, block]`` is bit ``bit`` of value ``64 * block + lane``."""
    transposed = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % 64))).T
    )
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int, portion: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within a single tile or across a pair of tiles, and yield spanning forest edges."""
    for batch in batches:
        for rows in arrays.slice_by_size(
            batch["members"].value_lengths().to_numpy(), portion
        ):
            values, sizes = arrays.flatten_lists(batch["members"][rows])
            indices = np.arange(len(values))
            ends = np.repeat(np.cumsum(sizes), sizes)
            second_starts = ends - np.repeat(batch["in_second"][rows].to_numpy(), sizes)
            starts = np.where(
                second_starts == ends,
                indices + 1,
                np.where(indices < second_starts, second_starts, ends),
            )
            arrays.union_groups(
                roots := indices.copy(), *find_close_pairs(values, starts, ends, radius)
            )
            is_non_root = roots != indices
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )
