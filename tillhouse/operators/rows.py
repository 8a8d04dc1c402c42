"""Deduplication, skew-aware aggregation, top-N and union helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CROWD_ROWS = 100_000
ROWS_PER_SUMMARY_TASK = 500_000

_SKEW_DETECTION_BUCKETS = 4096


def deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``rank`` column values for each key. Nulls rank lowest.

    The remaining columns break ties, so the result is independent of row order. With partial aggregation,
    each task shuffles one row per key, regardless of how many versions or duplicates the key has.
    """
    other_cols = [name for name in rows.columns if name not in {*keys, *rank}]
    top_row = F.expr(f"max(struct({', '.join([*rank, *other_cols])})) AS winner")
    return rows.groupBy(*keys).agg(top_row).selectExpr(*keys, "winner.*")


def detect_hot_keys(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching every key with too many rows for one task, with few false positives.

    Eagerly counts rows in a fixed number of hash buckets. A bucket is hot if its count exceeds twice the average
    by more than ``CROWD_ROWS``.
    """
    bucket = F.expr(f"pmod(xxhash64({key}), {_SKEW_DETECTION_BUCKETS})")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) // _SKEW_DETECTION_BUCKETS + CROWD_ROWS
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def preaggregate_hot_keys(
    rows: DataFrame, is_hot_key: Column, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate only the hot keys (see :func:`detect_hot_keys`), so the result can safely be shuffled by key."""
    return rows.filter(~is_hot_key).unionByName(aggregate(rows.filter(is_hot_key)))


def summarize_per_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: DataFrame,
) -> DataFrame:
    """Apply ``aggregate`` with a single shuffle for all of its steps. It must not combine rows of different keys.

    ``keys`` holds the key of each row and is counted eagerly, so it should be cheap to read. Hot keys (see
    :func:`detect_hot_keys`) skip the repartition and are aggregated in stages instead.
    """
    is_hot_key = detect_hot_keys(keys, key)
    num_partitions = max(
        keys.count() // ROWS_PER_SUMMARY_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return aggregate(
        rows.filter(~is_hot_key).repartition(num_partitions, key)
    ).unionByName(aggregate(rows.filter(is_hot_key)))


def top_n(rows: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a 1-based ``position``. Each task emits only its local top N."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Like :func:`top_n`, but per key. For counts up to 1,000, Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
