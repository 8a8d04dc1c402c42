"""Surrogate key generation: sparse keys that need no shuffle, and dense, deterministic keys that need a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import with_global_position

# Spark's own range of 2 ** 33 IDs per partition would exhaust a bigint within three years of nightly million-task loads.
_KEYS_PER_TASK = 2**28


def get_max_key(stored: DataFrame | None, key_col: str) -> int:
    """Return the maximum key in a stored table, or 0 if the table is missing or empty."""
    return 0 if stored is None else stored.agg(F.max(key_col)).first()[0] or 0


def assign_surrogate_keys(df: DataFrame, key_col: str, after: int) -> DataFrame:
    """Fill nulls in ``key_col`` with unique keys greater than ``after``, without a shuffle.

    Each task uses its own key range, so the keys have gaps. Write the result without shuffling it, so that
    a retried task replaces all output of the failed attempt and cannot produce duplicate keys.
    """
    overflow_error = F.raise_error(
        f"one task has too many rows for {key_col}; use more partitions"
    )
    row_index = F.when(F.col("_place") < _KEYS_PER_TASK, F.col("_place")).otherwise(
        overflow_error
    )
    new_key = (
        F.spark_partition_id().cast("bigint") * _KEYS_PER_TASK + row_index + (after + 1)
    )
    indexed = df.withColumn("_place", F.monotonically_increasing_id() % 2**33)
    return indexed.withColumn(key_col, F.coalesce(key_col, new_key)).drop("_place")


def next_dense_keys(
    stored: DataFrame | None, ids: DataFrame, key_col: str
) -> DataFrame:
    """Assign consecutive keys to the ``ids`` missing from ``stored``, in ID order, starting after its maximum key.

    All columns of ``ids`` form the natural key. Duplicates and row order have no effect, and null IDs are dropped.
    """
    new_ids = ids.dropna().distinct()
    if stored is not None:
        new_ids = new_ids.join(stored, ids.columns, "left_anti")
    key = F.col("position") + get_max_key(stored, key_col)
    return with_global_position(new_ids, [F.col(name) for name in ids.columns]).select(
        *ids.columns, key.alias(key_col)
    )
