"""Skew-tolerant many-to-one lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, keeping the plan eligible for AQE skew handling.

    Spark broadcasts the lookup table if its measured size is small. Otherwise it splits skewed partitions
    across tasks, but only if both sides come directly from a shuffle. A table that was just grouped by the
    join key would skip its shuffle, so the key is wrapped in a no-op expression that hides this partitioning.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup_df.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys}),
        keys,
        how,
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the version of its key valid on its date, falling back to the earliest version.

    ``versions`` must have at most one row per key and date. Only a key's distinct dates are sorted with its
    versions, so the date range bounds the sort in each task, and each row matches at most one version.
    """
    attributes = [name for name in versions.columns if name != key]
    version_starts = versions.select(
        key,
        F.col(valid_from_col).alias(date_col),
        F.struct(*attributes).alias("_version"),
    )
    timeline = version_starts.unionByName(
        df.select(key, date_col).distinct(), allowMissingColumns=True
    )
    is_lookup_row = F.col("_version").isNull()
    window = Window.partitionBy(key).orderBy(date_col, is_lookup_row)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_version = F.coalesce(
        F.last("_version", ignorenulls=True).over(cumulative_window),
        F.first("_version", ignorenulls=True).over(full_window),
    )
    versions_by_date = (
        timeline.withColumn("_valid", valid_version)
        .filter(is_lookup_row)
        .select(key, date_col, "_valid.*")
    )
    return lookup(df, versions_by_date, [key, date_col])
