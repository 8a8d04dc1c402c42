"""Row numbers and running aggregates over windows that are too large for one task.

Each operator splits the ordered data into consecutive blocks, processes the blocks in parallel, and
propagates one summary row per block to the subsequent blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.session import materialize


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_global_position(
    df: DataFrame, order: Sequence[Column], summing: str | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` in the given order, and the total ``row_count``.

    If ``summing`` names a column, also add its ``running_sum`` and its total, ``whole_sum``. It must have no nulls.

    The sorted blocks are materialized before they are counted, so an executor failure can't move a row to
    another block between counting and numbering. The broadcast table has one row per shuffle partition.
    """
    id_cols = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    blocks = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(id_cols),
        "sorted",
    )
    block_stats = blocks.groupBy("_block").agg(
        F.count("*").alias("size"),
        F.min("_row").alias("first_row"),
        F.sum(summing or F.lit(0)).alias("sum"),
    )
    cumulative_window = _cumulative_frame(Window.orderBy("_block"))
    full_window = Window.partitionBy()
    block_offsets = block_stats.select(
        "_block",
        (
            F.sum("size").over(cumulative_window)
            - F.col("size")
            - F.col("first_row")
            + 1
        ).alias("_offset"),
        (F.sum("sum").over(cumulative_window) - F.col("sum")).alias("_sum_before"),
        F.sum("size").over(full_window).alias("row_count"),
        F.sum("sum").over(full_window).alias("whole_sum"),
    )
    new_cols = [F.expr("_offset + _row AS position"), "row_count"]
    if summing:
        block_running_sum = F.sum(summing).over(
            _cumulative_frame(Window.partitionBy("_block").orderBy("_row"))
        )
        new_cols += [
            (F.col("_sum_before") + block_running_sum).alias("running_sum"),
            "whole_sum",
        ]
    return blocks.join(F.broadcast(block_offsets), "_block").select(
        *df.columns, *new_cols
    )


def with_preceding_max(
    df: DataFrame, group_col: str, time_col: str, value: str, result: str
) -> DataFrame:
    """Add a ``result`` column with the maximum ``value`` over all earlier rows in the group.

    Requires one row per group and timestamp. Uses one block per day.
    """
    dated = df.withColumn("_day", F.to_date(time_col))
    prior_days_window = _preceding_frame(Window.partitionBy(group_col).orderBy("_day"))
    max_by_day = dated.groupBy(group_col, "_day").agg(F.max(value).alias("_carried"))
    max_by_day = max_by_day.withColumn(
        "_carried", F.max("_carried").over(prior_days_window)
    )
    intraday_max = F.max(value).over(
        _preceding_frame(Window.partitionBy(group_col, "_day").orderBy(time_col))
    )
    return dated.join(max_by_day, [group_col, "_day"]).select(
        *df.columns, F.greatest("_carried", intraday_max).alias(result)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    block_width: int = 4096,
) -> DataFrame:
    """Return each group's count ``n`` of integer values and its nearest-rank percentiles, at rank ceil(n * p / 100).

    Value frequencies are computed first and packed into blocks of ``block_width`` consecutive values. This
    bounds the size of each block and leaves one row per block to scan within a group.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("value"))
        .count()
    )
    blocks = counts.groupBy(
        *group_cols, F.expr(f"value div {block_width} AS block")
    ).agg(
        F.sum("count").alias("size"),
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("counts"),
    )
    window = Window.partitionBy(*group_cols)
    with_offsets = blocks.withColumns(
        {
            "n": F.sum("size").over(window),
            "passed": F.sum("size").over(_cumulative_frame(window.orderBy("block")))
            - F.col("size"),
        }
    )

    def percentile(percent: int) -> Column:
        rank_sql = f"((n * {percent} + 99) div 100)"
        merge_sql = f"if(at.passed < {rank_sql}, struct(at.passed + next.count AS passed, bigint(next.value) AS value), at)"
        value_sql = f"aggregate(counts, struct(passed, bigint(NULL) AS value), (at, next) -> {merge_sql}).value"
        return F.expr(
            f"max(CASE WHEN {rank_sql} BETWEEN passed + 1 AND passed + size THEN {value_sql} END)"
        )

    return with_offsets.groupBy(*group_cols).agg(
        F.max("n").alias("n"),
        *(percentile(p).alias(name) for name, p in percentiles.items()),
    )
