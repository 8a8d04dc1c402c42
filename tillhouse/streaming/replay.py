"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.rows import union_by_name
from tillhouse.session import run_concurrently, new_scratch_path


def replay(
    tables: Sequence[DataFrame],
    time_col: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows through ``start_query`` in batches ordered by ``time_col``, with one input stream per table.

    The history is split into ``num_batches`` equal time ranges. The query stops after each batch and resumes from
    its checkpoint once the next has been written.
    """
    spark = tables[0].sparkSession
    day_expr = f"unix_date(date({time_col}))"
    min_day, max_day = (
        union_by_name(df.select(time_col) for df in tables)
        .selectExpr(f"min({day_expr})", f"max({day_expr})")
        .first()
    )
    batch_expr = (
        "0"
        if min_day is None
        else f"({day_expr} - ({min_day})) * {num_batches} div {max_day - min_day + 1}"
    )
    tables_by_path = {new_scratch_path(spark, "inbox"): df for df in tables}

    def write_input_batch(path: str, batch_index: int) -> None:
        tables_by_path[path].filter(f"{batch_expr} = {batch_index}").write.parquet(
            path, "append"
        )

    for batch_index in range(num_batches):
        run_concurrently(
            spark,
            *(partial(write_input_batch, path, batch_index) for path in tables_by_path),
        )
        streams = (
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in tables_by_path.items()
        )
        start_query(*streams).awaitTermination()
