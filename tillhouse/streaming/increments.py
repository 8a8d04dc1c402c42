"""Exactly-once commits of streaming micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.incremental import count_staged_appends
from tillhouse.sources.compaction import compact
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import Change, Layout, Warehouse

INCREMENTS_PER_COMPACTION = 8

_FEEDS_BY_RAW_TABLE = {feed.raw_table: feed for feed in FEEDS}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], Iterable[Change]],
    tables_to_compact: Mapping[str, Layout],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits the changes ``write_batch`` returns for each micro-batch and its ID.

    With an ``interval`` such as "5 minutes" the query keeps running; without one it stops after processing all
    available data. Spark replays an interrupted micro-batch on restart. Each batch ID is committed with its
    changes, so a batch that was already committed is not applied again.

    Small files in ``tables_to_compact`` are compacted every few batches, so that neither the number of files read
    per batch nor the commit metadata grows over the life of the stream. Raw files that are already staged are
    excluded from compaction.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        last_batch_id = warehouse.progress(name)
        if last_batch_id is None or batch_id > last_batch_id:
            warehouse.commit(
                *write_batch(batch_df, batch_id), progress={name: batch_id}
            )
            if (batch_id + 1) % INCREMENTS_PER_COMPACTION == 0:
                for table, layout in tables_to_compact.items():
                    staged_count = (
                        count_staged_appends(warehouse, _FEEDS_BY_RAW_TABLE[table])
                        if table in _FEEDS_BY_RAW_TABLE
                        else 0
                    )
                    compact(warehouse, table, layout, staged_count)
        elif batch_id == last_batch_id:
            # Spark saves aggregation state only when the batch's rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {name} is at increment {batch_id}, its tables at {last_batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_checkpoints/{name}"
    ).start()
