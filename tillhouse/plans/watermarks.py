"""High watermarks for incremental loads: the latest update time seen for each feed, in whole seconds."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import utc_now
from tillhouse.sources.feeds import Feed
from tillhouse.sources.warehouse import Change, Warehouse

WATERMARKS = "etl_watermark"

_SCHEMA = pa.schema(
    {
        "source_system": pa.string(),
        "watermark": pa.timestamp("us"),
        "updated_at": pa.timestamp("us"),
    }
)


def is_new(updated_at: Column, watermark: Column) -> Column:
    """Return whether a record is strictly after the watermark, or no watermark exists. Null if ``updated_at`` is null.

    Records in the same second as the watermark are not considered new, nor are late-arriving older records.
    """
    return F.when(updated_at.isNotNull(), watermark.isNull() | (updated_at > watermark))


def get_max_watermark(df: DataFrame, feed: Feed) -> datetime | None:
    return (
        df.filter(F.col("source_system") == feed.source_system)
        .agg(F.max("watermark"))
        .first()[0]
    )


def read_watermark(warehouse: Warehouse, feed: Feed) -> datetime | None:
    return (
        get_max_watermark(warehouse.read(WATERMARKS), feed)
        if warehouse.has(WATERMARKS)
        else None
    )


def write_watermark(
    warehouse: Warehouse, feed: Feed, watermark: datetime | None
) -> Change:
    """Upsert the feed's row in the watermark table."""
    row = {
        "source_system": feed.source_system,
        "watermark": watermark,
        "updated_at": utc_now(),
    }
    return warehouse.note(
        WATERMARKS, pa.Table.from_pylist([row], _SCHEMA), key=feed.source_system
    )
