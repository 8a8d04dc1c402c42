"""Raw layer compaction: archive the duplicates created by retries, reloads and full extracts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.rows import detect_hot_keys, union_by_name
from tillhouse.plans.audit import LoadResult, RowCountError, audited_run
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.warehouse import Warehouse


def archive_table(feed: Feed) -> str:
    return f"archived_{feed.name}"


def compact_raw_layer(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS, batch_id: str | None = None
) -> None:
    """Deduplicate raw rows on the text of their business columns, keeping the latest ingested and archiving the rest.

    Empty strings are treated as null, and the highest batch id breaks ties on ingestion time. Staging also prefers
    the latest duplicate, so build results are unchanged. Each table is committed atomically with its archive, and only
    if their row counts reconcile. This also compacts small files; the next build rereads the whole table once.
    """
    with audited_run(warehouse, "compact", batch_id) as run:
        steps = (
            partial(
                run.step, archive_table(feed), partial(_compact_feed, warehouse, feed)
            )
            for feed in feeds
        )
        run_concurrently(warehouse.spark, *steps)


def rows_by_batch(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count the ingested, retained and archived rows per raw table and batch."""
    df = union_by_name(
        warehouse.read(table).selectExpr(
            f"'{feed.raw_table}' AS table_name", "batch_id", f"{is_retained} AS kept"
        )
        for feed in feeds
        for table, is_retained in {
            feed.raw_table: True,
            archive_table(feed): False,
        }.items()
    )
    count_exprs = (
        "count(*) AS rows_before",
        "count_if(kept) AS rows_kept",
        "count_if(NOT kept) AS rows_archived",
    )
    return df.groupBy("table_name", "batch_id").agg(*map(F.expr, count_exprs))


def _compact_feed(warehouse: Warehouse, feed: Feed) -> LoadResult:
    raw = warehouse.read(feed.raw_table)
    keyed = raw.withColumn("_key", F.nullif(feed.key, F.lit("")))
    is_hot_key = detect_hot_keys(keyed, "_key")
    sort_columns = dict.fromkeys(["ingestion_timestamp", "batch_id", *raw.columns])
    dedup_keys = [
        "_key",
        *(F.nullif(name, F.lit("")) for name in feed.columns if name != feed.key),
    ]

    # One shuffle yields both retained and archived rows. Only hot keys, too large for one task, need two aggregations.
    row_number = F.row_number().over(
        Window.partitionBy(*dedup_keys).orderBy(*map(F.desc, sort_columns))
    )
    flagged = materialize(
        keyed.filter(~is_hot_key)
        .repartitionByRange("_key")
        .select(*sort_columns, (row_number == 1).alias("stays"))
    )
    retained, duplicates = (
        flagged.filter(condition).select(raw.columns)
        for condition in ("stays", "NOT stays")
    )
    hot_rows = keyed.filter(is_hot_key)
    latest_hot_rows = (
        hot_rows.groupBy(*dedup_keys)
        .agg(F.max(F.struct(*sort_columns)).alias("row"))
        .select("row.*")
        .select(raw.columns)
    )

    compacted = warehouse.overwrite(feed.raw_table, retained.union(latest_hot_rows))
    archived = warehouse.append(
        archive_table(feed),
        duplicates.union(hot_rows.select(raw.columns).exceptAll(latest_hot_rows)),
    )
    if compacted.row_count + archived.row_count != (raw_count := raw.count()):
        raise RowCountError(
            f"{feed.raw_table}: kept {compacted.row_count} and archived {archived.row_count} of {raw_count}"
        )
    return LoadResult(
        [archived, compacted],
        compacted.row_count,
        Counter(rows_deleted=archived.row_count),
    )
