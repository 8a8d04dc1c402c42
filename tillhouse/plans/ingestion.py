"""Ingestion of delivered files into the append-only raw layer.

Each delivery time is one batch. Feeds with an update timestamp load incrementally from the watermark set by
earlier batches; the others load in full. A run processes any number of deliveries in one pass, so a backfill
after an outage takes no more Spark jobs than a single nightly load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.hashing import json_object, record_hash
from tillhouse.functions.values import (
    utc_now,
    timestamp_ntz_literal,
    parse_time_to_second,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import LoadResult, RowCountError, Run, audited_run
from tillhouse.plans.watermarks import (
    WATERMARKS,
    get_max_watermark,
    is_new,
    read_watermark,
    write_watermark,
)
from tillhouse.session import cached, materialize, run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed, raw_path
from tillhouse.sources.landing import FILE_COLUMNS, filter_by_feeds, parse
from tillhouse.sources.warehouse import Warehouse

EXTRACT_LOG = "extract_log"
QUARANTINE = "landing_quarantine"

IS_RECORD = "position IS NOT NULL AND unreadable_text IS NULL"

_LOGGED_COUNTS = (
    "records_read",
    "rows_loaded",
    "rows_skipped",
    "rows_quarantined",
    "files_quarantined",
)


@dataclass(frozen=True)
class Deliveries:
    """The input files of a run and the batch id for each delivery time."""

    files: DataFrame
    run_batch_id: str
    batch_id: Column

    @classmethod
    def of(cls, files: DataFrame, run_batch_id: str) -> Deliveries:
        """Use the run's batch id, suffixed with the delivery time if the run has multiple deliveries."""
        has_multiple_deliveries = files.agg(
            F.expr("min(delivered_at) < max(delivered_at)")
        ).first()[0]
        suffix = (
            [F.expr("concat('@', replace(string(delivered_at), ' ', 'T'))")]
            if has_multiple_deliveries
            else []
        )
        return cls(files, run_batch_id, F.concat(F.lit(run_batch_id), *suffix))


def attach_raw_layer(
    warehouse: Warehouse, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Register one existing Parquet dataset per raw table. The datasets are not copied and must not change."""
    if existing_tables := [
        feed.raw_table for feed in feeds if warehouse.has(feed.raw_table)
    ]:
        raise ValueError(f"the warehouse already has {', '.join(existing_tables)}")
    warehouse.commit(
        *(
            warehouse.attach(f.raw_table, raw_path(data_dir, f), f.raw_columns)
            for f in feeds
        )
    )


def ingest(
    warehouse: Warehouse,
    files: DataFrame,
    batch_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    cap_watermarks: bool = False,
) -> DataFrame:
    """Load the files of the given feeds and return the counts from :func:`extract_counts`.

    Rerunning a batch id is idempotent and resumes any unfinished steps. ``cap_watermarks`` caps each watermark at
    its delivery time, so that a future-dated record cannot cause later records to be skipped.
    """
    with audited_run(warehouse, "ingest", batch_id) as run:
        run_ingestion_steps(run, files, feeds, cap_watermarks)
    return extract_counts(warehouse, run.batch_id)


def run_ingestion_steps(
    run: Run,
    files: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    cap_watermarks: bool = False,
) -> None:
    """Load the feeds concurrently. A feed's watermark advances only after its rows are committed."""
    warehouse = run.warehouse
    deliveries = Deliveries.of(filter_by_feeds(files), run.batch_id)

    def run_feed_steps(feed: Feed) -> None:
        run.step(
            feed.raw_table,
            partial(_load_feed, warehouse, deliveries, feed, cap_watermarks),
        )
        if feed.versioned:
            run.step(
                f"{feed.name}_watermark",
                partial(_advance_watermark, warehouse, run.batch_id, feed),
            )

    run_concurrently(
        warehouse.spark, *(partial(run_feed_steps, feed) for feed in feeds)
    )
    _check_total(
        warehouse,
        [run.loads[feed.raw_table] for feed in feeds if feed.raw_table in run.loads],
    )


def extract_counts(warehouse: Warehouse, run_batch_id: str) -> DataFrame:
    """Return a run's file counts, record counts by outcome and resulting watermark, per delivery and feed."""
    log = warehouse.read(EXTRACT_LOG).filter(F.col("run_batch_id") == run_batch_id)
    return log.withColumn(
        "batch_rows_loaded",
        F.sum("rows_loaded").over(Window.partitionBy("delivered_at")),
    )


def raw_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Project parsed records onto the feed's raw table schema. The records must already have a ``batch_id``."""
    lineage = (
        "source_file",
        "source_system",
        "delivered_at AS ingestion_timestamp",
        "batch_id",
        "file_id",
    )
    df = records.selectExpr(*feed.columns, *lineage)
    return (
        df.withColumn("record_hash", record_hash(feed.columns)) if feed.hashed else df
    )


def to_quarantine_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Build quarantine rows for malformed files, records and update timestamps, with the data needed to resend them."""
    return records.select(
        *FILE_COLUMNS,
        "batch_id",
        F.col("position").cast("bigint"),
        F.when(F.isnull("position"), "unreadable file")
        .when(F.isnull("unreadable_text"), "unreadable updated_at")
        .otherwise("unreadable record")
        .alias("reason"),
        F.coalesce("unreadable_text", json_object(feed.columns)).alias("payload"),
        timestamp_ntz_literal(utc_now()).alias("quarantined_at"),
    )


def _load_feed(
    warehouse: Warehouse, deliveries: Deliveries, feed: Feed, cap_watermark: bool
) -> LoadResult:
    with cached(parse(deliveries.files, feed)) as records:
        # Add a placeholder row per file of any feed, so this feed gets a log row even for deliveries it is absent from.
        df = records.unionByName(
            deliveries.files.select("delivered_at"), allowMissingColumns=True
        )
        df = df.withColumns(
            {
                "source_system": F.lit(feed.source_system),
                "batch_id": deliveries.batch_id,
            }
        )
        if feed.versioned:
            df = _apply_watermark(df, read_watermark(warehouse, feed), cap_watermark)
        else:
            df = df.withColumns(
                {"is_new": F.lit(True), "watermark": timestamp_ntz_literal(None)}
            )

        new_rows = raw_rows(df.filter("position IS NOT NULL AND is_new"), feed)
        malformed = df.filter(
            "unreadable_text IS NOT NULL OR position IS NOT NULL AND is_new IS NULL"
        )
        log_metrics = {
            "deliveries": F.collect_list(F.struct("batch_id", *_LOGGED_COUNTS))
        }
        writes = [
            partial(warehouse.append, feed.raw_table, new_rows),
            partial(
                warehouse.append,
                EXTRACT_LOG,
                _build_extract_log_rows(df, deliveries.run_batch_id),
                measures=log_metrics,
            ),
        ]
        if feed.versioned or feed.file_format == "json":
            quarantine_metrics = {"records": F.count("position")}
            writes.append(
                partial(
                    warehouse.append,
                    QUARANTINE,
                    to_quarantine_rows(malformed, feed),
                    measures=quarantine_metrics,
                )
            )
        raw, log, *quarantine = run_concurrently(warehouse.spark, *writes)

    log_entries = log.measures["deliveries"]
    _check_counts(
        feed.raw_table,
        log_entries,
        raw.row_count,
        sum(change.measures["records"] for change in quarantine),
    )
    counts_by_batch = {
        delivery.batch_id: Counter(
            rows_extracted=delivery.records_read,
            rows_inserted=delivery.rows_loaded,
            rows_rejected=delivery.rows_quarantined + delivery.files_quarantined,
        )
        for delivery in log_entries
    }
    return LoadResult(
        [raw, log, *quarantine],
        raw.row_count,
        sum(counts_by_batch.values(), Counter()),
        counts_by_batch,
    )


def _check_counts(
    label: str, log_entries: Sequence[Row], loaded: int, quarantined: int
) -> None:
    """Raise ``RowCountError`` unless the loaded, skipped and quarantined counts add up to the records read."""
    read, skipped = (
        sum(delivery[name] for delivery in log_entries)
        for name in ("records_read", "rows_skipped")
    )
    if read != loaded + skipped + quarantined:
        breakdown = f"loaded {loaded}, skipped {skipped} and quarantined {quarantined}"
        raise RowCountError(f"{label}: read {read} records, but {breakdown}")


def _check_total(warehouse: Warehouse, results: Sequence[LoadResult]) -> None:
    """Reconcile the row counts of the committed files with the total records read across all feeds."""
    changes = [change for result in results for change in result.changes]
    if not changes:
        return
    log_entries = [
        delivery
        for change in changes
        for delivery in change.measures.get("deliveries", ())
    ]
    count_exprs = {
        QUARANTINE: ("0 AS loaded", "int(position IS NOT NULL) AS quarantined")
    }
    committed = union_by_name(
        warehouse.preview(change).selectExpr(
            *count_exprs.get(change.table, ("1 AS loaded", "0 AS quarantined"))
        )
        for change in changes
        if change.table != EXTRACT_LOG
    )
    _check_counts(
        "all feeds",
        log_entries,
        *(count or 0 for count in committed.groupBy().sum().first()),
    )


def _apply_watermark(
    df: DataFrame, stored_watermark: datetime | None, cap_watermark: bool
) -> DataFrame:
    """Add the ``is_new`` flag and the ``watermark`` in effect after each row's delivery.

    Skipped records never exceed the watermark, so it can be computed as a running maximum over deliveries.
    """
    updated_at = F.when(
        F.isnull("unreadable_text"), parse_time_to_second(F.col("updated_at"))
    )
    candidate = (
        F.when(updated_at > F.col("delivered_at"), F.col("delivered_at")).otherwise(
            updated_at
        )
        if cap_watermark
        else updated_at
    )
    preceding_window = (
        Window.partitionBy("source_system")
        .orderBy("delivered_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        df.groupBy("source_system", "delivered_at")
        .agg(F.max(candidate).alias("reach"))
        .withColumn(
            "threshold",
            F.greatest(
                timestamp_ntz_literal(stored_watermark),
                F.max("reach").over(preceding_window),
            ),
        )
        .selectExpr(
            "delivered_at", "threshold", "greatest(threshold, reach) AS watermark"
        )
    )
    # Materialize the watermarks so Spark knows their size and can join them without shuffling the records.
    watermarks = materialize(watermarks, "marks")
    return lookup(df, watermarks, "delivered_at").withColumn(
        "is_new", is_new(updated_at, F.col("threshold"))
    )


def _build_extract_log_rows(df: DataFrame, run_batch_id: str) -> DataFrame:
    agg_exprs = (
        "count(DISTINCT file_id) AS files",
        "count_if(position IS NULL AND unreadable_text IS NOT NULL) AS files_quarantined",
        "count(position) AS records_read",
        "count_if(position IS NOT NULL AND is_new) AS rows_loaded",
        "count_if(position IS NOT NULL AND NOT is_new) AS rows_skipped",
        "count_if(position IS NOT NULL AND is_new IS NULL) AS rows_quarantined",
        "max(watermark) AS watermark",
    )
    log = df.groupBy("batch_id", "delivered_at", "source_system").agg(
        *map(F.expr, agg_exprs)
    )
    return log.withColumn("run_batch_id", F.lit(run_batch_id))


def _advance_watermark(
    warehouse: Warehouse, run_batch_id: str, feed: Feed
) -> LoadResult:
    """Save the watermark from the batch's committed extract log, unless a later batch has advanced it further."""
    watermarks = warehouse.read(EXTRACT_LOG).filter(
        F.col("run_batch_id") == run_batch_id
    )
    if warehouse.has(WATERMARKS):
        watermarks = watermarks.unionByName(
            warehouse.read(WATERMARKS), allowMissingColumns=True
        )
    return LoadResult(
        [write_watermark(warehouse, feed, get_max_watermark(watermarks, feed))],
        rows_processed=1,
    )


def find_missing_records(files: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Return distinct delivered records with a valid ``updated_at`` missing from ``raw``, each with its earliest file."""
    first_file = F.expr(
        "min(struct(delivered_at, file_id, source_file, source_system)) AS first_file"
    )
    delivered = (
        parse(files, feed)
        .filter(feed.value("updated_at").isNotNull())
        .groupBy(*feed.columns)
        .agg(first_file, F.count("*").alias("copies"))
        .select(*feed.columns, "first_file.*", "copies")
    )
    delivered = materialize(delivered, "delivered")
    # The raw table is much larger than the deliveries. Prefilter it by their record hashes to avoid a full shuffle.
    digest = F.xxhash64(*feed.columns)
    record_json = json_object(feed.columns)
    digests = KeySet.of(delivered.select(digest.alias("digest")), "digest")
    existing = (
        digests.among(feed.text(raw).withColumn("digest", digest))
        .select(record_json.alias("record"))
        .distinct()
    )
    return (
        delivered.withColumn("record", record_json)
        .join(existing.hint("merge"), "record", "left_anti")
        .drop("record")
    )


def recover_skipped(
    warehouse: Warehouse, files: DataFrame, feed: Feed, batch_id: str | None = None
) -> DataFrame:
    """Backfill the raw table with the deduplicated records that the watermark filtered out, and return them.

    These are late-arriving records, records in the same second as the watermark, and records skipped because of a
    future-dated update. The watermark is unchanged. A rerun under any batch id loads only what is still missing.
    """
    with audited_run(warehouse, "recover", batch_id) as run:
        missing = find_missing_records(
            files, warehouse.read(feed.raw_table), feed
        ).withColumn("batch_id", F.lit(run.batch_id))
        missing = materialize(missing, "lost")
        run.do(
            f"{feed.raw_table}_recovery",
            partial(warehouse.append, feed.raw_table, raw_rows(missing, feed)),
        )
    return missing
