"""Type 2 slowly changing dimensions (SCD2), which keep every version of a row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.merge import INSERTED, UPDATED
from tillhouse.operators.rows import deduplicate_by_rank

SCD2_COLUMNS = ("version", "effective_from", "effective_to", "is_current")


def create_initial_versions(source: DataFrame, effective_date: date) -> DataFrame:
    """Add the SCD2 columns that mark each source row as version 1, current from ``effective_date``."""
    scd2_values = (F.lit(1), F.lit(effective_date), F.lit(None).cast("date"), F.lit(1))
    return source.withColumns(dict(zip(SCD2_COLUMNS, scd2_values)))


def compute_scd2_changes(
    current: DataFrame, source: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Compute the changes to the ``current`` versions on ``run_date``, as ``old`` row, ``new`` row and ``action``.

    The source must have one row per key, with a ``record_hash``. A current version whose hash differs is expired on
    the previous day, and a new version is inserted for every new or changed key. Keys missing from the source stay
    current, and a second change on the same day leaves a version with ``effective_to`` before ``effective_from``.
    """
    incoming = create_initial_versions(source, run_date)
    joined = incoming.selectExpr(key, "struct(*) AS new").join(
        current.selectExpr(key, "struct(*) AS old"), key, "left"
    )
    expired = F.struct(*(f"old.{name}" for name in incoming.columns))
    expired = expired.withField(
        "effective_to", F.lit(run_date - timedelta(days=1))
    ).withField("is_current", F.lit(0))
    next_version = F.col("new").withField(
        "version", F.coalesce(F.col("old.version") + 1, F.lit(1))
    )
    actions = F.when(F.isnull("old"), F.lit([INSERTED])).otherwise(
        F.lit([UPDATED, INSERTED])
    )
    changed = joined.filter(
        "old.record_hash IS DISTINCT FROM new.record_hash"
    ).withColumn("action", F.explode(actions))
    is_update = F.col("action") == UPDATED
    new_row = F.when(is_update, expired).otherwise(next_version)
    return changed.select(
        F.when(is_update, F.col("old")).alias("old"), new_row.alias("new"), "action"
    )


def backfill_history(
    records: DataFrame, key: str, date_col: str, rank: Sequence[str]
) -> DataFrame:
    """Backfill, in a single pass, the SCD2 versions that a run at the end of each day would have produced.

    ``records`` holds every row with its ``record_hash`` and its arrival date in ``date_col``. A key's state on a
    given day is the row with the highest ``rank`` so far. Rows are first deduplicated to one per key and day, so
    each window partition is bounded by the number of days.
    """
    attributes = [
        *rank,
        *(name for name in records.columns if name not in {key, date_col, *rank}),
    ]
    window = Window.partitionBy(key).orderBy(date_col)
    daily_states = deduplicate_by_rank(records, [key, date_col], rank).select(
        key, date_col, F.max(F.struct(*attributes)).over(window).alias("state")
    )
    changes = daily_states.withColumn(
        "previous_hash", F.lag("state.record_hash").over(window)
    ).filter("previous_hash IS DISTINCT FROM state.record_hash")
    next_change_date = F.lead(date_col).over(window)
    return changes.select(
        key,
        "state.*",
        F.row_number().over(window).alias("version"),
        F.col(date_col).alias("effective_from"),
        F.date_sub(next_change_date, 1).alias("effective_to"),
        next_change_date.isNull().cast("int").alias("is_current"),
    )
