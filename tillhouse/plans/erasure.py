"""Erase customer PII (names and contact details) from every storage layer while preserving sales figures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import record_hash
from tillhouse.functions.rules import is_valid_email
from tillhouse.operators.key_sets import KeySet
from tillhouse.plans.audit import LoadResult, audited_run
from tillhouse.plans.dimensions import DIM_CUSTOMER
from tillhouse.plans.ingestion import QUARANTINE
from tillhouse.plans.raw_compaction import archive_table
from tillhouse.plans.rollback import withdrawn_table
from tillhouse.plans.staging import REJECTS, REJECTS_LAYOUT, clean_table
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, RawLayer
from tillhouse.sources.warehouse import (
    FILE_PATH_COLUMN,
    DEFAULT_LAYOUT,
    Layout,
    Warehouse,
)

ERASED_EMAIL = "erased@erased.example"

_REDACTED_COLUMNS = ("first_name", "last_name", "phone")


def find_expired_customers(raw_layer: RawLayer, cutoff: date) -> DataFrame:
    """Return each ``customer_id`` with no update or order on or after the cutoff, counting invalid and superseded rows."""
    updates = CUSTOMERS.typed(raw_layer(CUSTOMERS)).selectExpr(
        "customer_id", "date(updated_at) AS day"
    )
    activity = updates.union(
        ORDERS.typed(raw_layer(ORDERS)).select("customer_id", "order_date")
    ).dropna(subset="customer_id")
    last_activity = activity.groupBy("customer_id").agg(F.max("day").alias("day"))
    return last_activity.filter(
        F.isnull("day") | (F.col("day") < F.lit(cutoff))
    ).select("customer_id")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Null out the names and phone and mask the email of each ``customer_id`` in every table that stores them.

    Valid emails become a valid placeholder and all others become null, so validation results are unchanged.
    Record hashes are recomputed. No rows are added, removed or merged, and dimension versions keep their keys, so
    fact tables need no update. Row counts are audited per table. Unreadable quarantined files cannot be attributed
    to a customer.

    Replaced files are deleted only if this warehouse instance wrote them. **The returned paths may still contain
    the erased values.** The caller must delete them, along with any attached dataset and delivered source files.
    """
    ids = KeySet.of(customers, "customer_id")
    customer_id_col = F.col("customer_id")
    raw_tables = (
        CUSTOMERS.raw_table,
        archive_table(CUSTOMERS),
        withdrawn_table(CUSTOMERS),
    )
    rejected_id_col = F.when(
        F.col("source_table") == CUSTOMERS.audit_name, F.col("record_key")
    )
    is_customer_source = F.col("source_system") == CUSTOMERS.source_system
    erasure_specs = {
        **dict.fromkeys(
            raw_tables, (customer_id_col, _redact_raw_rows, DEFAULT_LAYOUT)
        ),
        CUSTOMERS.clean_table: (
            customer_id_col,
            _redact_pii,
            clean_table(CUSTOMERS).layout,
        ),
        DIM_CUSTOMER.table: (
            customer_id_col,
            _redact_versions,
            DIM_CUSTOMER.stored.layout,
        ),
        REJECTS: (
            rejected_id_col,
            partial(_redact_json_columns, columns=("record_payload", "raw_record")),
            REJECTS_LAYOUT,
        ),
        QUARANTINE: (
            F.when(is_customer_source, F.get_json_object("payload", "$.customer_id")),
            partial(_redact_json_columns, columns=("payload",)),
            DEFAULT_LAYOUT,
        ),
    }
    tables = [table for table in erasure_specs if warehouse.has(table)]
    with audited_run(warehouse, "erase") as run:
        steps = (
            partial(
                run.do,
                table,
                partial(
                    _erase_from_table, warehouse, ids, table, *erasure_specs[table]
                ),
            )
            for table in tables
        )
        run_concurrently(warehouse.spark, *steps)
    for table in tables:
        warehouse.discard_own_unlisted(table)
    return warehouse.unlisted_paths(tables)


def _erase_from_table(
    warehouse: Warehouse,
    ids: KeySet,
    table: str,
    customer_id_col: Column,
    erased: Callable[[DataFrame], DataFrame],
    layout: Layout,
) -> LoadResult:
    """Rewrite only the files in which redaction changes a row, so repeating an erasure is a no-op."""
    columns = warehouse.read(table).columns
    matched_rows = ids.among(
        warehouse.read(table, with_file=True).withColumn("customer_id", customer_id_col)
    )
    changed_rows = erased(matched_rows.withColumn("before", F.struct(*columns))).filter(
        F.col("before") != F.struct(*columns)
    )
    row_count, files = changed_rows.agg(
        F.count("*"), F.collect_set(FILE_PATH_COLUMN)
    ).first()

    def redact_matching_rows(rows: DataFrame) -> DataFrame:
        keyed_rows = rows.withColumn("customer_id", customer_id_col)
        return (
            erased(ids.among(keyed_rows))
            .unionByName(ids.outside(keyed_rows))
            .select(columns)
        )

    changes = (
        [warehouse.rewrite(table, files, redact_matching_rows, layout)]
        if row_count
        else []
    )
    return LoadResult(changes, row_count, Counter(rows_updated=row_count))


def _email_placeholder(email: Column) -> Column:
    return F.when(is_valid_email(email), ERASED_EMAIL)


def _redact_pii(rows: DataFrame) -> DataFrame:
    null_columns = dict.fromkeys(_REDACTED_COLUMNS, F.lit(None).cast("string"))
    return rows.withColumns(
        null_columns | {"email": _email_placeholder(F.col("email"))}
    )


def _redact_raw_rows(rows: DataFrame) -> DataFrame:
    if "record_hash" not in rows.columns:
        return _redact_pii(rows)
    return _redact_pii(rows).withColumn(
        "record_hash",
        F.when(F.isnotnull("record_hash"), record_hash(CUSTOMERS.columns)),
    )


def _redact_versions(rows: DataFrame) -> DataFrame:
    return _redact_pii(rows).withColumn(
        "record_hash", DIM_CUSTOMER.change_hash(DIM_CUSTOMER.tracked)
    )


def _redact_json_columns(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    def redact_field(name: Column, value: Column) -> Column:
        return F.when(name == "email", _email_placeholder(value)).when(
            ~name.isin(*_REDACTED_COLUMNS), value
        )

    redacted_maps = {
        column: F.transform_values(
            F.from_json(column, "map<string, string>"), redact_field
        )
        for column in columns
    }
    return rows.withColumns(
        {column: F.to_json(fields) for column, fields in redacted_maps.items()}
    )
