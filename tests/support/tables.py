"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.plain_sql import build_sql_query
from tillhouse.sources.feeds import FEEDS, Feed

Record = Mapping[str, object]

LANDING_FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "source_system": pa.string(),
        "source_file": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "content": pa.string(),
    }
)


def raw_table(feed: Feed, rows: Iterable[Record]) -> pa.Table:
    """Build a raw Arrow table. Omitted business columns are null, and omitted lineage columns get defaults."""
    lineage = {
        "source_file": "test",
        "source_system": feed.source_system,
        "ingestion_timestamp": datetime(2026, 1, 1),
        "batch_id": "test",
    }
    arrow_types = {
        name: pa.string() if dtype == "string" else pa.timestamp("us")
        for name, dtype in feed.raw_columns.items()
    }
    return pa.Table.from_pylist(
        [{**lineage, **row} for row in rows], pa.schema(arrow_types)
    )


def create_raw_df(spark: SparkSession, feed: Feed, *rows: Record) -> DataFrame:
    return spark.createDataFrame(raw_table(feed, rows), feed.raw_schema)


def write_tables(
    folder: Path,
    rows_by_feed: Mapping[Feed, Iterable[Record]],
    landing_files: Sequence[Record] = (),
) -> str:
    """Write the input tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            raw_table(feed, rows_by_feed.get(feed, ())),
            folder / f"{feed.raw_table}.parquet",
        )
    pq.write_table(
        pa.Table.from_pylist(list(landing_files), LANDING_FILES_SCHEMA),
        folder / "landing_files.parquet",
    )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in FEEDS:
            connection.execute(
                f"CREATE VIEW {feed.raw_table} AS FROM '{data_dir}/{feed.raw_table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_query(query_name))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared to ten significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, Mapping):
            return tuple((name, normalize(value[name])) for name in sorted(value))
        return f"{value:.10g}" if isinstance(value, float) else value

    actual = Counter(map(normalize, actual))
    expected = Counter(map(normalize, expected))
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and order, and the same rows."""
    actual_columns, expected_columns = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns}, expected {expected_columns}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
