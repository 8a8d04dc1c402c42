"""File layout of the sales fact table, and the selective queries it optimizes.

Yearly partitions enable partition pruning by date. Within a partition, each file covers a narrow range of stores
and dates, so Parquet min/max statistics skip other stores and days, and a large store is spread across many files.
Bloom filters skip row groups that do not contain a given customer or product.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import to_date_key
from tillhouse.functions.measures import total
from tillhouse.operators.running import with_global_position
from tillhouse.plans.audit import RowCountError
from tillhouse.plans.facts import FACT_SALES, derived_amount_exprs
from tillhouse.session import materialize
from tillhouse.sources.warehouse import FILE_PATH_COLUMN, Layout, Warehouse

SALES_LAYOUT = Layout(
    "date_range",
    sort_by=("store_id", "date_key", "order_item_id"),
    bloom_filters=("customer_id", "product_id"),
)
LOOKUPS = ("store", "customer", "product")

# Inclusive upper bound of each partition. The first has no lower bound, so it also holds all earlier years.
DATE_RANGES = {
    **{f"p_{year}": date(year, 12, 31) for year in range(2023, 2028)},
    "p_future": date.max,
}


def with_date_range(sales: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN date_key <= {to_date_key(end)} THEN '{name}'"
        for name, end in DATE_RANGES.items()
    )
    return sales.withColumn("date_range", F.expr(f"CASE {cases} END"))


def _ranges_between(first: date, last: date) -> list[str]:
    partitions = []
    for name, end in DATE_RANGES.items():
        if end >= first:
            partitions.append(name)
        if end >= last:
            break
    return partitions


def find_sales(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    **ids: str | int,
) -> DataFrame:
    """Read sales from ``first`` to ``last`` inclusive, filtered by ids such as ``store_id="STORE0005"``."""
    sales = warehouse.read(FACT_SALES).filter(
        F.col("date_key").between(to_date_key(first), to_date_key(last))
    )
    if "date_range" in sales.columns:
        sales = sales.filter(F.col("date_range").isin(_ranges_between(first, last)))
    for column, value in ids.items():
        sales = sales.filter(F.col(column) == value)
    return sales


def sales_total(sales: DataFrame) -> DataFrame:
    """Return a single row with the line count and total net amount."""
    return sales.agg(*_totals())


def cluster_sales(warehouse: Warehouse, rows_per_file: int | None = None) -> None:
    """Rewrite the sales fact table using ``SALES_LAYOUT``, committing only if the row count is unchanged.

    Smaller files improve data skipping. Without ``rows_per_file``, the shuffle partitions determine file size.
    """
    existing = warehouse.read(FACT_SALES)
    layout = replace(SALES_LAYOUT, rows_per_file=rows_per_file)
    change = warehouse.overwrite(
        FACT_SALES, _apply_layout(with_date_range(existing), layout), layout
    )
    if change.row_count != (expected := existing.count()):
        raise RowCountError(
            f"{FACT_SALES}: copied {change.row_count} of {expected} rows"
        )
    warehouse.commit(replace(change, same_rows=True))


def _apply_layout(sales: DataFrame, layout: Layout) -> DataFrame:
    """Apply a layout without changing the data. Amounts are shuffled only for rows where they can't be recomputed."""
    if not (amounts := derived_amount_exprs(sales)):
        return layout.arrange(sales)
    stored = F.struct(*amounts)
    derived = F.struct(*(F.expr(sql).alias(name) for name, sql in amounts.items()))
    narrow_df = sales.withColumn(
        "amounts", F.when(~stored.eqNullSafe(derived), stored)
    ).drop(*amounts)
    clustered_df = layout.arrange(narrow_df).withColumn(
        "amounts", F.coalesce("amounts", derived)
    )
    return clustered_df.select("*", "amounts.*").select(sales.columns)


def lookup_costs(warehouse: Warehouse) -> DataFrame:
    """Return the line count, net amount and lookup cost (``rows_scanned``) of each store, customer and product.

    ``rows_scanned`` counts the rows in all files whose min/max range contains the id. It ignores further skipping by
    Bloom filters and page statistics. A single running sum over the ids and file bounds computes all costs.
    """
    ids = ", ".join(f"'{dimension}', {dimension}_id" for dimension in LOOKUPS)
    sales = warehouse.read(FACT_SALES, with_file=True)
    lines = sales.selectExpr(
        FILE_PATH_COLUMN,
        "net_amount",
        f"stack({len(LOOKUPS)}, {ids}) AS (lookup, lookup_id)",
    )
    file_stats = lines.groupBy(FILE_PATH_COLUMN, "lookup").agg(
        F.min("lookup_id").alias("least"),
        F.max("lookup_id").alias("greatest"),
        F.count("*").alias("size"),
    )
    bounds = file_stats.selectExpr(
        "lookup",
        "stack(2, least, -1, size, greatest, 1, -size) AS (lookup_id, side, step)",
    )
    totals = (
        lines.groupBy("lookup", "lookup_id")
        .agg(*_totals())
        .selectExpr("*", "0 AS side", "0L AS step")
    )
    events = materialize(totals.unionByName(bounds, allowMissingColumns=True), "events")
    running_sums = with_global_position(
        events, [F.col("lookup"), F.col("lookup_id"), F.col("side")], summing="step"
    )
    return running_sums.filter("side = 0").selectExpr(
        *totals.columns[:-2], "running_sum AS rows_scanned"
    )


def _totals() -> list[Column]:
    return [F.count("*").alias("line_count"), total("net_amount").alias("net_amount")]


def date_range_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date bounds and net amount of each sales partition, including empty partitions."""
    partitions = warehouse.spark.tvf.explode(F.lit(list(DATE_RANGES))).toDF(
        "date_range"
    )
    sales = warehouse.read(FACT_SALES).unionByName(partitions, allowMissingColumns=True)
    return sales.groupBy(F.col("date_range").alias("partition_name")).agg(
        F.count("sales_key").alias("row_count"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        total("net_amount").alias("net_amount"),
    )
