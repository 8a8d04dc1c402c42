"""Check physical plans for the optimizations that the jobs rely on at cluster scale."""

from __future__ import annotations

import re
from datetime import date
from statistics import median
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support.tables import run_reference_sql, collect_sorted_rows
from tillhouse.operators.joins import lookup
from tillhouse.plans import marts
from tillhouse.plans.fact_loads import SALES_TABLE
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.sales_layout import (
    LOOKUPS,
    cluster_sales,
    find_sales,
    lookup_costs,
)
from tillhouse.plans.star import DerivedStar
from tillhouse.queries.facts import (
    fact_sales_clustering,
    populate_dimensions,
    populate_sales_fact,
)
from tillhouse.queries.setting import derive_star_schema
from tillhouse.sources.feeds import ORDER_ITEMS, ORDERS, read_raw

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize("name", marts.MARTS)
def test_mart_plan_avoids_broadcasts_single_partitions_and_python_udfs(
    configure, small_dir, plan_of, name
):
    spark = configure(NO_BROADCAST_CONF)
    plan = plan_of(marts.MARTS[name](derive_star_schema(spark, small_dir)))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Window", plan)


def test_clean_table_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(derive_star_schema(spark, small_dir).clean(ORDERS, "store_id"))
    assert "partial_max" in plan
    assert not re.search(
        "total_amount|created_at|source_file|batch_id|first_name", plan
    )


def test_sales_lookup_prunes_partitions_and_pushes_down_filters(
    spark, small_dir, warehouse, plan_of
):
    star = derive_star_schema(spark, small_dir)
    populate_sales_fact(populate_dimensions(warehouse, star), star)
    sales = find_sales(
        warehouse, date(2025, 3, 1), date(2026, 1, 1), store_id="STORE0005"
    ).select("net_amount")
    plan = plan_of(sales)
    assert re.search(r"PartitionFilters: \[date_range#\d+ IN \(p_2025,p_2026\)\]", plan)
    assert (
        "EqualTo(store_id,STORE0005)" in plan
        and "GreaterThanOrEqual(date_key,20250301)" in plan
    )
    assert (
        "ReadSchema: struct<date_key:int,store_id:string,net_amount:decimal(14,2)>"
        in plan
    )


def test_parquet_statistics_skip_most_row_groups_for_store_lookup(
    configure, medium_dir, warehouse
):
    spark = configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    star = derive_star_schema(spark, medium_dir)
    sales = populate_sales_fact(populate_dimensions(warehouse, star), star).read(
        FACT_SALES
    )
    footers = [
        pq.read_metadata(urlparse(file).path).to_dict() for file in sales.inputFiles()
    ]
    row_groups = [group for footer in footers for group in footer["row_groups"]]

    def count_scanned_rows(entity: str, value: str) -> int:
        stats = (
            {c["path_in_schema"]: c["statistics"] for c in group["columns"]}[
                f"{entity}_id"
            ]
            for group in row_groups
        )
        return sum(
            group["num_rows"]
            for group, stat in zip(row_groups, stats)
            if stat["min"] <= value <= stat["max"]
        )

    costs = collect_sorted_rows(
        lookup_costs(warehouse), "lookup", "lookup_id", "rows_scanned"
    )
    assert costs == [
        (entity, value, count_scanned_rows(entity, value)) for entity, value, _ in costs
    ]
    assert (
        len(row_groups) >= 40
        and count_scanned_rows("store", "STORE0005") < sales.count() / 4
    )
    assert (
        max(group["num_rows"] for group in row_groups)
        < sales.filter("store_id = 'STORE0001'").count() / 4
    )


def test_merge_across_all_files_preserves_clustering(spark, medium_dir, warehouse):
    def get_median_rows_scanned() -> float:
        return median(
            rows
            for (rows,) in collect_sorted_rows(
                lookup_costs(warehouse).filter("lookup = 'store'"), "rows_scanned"
            )
        )

    star = derive_star_schema(spark, medium_dir)
    cluster_sales(
        populate_sales_fact(populate_dimensions(warehouse, star), star),
        rows_per_file=500,
    )
    baseline = get_median_rows_scanned()
    sales = warehouse.read(FACT_SALES).drop("sales_key", "date_range", "loaded_at")
    updates_df = sales.filter("hash(order_item_id) % 50 = 0").selectExpr(
        "* EXCEPT (batch_id)", "'new' AS batch_id"
    )
    SALES_TABLE.merge(warehouse, updates_df).commit_to(warehouse)
    assert (
        get_median_rows_scanned() <= baseline + updates_df.count() < sales.count() / 5
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_clustering_preserves_rows_and_enables_data_skipping_by_store(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    sales = run_reference_sql(data_dir, "sales_rows")
    actual = collect_sorted_rows(fact_sales_clustering(spark, data_dir))
    measures = [([], "count_all"), ("net_amount", "sum")]
    totals = {
        name: sales.group_by(f"{name}_id").aggregate(measures).to_pylist()
        for name in LOOKUPS
    }
    assert [row[:4] for row in actual] == sorted(
        (name, *row.values()) for name in totals for row in totals[name]
    )
    assert all(
        line_count <= rows_scanned <= len(sales)
        for _, _, line_count, _, rows_scanned in actual
    )
    if tables == "medium_dir":
        assert median(row[4] for row in actual if row[0] == "store") < len(sales) / 8


@pytest.mark.parametrize("hot", ["order_id", "product_id"])
def test_sales_fact_uses_skew_join_for_hot_key(configure, medium_dir, plan_of, hot):
    spark = configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    # AQE splits skewed partitions by map output, so the input needs several partitions, as a large table would have.
    items = read_raw(spark, medium_dir, ORDER_ITEMS).repartition(8)
    [(hot_key,)] = collect_sorted_rows(
        derive_star_schema(spark, medium_dir).sales, f"max({hot})"
    )
    items = items.selectExpr(
        f"* EXCEPT ({hot})",
        f"if(pmod(hash(order_item_id), 3) = 0, '{hot_key}', {hot}) AS {hot}",
    )
    star = DerivedStar(
        lambda feed: (
            items if feed is ORDER_ITEMS else read_raw(spark, medium_dir, feed)
        ),
        date.max,
    )
    assert star.sales.collect()
    assert re.search(rf"Join\(skew=true\) \[{hot}#", plan_of(star.sales))


def test_lookup_uses_skew_join_against_aggregated_table(configure, plan_of):
    spark = configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = lookup(
        skewed_df,
        spark.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count(),
        "key",
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
