from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support.tables import collect_sorted_rows
from tillhouse.plans.facts import FACT_SALES
from tillhouse.plans.sales_layout import cluster_sales
from tillhouse.sources.warehouse import Layout

AMOUNT_COLUMNS = (
    "unit_price",
    "gross_amount",
    "discount_amount",
    "tax_amount",
    "net_amount",
    "cost_amount",
    "profit_amount",
)


def test_clustering_avoids_shuffling_derived_amounts_and_preserves_mismatches(
    spark, warehouse, monkeypatch
):
    # Synthetic data: the amounts in the last three rows are deliberately inconsistent.
    line_items_df = spark.sql(
        f"""SELECT * FROM VALUES ('I1', 2, 10, 20, 3, 1, 18, 8, 10),
                                 ('I2', 2, 10, 20, NULL, 1, NULL, 8, NULL),
                                 ('I3', 2, 10, 21, 3, 1, 18, 8, 10),
                                 ('I4', 2, 10, NULL, 3, 1, NULL, 8, NULL),
                                 ('I5', 2, 10, 20, 3, 1, 18, NULL, 10)
            AS lines(order_item_id, quantity, {", ".join(AMOUNT_COLUMNS)})"""
    )
    amount_exprs = (
        f"cast({name} AS decimal(14,2)) AS {name}" for name in AMOUNT_COLUMNS
    )
    sales_df = line_items_df.selectExpr(
        "order_item_id",
        "'S1' AS store_id",
        "20250115 AS date_key",
        "quantity",
        *amount_exprs,
    )
    warehouse.commit(warehouse.overwrite(FACT_SALES, sales_df))
    shuffled_columns = set()
    original_arrange = Layout.arrange

    def arrange_spy(layout: Layout, df: DataFrame) -> DataFrame:
        shuffled_columns.update(df.columns)
        return original_arrange(layout, df)

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    cluster_sales(warehouse)
    assert shuffled_columns and not shuffled_columns & {
        "gross_amount",
        "net_amount",
        "profit_amount",
    }
    clustered_df = warehouse.read(FACT_SALES).drop("date_range")
    assert clustered_df.dtypes == sales_df.dtypes and collect_sorted_rows(
        clustered_df
    ) == collect_sorted_rows(sales_df)
