"""Exact co-occurrence counts for frequent item pairs in baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import top_n_per_key
from tillhouse.session import materialize


def frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    block_size: int = 128,
    giant_size: int = 1024,
) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` that co-occur in at least ``min_count`` baskets, with the count as ``shared``.

    ``basket_items`` has one row per ``basket`` and ``item``. Three optimizations limit the cost of pair generation:

    * Items in fewer than ``min_count`` baskets cannot be part of a frequent pair and are pruned.
    * Each item is excluded from its ``min_count`` - 1 largest baskets among those above ``giant_size``. The
      smallest basket that a frequent pair shares still contains both items, so the pair is found there, and
      the excluded baskets are added back with a join. A catch-all basket therefore takes linear time.
    * The rest of each basket is split into blocks of about ``block_size`` items, processed at most two at a time.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_count)
        .select("item")
    )
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    pruned = materialize(
        lookup(
            lookup(basket_items, frequent_items, "item", "left_semi"),
            basket_sizes,
            "basket",
            "inner",
        ),
        "baskets",
    )

    large_basket_items = pruned.filter(F.col("size") > giant_size)
    if large_basket_items.isEmpty():
        return _count_pairs_by_block(pruned, block_size).filter(
            F.col("shared") >= min_count
        )

    excluded = top_n_per_key(
        large_basket_items, ["item"], [F.desc("size"), F.asc("basket")], min_count - 1
    )
    excluded = materialize(excluded.select("basket", "item"), "taken-out")
    remaining = pruned.join(excluded, ["basket", "item"], "left_anti").drop("size")
    remaining = lookup(
        remaining,
        remaining.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
        "inner",
    )
    pair_counts = materialize(_count_pairs_by_block(remaining, block_size), "pairs")
    all_counts = pair_counts.unionByName(
        _count_excluded_baskets(pair_counts, excluded, large_basket_items)
    )
    return (
        all_counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_count)
    )


def _count_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    blocks = (
        basket_items.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy("basket", "blocks", F.expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    within_block_pairs = blocks.selectExpr(
        "items", "posexplode(items) AS (place, a)"
    ).selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
    earlier_block_sql = "explode(sequence(0, block - 1)) AS block"
    later_blocks = blocks.filter("block > 0").selectExpr(
        "basket", earlier_block_sql, "items AS others"
    )
    cross_block_pairs = (
        later_blocks.join(blocks.filter("blocks > 1"), ["basket", "block"])
        .selectExpr("explode(items) AS item", "others")
        .selectExpr("item", "explode(others) AS other")
        .selectExpr("least(item, other) AS a", "greatest(item, other) AS b")
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _count_excluded_baskets(
    pairs: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """For each pair, count the baskets that contain both items but from which at least one was excluded."""

    def find_excluded_baskets(item_col: str, other_col: str) -> DataFrame:
        candidates = pairs.join(
            excluded.withColumnRenamed("item", item_col), item_col
        ).select("a", "b", "basket")
        return candidates.join(
            large_basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )

    baskets = find_excluded_baskets("a", "b").unionByName(
        find_excluded_baskets("b", "a")
    )
    return baskets.groupBy("a", "b").agg(F.count_distinct("basket").alias("shared"))
