"""Recommend products a customer hasn't bought yet, based on popularity overall and in the ranges they buy from.

A range is a brand's products in one subcategory. A product's score blends its share of all buyers with its share
of its range's buyers, weighted by the fraction of the customer's purchases that fall in that range.

Candidate generation avoids a cross join of customers and products. Each range, and the full catalogue, is a product
group (the ``shelf`` column), ranked by buyer count and split into pages. A customer's top products must be among the
highest-ranked unpurchased ones in a group they buy from, so the candidates per group are limited to the number of
products they have bought there plus the number of recommendations requested.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import to_date_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import top_n_per_key
from tillhouse.operators.running import with_global_position
from tillhouse.plans.star import Star
from tillhouse.session import materialize

# ID of the group that contains all products. Range group IDs are odd, so they cannot collide with it.
_CATALOGUE_GROUP_ID = "0L"
# A customer's purchases within a page are stored as a single integer bitmask.
_PAGE_SIZE = 32

CANDIDATES_PER_TASK = 1_000_000


def recommend(
    star: Star, before: date, count: int = 10, taste: float = 0.25
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, using only sales prior to ``before``.

    Customers and products with no sales in that period are excluded. ``taste`` is the weight of the customer's range
    affinity; at 0 everyone gets the best sellers. Tune it on the last six months of the history, never on the sales
    used to evaluate the recommendations.
    """
    history = star.sales.filter(F.col("date_key") < to_date_key(before))
    purchases = materialize(
        history.groupBy("customer_id", "product_id").agg(F.count("*").alias("lines")),
        "purchases",
    )
    purchase_count = purchases.count()
    ranked_products = materialize(
        _rank_products(purchases, purchase_count, star.products), "shelves"
    )
    pages = ranked_products.groupBy("shelf", "page")
    pages = pages.agg(
        F.collect_list(
            F.struct("product_id", "place", "bit", "share", "shelf_share")
        ).alias("products")
    )

    score = (1 - taste) * F.col("share") + taste * F.col("interest") * F.col(
        "shelf_share"
    )
    candidates = (
        lookup(
            _select_candidate_pages(purchases, ranked_products, count),
            pages,
            ["shelf", "page"],
        )
        .selectExpr("customer_id", "depth", "interest", "owned", "inline(products)")
        .filter("place < depth AND (ifnull(owned, 0) & bit) = 0")
        .select("customer_id", "product_id", score.alias("score"))
    )
    # Each page explodes into many candidates, so size the ranking partitions by the estimated candidate count.
    num_partitions = max(
        purchase_count * count // CANDIDATES_PER_TASK + 1,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = candidates.repartition(num_partitions, "customer_id")
    # A product can be a candidate from both its range and the catalogue; deduplicate by keeping the higher score.
    rank_order = [F.desc("score"), F.asc("product_id")]
    shortlist = top_n_per_key(candidates, ["customer_id"], rank_order, 2 * count)
    shortlist = shortlist.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    recommendations = top_n_per_key(shortlist, ["customer_id"], rank_order, count)
    return recommendations.select("customer_id", "position", "product_id")


def _rank_products(
    purchases: DataFrame, purchase_count: int, products: DataFrame
) -> DataFrame:
    """Rank each sold product by buyer count within both its range and the catalogue.

    Each row holds the zero-based rank (``place``), the ``page`` and ``bit``, and the product's buyer shares.
    """
    ranges = products.selectExpr(
        "product_id", "xxhash64(category, subcategory, brand) | 1 AS own_range"
    )
    popularity = lookup(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")),
        ranges,
        "product_id",
    )
    members = popularity.selectExpr(
        "product_id",
        "buyers",
        f"explode(array({_CATALOGUE_GROUP_ID}, own_range)) AS shelf",
    )
    ranked = with_global_position(
        members, [F.asc("shelf"), F.desc("buyers"), F.asc("product_id")]
    )
    group_stats = ranked.groupBy("shelf").agg(
        F.min("position").alias("start"), F.sum("buyers").alias("shelf_buyers")
    )
    return lookup(ranked, group_stats, "shelf").selectExpr(
        "product_id",
        "shelf",
        "position - start AS place",
        f"(position - start) div {_PAGE_SIZE} AS page",
        f"shiftleft(1L, int((position - start) % {_PAGE_SIZE})) AS bit",
        f"buyers / {purchase_count or 1} AS share",
        "buyers / shelf_buyers AS shelf_share",
    )


def _select_candidate_pages(
    purchases: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Return the pages that cover the top ``depth`` products of each group a customer has bought from.

    ``interest`` is the customer's affinity for the group, and ``owned`` is the bitmask of their purchases on the page.
    """
    positions = ranked.groupBy("product_id").agg(
        F.collect_list(F.struct("shelf", "page", "bit")).alias("places")
    )
    paged = lookup(purchases, positions, "product_id").selectExpr(
        "customer_id", "lines", "inline(places)"
    )
    page_keys = ["customer_id", "shelf", "page"]
    owned_masks = paged.groupBy(page_keys).agg(F.bit_or("bit").alias("owned"))
    group_totals = paged.groupBy("customer_id", "shelf").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("bought")
    )
    pages = group_totals.selectExpr(
        "*", f"explode(sequence(0, (bought + {count - 1}) div {_PAGE_SIZE})) AS page"
    )
    customer_totals = purchases.groupBy("customer_id").agg(
        F.sum("lines").alias("all_lines")
    )
    affinity = f"if(shelf = {_CATALOGUE_GROUP_ID}, 0, lines / all_lines) AS interest"
    pages = lookup(
        pages.join(owned_masks, page_keys, "left"), customer_totals, "customer_id"
    )
    return pages.selectExpr(*page_keys, f"bought + {count} AS depth", affinity, "owned")
