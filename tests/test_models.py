"""Tests that evaluate the models against simple baselines on held-out months."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.shop import append_raw_rows
from tests.support.tables import run_reference_sql, collect_sorted_rows
from tillhouse.models import forecast, recommendations, repurchase, return_risk
from tillhouse.plans.star import DerivedStar, StoredStar
from tillhouse.queries import models
from tillhouse.queries.setting import TODAY, derive_star_schema
from tillhouse.session import materialize
from tillhouse.sources.feeds import ORDERS

NEW_YEAR = date(2026, 1, 1)
YEAR_END = date(2025, 12, 31)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def without_2026(star: DerivedStar) -> DerivedStar:
    star.sales = star.sales.where("date_key < 20260101")
    return star


@pytest.mark.parametrize(
    "query",
    [
        models.store_sales_forecast,
        models.return_risk_model,
        models.customer_repurchase_model,
        models.customer_behaviour_clusters,
        models.product_recommendations,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_forecast_is_finite_and_ignores_future_sales(spark, odd_dir):
    stars = derive_star_schema(spark, odd_dir), without_2026(
        derive_star_schema(spark, odd_dir)
    )
    with_future, without_future = (
        {
            (store, month): value
            for store, _, month, value, *_ in forecast.store_forecast(
                star, YEAR_END
            ).collect()
        }
        for star in stars
    )
    assert with_future and with_future == pytest.approx(without_future)
    assert all(0 <= value < np.inf for value in with_future.values())


def test_forecast_extrapolates_chain_year_over_year_growth(warehouse):
    prices = {2024: "10", 2025: "30"}
    months = [
        (f"{year}-{month:02d}-01", prices[year])
        for year in prices
        for month in range(1, 13)
    ]
    lines = [
        {"order_item_id": day, "order_id": day, "unit_price": price, "tax_amount": "3"}
        for day, price in months
    ]
    append_raw_rows(
        warehouse,
        orders=[{"order_id": day, "order_date": day} for day, _ in months],
        order_items=lines,
    )
    forecast_df = forecast.store_forecast(
        DerivedStar(StoredStar(warehouse).raw, TODAY), YEAR_END
    )
    assert collect_sorted_rows(forecast_df, "prior_year", "forecast") == [(60, 180)] * 6


def test_return_risk_beats_category_baseline_and_is_calibrated(spark, large_dir):
    returns = table(large_dir, "return_rows")
    lines = table(large_dir, "sales_rows").merge(
        table(large_dir, "stage_products"), on="product_id"
    )
    training = lines[lines.date_key < 20250701]
    is_returned = training.order_item_id.isin(
        returns[returns.return_date_key < 20250701].order_item_id
    )
    holdout = lines[lines.date_key.between(20250701, 20260331)]

    actual = models.return_risk_model(spark, large_dir).toPandas()
    assert sorted(actual.order_item_id) == sorted(holdout.order_item_id)
    actual = actual.merge(holdout, on="order_item_id")
    assert actual.returned.equals(actual.order_item_id.isin(returns.order_item_id))
    baseline_scores = actual.category.map(
        is_returned.groupby(training.category).mean()
    ).fillna(0)
    assert area_under_curve(actual.probability, actual.returned) > area_under_curve(
        baseline_scores, actual.returned
    )
    assert actual.probability.mean() == pytest.approx(actual.returned.mean(), rel=0.15)


def test_return_risk_scores_edge_cases_and_ignores_future_returns(
    spark, odd_dir, warehouse
):
    lines_df = materialize(
        return_risk.labelled_sales_lines(derive_star_schema(spark, odd_dir))
    )
    masked_return_expr = (
        "if(first_return_key < 20250701, first_return_key, NULL) AS first_return_key"
    )
    scores = []
    for training_df in (
        lines_df,
        lines_df.selectExpr(
            "* EXCEPT (first_return_key, returned)", masked_return_expr
        ),
    ):
        return_risk.train(warehouse, training_df, before=date(2025, 7, 1))
        scores.append(
            dict(
                collect_sorted_rows(
                    return_risk.score(warehouse, lines_df),
                    "order_item_id",
                    "probability",
                )
            )
        )
    assert len(scores[0]) == lines_df.count() and scores[0] == pytest.approx(
        scores[1], abs=1e-4
    )
    assert all(0 <= probability <= 1 for probability in scores[0].values())


def test_repurchase_beats_recency_baseline_and_is_calibrated(spark, large_dir):
    orders = table(large_dir, "stage_orders")
    past_dates = orders[orders.order_date < NEW_YEAR].groupby("customer_id").order_date
    actual = (
        models.customer_repurchase_model(spark, large_dir)
        .toPandas()
        .set_index("customer_id")
    )
    assert actual.order_count.to_dict() == past_dates.size().to_dict()
    assert actual.recency_days.to_dict() == {
        customer: (YEAR_END - day).days for customer, day in past_dates.max().items()
    }
    assert (
        actual.repurchased
        == actual.index.isin(orders[orders.order_date >= NEW_YEAR].customer_id)
    ).all()
    labels = actual.repurchased
    assert area_under_curve(actual.probability, labels) > area_under_curve(
        -actual.recency_days, labels
    )
    assert actual.probability.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_repurchase_ignores_future_orders(spark, odd_dir, warehouse):
    orders_df = derive_star_schema(spark, odd_dir).clean(
        ORDERS, "customer_id", "order_date"
    )
    scores = []
    for input_df in (orders_df, orders_df.where("year(order_date) < 2026")):
        repurchase.train(warehouse, input_df, YEAR_END)
        scores.append(
            dict(
                collect_sorted_rows(
                    repurchase.score(warehouse, input_df, YEAR_END),
                    "customer_id",
                    "probability",
                )
            )
        )
    assert scores[0] and scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_all_customers_are_assigned_to_four_compact_clusters(spark, medium_dir):
    orders = table(medium_dir, "stage_orders").groupby("customer_id")
    actual = (
        models.customer_behaviour_clusters(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    assert actual.order_count.to_dict() == orders.size().to_dict()
    assert actual.spend.to_dict() == {
        customer: max(spend, 0) for customer, spend in orders.total_amount.sum().items()
    }
    assert actual.recency_days.to_dict() == {
        customer: (TODAY - day).days
        for customer, day in orders.order_date.max().items()
    }

    features = np.log1p(actual.drop(columns="cluster").astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(actual.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.spend.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() > 0.97
    assert (
        distances[np.arange(len(actual)), actual.cluster].sum()
        < 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    sales = table(large_dir, "sales_rows")
    history = sales[sales.date_key < 20260101]
    past_purchases = history.groupby("customer_id").product_id.agg(set)
    holdout = (
        sales[sales.date_key >= 20260101].groupby("customer_id").product_id.agg(set)
    )
    best_sellers = list(
        history.groupby("product_id")
        .customer_id.nunique()
        .mul(-1)
        .sort_values(kind="stable")
        .index
    )
    actual = (
        models.product_recommendations(spark, large_dir)
        .toPandas()
        .groupby("customer_id")
        .product_id.agg(set)
    )

    assert actual.index.equals(past_purchases.index)
    assert all(
        len(actual[customer]) == 10 and not actual[customer] & purchased
        for customer, purchased in past_purchases.items()
    )
    returning = holdout.index.intersection(past_purchases.index)
    baseline = {
        customer: [p for p in best_sellers if p not in purchased][:10]
        for customer, purchased in past_purchases[returning].items()
    }
    hits, baseline_hits = (
        sum(not holdout[c].isdisjoint(recommended[c]) for c in returning)
        for recommended in (actual, baseline)
    )
    assert hits > 1.1 * baseline_hits


def test_default_affinity_weight_is_best_on_validation_period(spark, large_dir):
    star = without_2026(derive_star_schema(spark, large_dir))
    star.sales = materialize(star.sales.select("customer_id", "product_id", "date_key"))

    def count_hits(**params: float) -> int:
        recommended_df = recommendations.recommend(star, date(2025, 7, 1), **params)
        hits_df = recommended_df.join(
            star.sales.where("date_key >= 20250701"),
            ["customer_id", "product_id"],
            "semi",
        )
        return hits_df.select("customer_id").distinct().count()

    assert count_hits() >= max(count_hits(taste=weight) for weight in (0, 0.1, 0.5))


def test_recommendations_ignore_future_sales(spark, odd_dir):
    stars = derive_star_schema(spark, odd_dir), without_2026(
        derive_star_schema(spark, odd_dir)
    )
    with_future, without_future = (
        collect_sorted_rows(recommendations.recommend(star, NEW_YEAR)) for star in stars
    )
    assert with_future and with_future == without_future


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    sales = table(odd_dir, "sales_rows").merge(
        table(odd_dir, "stage_products").fillna(""), on="product_id"
    )
    history = sales[sales.date_key < 20260101].assign(
        range=lambda df: df.category + "|" + df.subcategory + "|" + df.brand
    )
    buyers = history.groupby(["range", "product_id"]).customer_id.nunique()
    actual = recommendations.recommend(
        derive_star_schema(spark, odd_dir), NEW_YEAR, count=3
    ).toPandas()
    for customer, purchases in history.groupby("customer_id"):
        scores = {
            product: 0.75 * count / buyers.sum()
            + 0.25
            * (purchases.range == product_range).mean()
            * count
            / buyers[product_range].sum()
            for (product_range, product), count in buyers.items()
            if product not in set(purchases.product_id)
        }
        recommended = actual[actual.customer_id == customer].sort_values("position")
        assert list(recommended.position) == list(range(1, len(recommended) + 1))
        assert [
            scores[product_id] for product_id in recommended.product_id
        ] == pytest.approx(sorted(scores.values(), reverse=True)[:3])
