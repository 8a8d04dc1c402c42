"""Model queries. Each model is trained only on past data, so later months can serve as a holdout for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    forecast,
    recommendations,
    repurchase,
    return_risk,
    segments,
)
from tillhouse.queries.setting import (
    END_OF_2025,
    TODAY,
    derive_star_schema,
    create_empty_warehouse,
)


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's revenue for the first half of 2026 as of the end of 2025, and return it with the actuals."""
    return forecast.store_forecast(
        derive_star_schema(spark, data_dir), END_OF_2025.date()
    )


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines sold from July 2025 to March 2026 using a model trained on earlier returns, with actual outcomes."""
    star = derive_star_schema(spark, data_dir)
    return return_risk.train_and_score(
        create_empty_warehouse(spark), star, date(2025, 7, 1), date(2026, 3, 31)
    )


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-month repurchase probability and actual outcome for each customer as of the end of 2025."""
    return repurchase.train_and_score(
        create_empty_warehouse(spark),
        derive_star_schema(spark, data_dir),
        END_OF_2025.date(),
    )


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with at least one order into four segments by recency, frequency and monetary value (RFM)."""
    return segments.behaviour_segments(derive_star_schema(spark, data_dir), TODAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer hasn't bought, using a model trained on sales before 2026."""
    return recommendations.recommend(
        derive_star_schema(spark, data_dir).screened(), before=date(2026, 1, 1)
    )
