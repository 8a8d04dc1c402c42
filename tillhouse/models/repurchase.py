"""Predict the probability that a customer orders again within six months, based on order recency and frequency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import logistic
from tillhouse.plans.star import Star
from tillhouse.session import materialize
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.warehouse import Warehouse

MODEL = "repurchase_model"
HORIZON_MONTHS = 6

_FEATURES = {
    "idle": "log1p(recency_days)",
    "long_idle": "sqrt(recency_days / 365)",
    "frequency": "log1p(order_count)",
    "recent_frequency": "log1p(orders_in_last_year)",
    "tenure": "log1p(tenure_days)",
    "other_season": "double(months_back % 12 != 0)",
}


def train_and_score(warehouse: Warehouse, star: Star, as_of: date) -> DataFrame:
    """Train and store a model on the clean orders up to ``as_of``, then score customers as of that date."""
    orders = materialize(
        star.clean(ORDERS, "customer_id", "order_date").drop("order_id"), "orders"
    )
    train(warehouse, orders, as_of)
    return score(warehouse, orders, as_of)


def train(warehouse: Warehouse, orders: DataFrame, as_of: date) -> None:
    """Train on customer snapshots from six and twelve months before ``as_of``, and store the model.

    ``orders`` must have ``customer_id`` and ``order_date`` columns. Orders after ``as_of`` are ignored.
    """
    history = orders.filter(F.col("order_date") <= F.lit(as_of))
    examples = _build_customer_features(history, as_of, [HORIZON_MONTHS, 12])
    warehouse.commit(
        logistic.fit(warehouse, MODEL, examples, list(_FEATURES), "repurchased")
    )


def score(warehouse: Warehouse, orders: DataFrame, as_of: date) -> DataFrame:
    """Return the stored model's ``probability`` and the observed ``repurchased`` label per customer at ``as_of``."""
    predicted = logistic.probability(warehouse, MODEL).alias("probability")
    return _build_customer_features(orders, as_of, [0]).select(
        "customer_id", "order_count", "recency_days", predicted, "repurchased"
    )


def _build_customer_features(
    orders: DataFrame, as_of: date, months_back: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and the repurchase label for customers who had ordered by each snapshot date."""
    snapshots = orders.select(
        "customer_id",
        "order_date",
        F.explode(F.lit(list(months_back))).alias("months_back"),
    )
    snapshots = snapshots.withColumn(
        "start", F.expr(f"add_months(DATE'{as_of}' + 1, -months_back)")
    )
    snapshots = snapshots.withColumn(
        "age", F.expr("if(order_date < start, datediff(start, order_date) - 1, NULL)")
    )
    customers = snapshots.groupBy("customer_id", "months_back").agg(
        F.count("age").alias("order_count"),
        F.min("age").alias("recency_days"),
        F.max("age").alias("tenure_days"),
        F.expr("count_if(age < 365) AS orders_in_last_year"),
        F.expr(
            f"bool_or(age IS NULL AND order_date < add_months(start, {HORIZON_MONTHS})) AS repurchased"
        ),
    )
    return customers.filter("order_count > 0").selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    )
