"""Customer segmentation by recency, frequency and spend (RFM), as an alternative to the source system's segments."""

from __future__ import annotations

from datetime import date
from functools import partial
from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import to_money, zero_if_null
from tillhouse.plans.star import Star
from tillhouse.session import cached, materialize, run_concurrently
from tillhouse.sources.feeds import ORDERS

_MEASURES = ("recency_days", "order_count", "spend")
_CELLS_PER_STDDEV = 10


def behaviour_segments(
    star: Star, today: date, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return RFM measures and a ``cluster``, numbered by ascending spend, for every customer with an order.

    The measures are log-transformed and standardised. Customers are binned into a fine grid before clustering,
    so k-means iterates over thousands of weighted cells regardless of the customer count. That makes it cheap
    to try ``num_runs`` random seeds to guard against a poor initialisation.
    """
    orders = star.clean(ORDERS, "customer_id", "order_date", "total_amount")
    customers = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("order_count"),
        to_money(F.greatest(F.sum("total_amount"), F.lit(0))).alias("spend"),
    )
    customers = materialize(customers, "customers")
    features = _standardise_features(customers)
    centres = sorted(
        _fit_cluster_centres(customers, features, num_segments, num_runs),
        key=itemgetter(_MEASURES.index("spend")),
    )
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            for centre in centres
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return customers.withColumn("distances", distances).select(
        *customers.columns, nearest.alias("cluster")
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(zero_if_null(name)) for name in _MEASURES]
    moments = customers.select(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - (mean or 0)) / (stddev or 1)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_cluster_centres(
    customers: DataFrame, features: list[Column], k: int, num_runs: int
) -> list[list[float]]:
    cells = customers.groupBy(
        *(F.floor(feature * _CELLS_PER_STDDEV) for feature in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("customers"),
    )
    with cached(materialize(cells.select("features", "customers"), "cells")) as cells:
        first_cells = cells.take(k + 1)
        if len(first_cells) <= k:
            return [cell.features.values.tolist() for cell in first_cells] or [
                [0.0] * len(features)
            ]
        k_means = partial(
            KMeans, k=k, weightCol="customers", initMode="random", maxIter=40, tol=0.005
        )
        fit_jobs = (partial(k_means(seed=seed).fit, cells) for seed in range(num_runs))
        models = run_concurrently(customers.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
