"""Logistic regression with weights stored in a warehouse table, so that scoring is a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize
from tillhouse.sources.warehouse import Change, Warehouse

_INTERCEPT = "intercept"


def fit(
    warehouse: Warehouse,
    table: str,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
) -> Change:
    """Fit a model that predicts a boolean label from non-null numeric features, and write its weights to ``table``.

    One all-zero example per class is added as a prior, so the model is still defined when the training data is
    empty or contains only one class.
    """
    observed = examples.selectExpr(
        *(f"double({name}) AS {name}" for name in features), f"double({label}) AS label"
    )
    prior = warehouse.spark.range(2, numPartitions=1).selectExpr(
        *("0D" for _ in features), "double(id)"
    )
    # Materialize first, because the estimator scans its input twice before caching it.
    training = materialize(observed, "examples").union(prior)
    training = training.select(
        array_to_vector(F.array(*features)).alias("features"), "label"
    )
    model = LogisticRegression(maxIter=30, tol=1e-5, regParam=1e-4).fit(training)
    weights = {
        "feature": [_INTERCEPT, *features],
        "weight": [model.intercept, *model.coefficients.toArray()],
    }
    return warehouse.note(table, pa.table(weights), key="weights")


def probability(warehouse: Warehouse, table: str) -> Column:
    """Return the stored model's predicted probability as an expression over its feature columns."""
    weights = dict(warehouse.read(table).collect())
    intercept = F.lit(weights.pop(_INTERCEPT))
    return 1 / (
        1
        + F.exp(
            -sum((F.col(name) * weight for name, weight in weights.items()), intercept)
        )
    )
