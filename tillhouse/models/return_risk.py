"""Predict the probability that a sales line is returned, from its discount, quantity and target-encoded keys.

Category, product, customer and store are each encoded by their return rate relative to the base rate. To prevent
target leakage, orders are split into folds and each training line uses out-of-fold encodings.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import to_date_key
from tillhouse.models import logistic
from tillhouse.operators.joins import lookup
from tillhouse.plans.marts import with_category
from tillhouse.plans.star import Star
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import Warehouse

MODEL = "return_risk_model"

_FOLDS = 4
_TARGET_ENCODED_COLUMNS = ("category", "product_id", "customer_id", "store_id")
_LINE_FEATURES = {
    # asinh is nearly linear for realistic discount rates and logarithmic for outliers far above the line amount.
    "discount_depth": "asinh(ifnull(try_divide(double(discount_amount), gross_amount), 0))",
    "units": "ln(quantity)",
}
_FEATURES = (
    *_LINE_FEATURES,
    *(f"{column}_record" for column in _TARGET_ENCODED_COLUMNS),
)


def train_and_score(
    warehouse: Warehouse, star: Star, start: date, end: date
) -> DataFrame:
    """Train and store a model on data before ``start``, then score lines sold from ``start`` to ``end`` inclusive."""
    lines = materialize(labelled_sales_lines(star), "lines")
    train(warehouse, lines, before=start)
    scored = score(
        warehouse,
        lines.filter(F.col("date_key").between(to_date_key(start), to_date_key(end))),
    )
    return scored.select("order_item_id", "probability", "returned")


def labelled_sales_lines(star: Star) -> DataFrame:
    """Return every sales line with its model inputs, the ``returned`` label and the ``first_return_key``."""
    returns = star.returns.groupBy("order_item_id").agg(
        F.min("return_date_key").alias("first_return_key")
    )
    returns = returns.selectExpr("*", "true AS back")
    lines = with_category(
        star.sales.join(returns, "order_item_id", "left"), star.products
    )
    features = (f"{formula} AS {name}" for name, formula in _LINE_FEATURES.items())
    labels = ("back IS NOT NULL AS returned", "first_return_key")
    return lines.selectExpr(
        "order_item_id",
        "order_id",
        "date_key",
        *_TARGET_ENCODED_COLUMNS,
        *features,
        *labels,
    )


def train(
    warehouse: Warehouse, lines: DataFrame, before: date, smoothing: int = 40
) -> None:
    """Train on the :func:`labelled_sales_lines` and returns dated prior to ``before``, and store the model.

    Each target encoding has a prior of ``smoothing`` lines at the base rate, so small samples barely move it.
    """
    examples = lines.filter(f"date_key < {to_date_key(before)}").selectExpr(
        "*",
        f"ifnull(first_return_key < {to_date_key(before)}, false) AS came_back",
        f"pmod(hash(order_id), {_FOLDS}) AS fold",
    )
    base_rate = examples.selectExpr(
        "(count_if(came_back) + 1) / (count(*) + 2)"
    ).first()[0]
    writes = (
        partial(
            warehouse.overwrite,
            _table(column),
            _compute_target_encodings(examples, column, base_rate, smoothing),
        )
        for column in _TARGET_ENCODED_COLUMNS
    )
    encoding_changes = run_concurrently(warehouse.spark, *writes)
    for column, change in zip(_TARGET_ENCODED_COLUMNS, encoding_changes):
        examples = _with_target_encoding(
            examples, column, warehouse.preview(change), "fold"
        )
    warehouse.commit(
        *encoding_changes,
        logistic.fit(warehouse, MODEL, examples, _FEATURES, "came_back"),
    )


def score(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the stored model's ``probability`` to :func:`labelled_sales_lines`. Unseen IDs encode as the base rate."""
    scored = lines
    for column in _TARGET_ENCODED_COLUMNS:
        scored = _with_target_encoding(
            scored, column, warehouse.read(_table(column)), str(_FOLDS)
        )
    return scored.select(
        *lines.columns, logistic.probability(warehouse, MODEL).alias("probability")
    )


def _table(column: str) -> str:
    return f"{MODEL}_by_{column}"


def _compute_target_encodings(
    examples: DataFrame, column: str, base_rate: float, smoothing: int
) -> DataFrame:
    """Compute the log ratio of the smoothed return rate to the base rate for each value of ``column``.

    The ``records`` array holds one out-of-fold encoding per fold, followed by the encoding over all folds.
    """
    encoding_exprs = ", ".join(
        f"""ln((count_if(came_back AND fold != {fold}) / double({base_rate}) + {smoothing})
               / (count_if(fold != {fold}) + {smoothing}))"""
        for fold in range(_FOLDS + 1)
    )
    return examples.groupBy(column).agg(F.expr(f"array({encoding_exprs}) AS records"))


def _with_target_encoding(
    lines: DataFrame, column: str, encodings: DataFrame, fold: str
) -> DataFrame:
    return lookup(lines, encodings, column).selectExpr(
        *lines.columns, f"ifnull(records[{fold}], 0) AS {column}_record"
    )
