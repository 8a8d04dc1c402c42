"""Monthly revenue forecast per store, used to set achievable targets.

The forecast is the store's deseasonalised level over the last twelve months, multiplied by chain-wide year-over-year
growth and the month's seasonal factor. One bulk order can triple a store's monthly revenue, so levels use the median
and seasonality is estimated from order counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import to_money, zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.plans.marts import MONTHLY_STORE, mart
from tillhouse.plans.star import Star
from tillhouse.session import materialize

# ``slot`` is the month's position (1-12) in its ``cycle``: 0 for the forecast year, -1 for the year before, and so on.
_SLOT_AND_CYCLE = (
    "pmod(ahead - 1, 12) + 1 AS slot",
    "floor((ahead - 1) / 12) AS cycle",
)
_OPEN_FOR_FULL_CYCLE = "opened <= 12 * cycle + 1"


def store_forecast(star: Star, last_month: date, months: int = 6) -> DataFrame:
    """Forecast revenue for up to twelve months after ``last_month``, for stores with sales in the trailing year.

    Later sales don't affect the ``forecast``. They are returned as ``actual``, with ``prior_year`` for comparison.
    Seasonality and growth are estimated only from a store's full trading years, so store openings don't bias them.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers 1 to 12 months")
    monthly_sales = _monthly_sales_since_opening(star, last_month)
    seasonal_factor = F.expr(
        f"1D + sum(if(cycle < 0 AND {_OPEN_FOR_FULL_CYCLE}, orders, 0)) AS season"
    )
    seasonality = monthly_sales.groupBy("slot").agg(seasonal_factor)
    monthly_sales = monthly_sales.join(F.broadcast(seasonality), "slot")
    levels = monthly_sales.groupBy("store_id").agg(
        F.expr("median(revenue / season) FILTER (WHERE cycle = -1) AS level"),
        F.expr(
            f"median(revenue / season) FILTER (WHERE cycle = -2 AND {_OPEN_FOR_FULL_CYCLE}) AS earlier"
        ),
    )
    growth = levels.filter("earlier > 0 AND level > 0").selectExpr(
        "ifnull(sum(level) / sum(earlier), 1)"
    )

    forecast_months = monthly_sales.filter(
        f"slot <= {months} AND last_sold > -12"
    ).groupBy("store_id", "slot", "season")
    forecast_months = forecast_months.agg(
        to_money(F.expr("sum(if(cycle = 0, revenue, 0))")).alias("actual"),
        to_money(F.expr("sum(if(cycle = -1, revenue, 0))")).alias("prior_year"),
    )
    month = F.add_months(F.lit(last_month), F.col("slot"))
    forecast = F.round(
        F.greatest(F.col("level") * F.col("season") * growth.scalar(), F.lit(0.0)), 2
    ).alias("forecast")
    return lookup(forecast_months, levels, "store_id").select(
        "store_id",
        F.year(month).alias("year"),
        F.month(month).alias("month"),
        forecast,
        "actual",
        "prior_year",
    )


def _monthly_sales_since_opening(star: Star, last_month: date) -> DataFrame:
    """Return zero-filled monthly revenue and orders per store, from its first sale to a year after ``last_month``."""
    offset = f"(year_number - {last_month.year}) * 12 + month_number - {last_month.month} AS ahead"
    sales = materialize(
        mart(star, MONTHLY_STORE).selectExpr(
            "store_id", offset, "revenue", "order_count"
        ),
        "months",
    )
    by_store = sales.filter("ahead <= 0").groupBy("store_id")
    return (
        by_store.agg(F.min("ahead").alias("opened"), F.max("ahead").alias("last_sold"))
        .selectExpr("*", "explode(sequence(opened, 12)) AS ahead")
        .join(sales, ["store_id", "ahead"], "left")
        .withColumns(
            {"revenue": zero_if_null("revenue"), "orders": zero_if_null("order_count")}
        )
        .selectExpr("*", *_SLOT_AND_CYCLE)
    )
