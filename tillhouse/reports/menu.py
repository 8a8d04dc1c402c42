"""Registry of the reports, audits and models available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import FIRST_DAY
from tillhouse.models import (
    forecast,
    recommendations,
    repurchase,
    return_risk,
    segments,
)
from tillhouse.plans import identity
from tillhouse.plans.facts import sales_at_historical_cost
from tillhouse.plans.sales_layout import lookup_costs
from tillhouse.plans.star import Star
from tillhouse.quality import (
    checks,
    keys,
    leakage,
    loads,
    reconciliation,
    restatement,
    values,
)
from tillhouse.reports import customers, executive, orders, products, stores
from tillhouse.sources.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.warehouse import Warehouse

# Nearly all returns occur within this period, so older order lines are used for training and newer ones are scored.
_RETURN_PERIOD = timedelta(days=45)


def build_report_registry(
    warehouse: Warehouse, star: Star, today: date
) -> dict[str, Callable[[], DataFrame]]:
    latest_month_end = (today + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return {
        "executive_kpis": lambda: executive.headline_figures(star),
        "revenue_vs_target": lambda: executive.revenue_trend(star),
        "top_bottom_products": lambda: products.best_and_worst_sellers(star),
        "category_performance": lambda: products.category_performance(star),
        "discount_impact": lambda: products.discount_impact(star),
        "return_rates": lambda: products.return_rates_by_sale_month(star),
        "bought_together": lambda: products.bought_together(star),
        "historical_cost": lambda: sales_at_historical_cost(
            star.sales, warehouse.read("dim_product")
        ),
        "top_customers": lambda: customers.top_customers(star),
        "segment_revenue": lambda: customers.segment_revenue(star),
        "segment_moves": lambda: customers.segment_moves(
            warehouse.read("dim_customer")
        ),
        "new_vs_returning": lambda: customers.new_and_returning(star),
        "cohort_retention": lambda: customers.cohort_retention(star),
        "value_deciles": lambda: customers.rank_by_lifetime_value(star),
        "person_value": lambda: customers.lifetime_value_by_person(star),
        "store_region_profit": lambda: stores.profit_by_store_and_region(star),
        "target_achievement": lambda: stores.target_achievement(star, today),
        "rolling_revenue": lambda: stores.rolling_revenue(star, today),
        "fulfilment_speed": lambda: orders.fulfilment_time_percentiles(star),
        "order_value_percentiles": lambda: orders.order_value_percentiles(star),
        "active_customers": lambda: orders.estimate_active_customers(
            orders.daily_customer_sketches(star.raw(ORDERS))
        ),
        "quality_trend": lambda: checks.trend_by_batch(star.raw, today),
        "batch_counts": lambda: loads.rows_per_batch(star.raw),
        "watermark_replay": lambda: loads.replay_watermarks(star.raw),
        "row_accounting": lambda: loads.reconcile_row_counts(star, today),
        "duplicate_keys": lambda: keys.duplicate_keys(star.raw),
        "referential_integrity": lambda: keys.check_referential_integrity(star.raw),
        "column_profile": lambda: values.profile_columns(star.raw),
        "rule_verdicts": lambda: values.evaluate_value_rules(star.raw, today),
        "unreadable_values": lambda: values.unreadable_values(star.raw),
        "order_totals": lambda: reconciliation.find_order_total_mismatches(star),
        "inconsistent_returns": lambda: reconciliation.inconsistent_returns(star),
        "sales_leakage": lambda: leakage.summarize_line_outcomes(star, today),
        "restatements": lambda: restatement.compute_restatements(
            star, FIRST_DAY, today
        ),
        "lookup_costs": lambda: lookup_costs(warehouse),
        "persons": lambda: identity.resolve_identities(star.raw(CUSTOMERS)),
        "master_records": lambda: identity.build_master_records(star.raw(CUSTOMERS)),
        "sales_forecast": lambda: forecast.store_forecast(star, latest_month_end),
        "return_risk": lambda: return_risk.train_and_score(
            warehouse, star, today - _RETURN_PERIOD, today
        ),
        "repurchase": lambda: repurchase.train_and_score(warehouse, star, today),
        "behaviour_segments": lambda: segments.behaviour_segments(star, today),
        "recommendations": lambda: recommendations.recommend(
            star, before=today + timedelta(days=1)
        ),
    }
