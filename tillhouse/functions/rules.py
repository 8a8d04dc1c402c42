"""Validation predicates for typed columns. Each returns true or false, never null; null input returns false."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import is_full_match

# Business rules for the accepted email format and supported currencies.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
KNOWN_CURRENCIES = ("USD", "EUR", "GBP")


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def is_valid_email(email: Column) -> Column:
    return holds(is_full_match(email, EMAIL_PATTERN))


def is_known_currency(currency: Column) -> Column:
    return holds(currency.isin(*KNOWN_CURRENCIES))


def is_future_date(day: Column, today: date) -> Column:
    return holds(day > F.lit(today))


def is_non_negative(amount: Column) -> Column:
    return holds(amount >= 0)


def is_positive_quantity(quantity: Column) -> Column:
    return holds(quantity > 0)
