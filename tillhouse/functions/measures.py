"""Exact decimal arithmetic for monetary amounts. Results are null on overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_MONEY_TYPE = "decimal(14,2)"
MONEY_TYPE = "decimal(20,2)"
SHARE_TYPE = "decimal(5,2)"

# Distinct counts are estimated with 2 ** 14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    return _as_column(amount).try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Sum an amount, ignoring nulls. Return null if there are no non-null values."""
    return to_money(F.sum(amount))


def zero_if_null(value: Column | str) -> Column:
    return F.ifnull(value, F.lit(0))


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    operand_type = "decimal(22,2)"
    return F.try_divide(
        _as_column(numerator).cast(operand_type),
        _as_column(denominator).cast(operand_type),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round to two decimal places (HALF_UP). Return null if an operand is null or the denominator is 0."""
    return to_money(F.round(_safe_divide(numerator, denominator), 2))


def percentage(
    numerator: Column | str, denominator: Column | str, as_type: str = MONEY_TYPE
) -> Column:
    """Return the quotient as a percentage, with the same rounding and null handling as :func:`ratio`."""
    return (F.round(_safe_divide(numerator, denominator), 4) * 100).try_cast(as_type)
