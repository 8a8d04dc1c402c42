"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_column(column: Column | str) -> Column:
    """Return a Column unchanged, or resolve a column name, treating dots and backticks literally."""
    return (
        column
        if isinstance(column, Column)
        else F.col("`" + column.replace("`", "``") + "`")
    )


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators: replace null with an empty string, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def row_digest(df: DataFrame) -> Column:
    """Return a 16-byte MD5 digest of all columns. Identical rows have the same digest."""
    return F.unhex(
        F.md5(
            F.to_json(F.array(*(as_column(name).cast("string") for name in df.columns)))
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array, such as running sums or maxima, using doubling to avoid quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )

    return let(
        values, lambda array: F.aggregate(get_exponents(array), array, scan_step)
    )
