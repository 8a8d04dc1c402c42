"""Text formats of source feed values, and expressions that parse them into Spark types."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


@dataclass(frozen=True)
class ValueType:
    """A value type, defined by the regex its text must match (``form``) and the Spark type it is cast to.

    The regex is stricter than a cast, which would trim spaces, round extra decimal places and complete a
    partial date. Text that does not match is parsed as null.
    """

    name: str
    spark_type: str
    form: str | None = None

    def read_sql(self, column: str) -> str:
        """Return the SQL expression that parses a string column as this type."""
        if self.form is None:
            return column
        return f"CASE WHEN {column} RLIKE r'{_anchor_pattern(self.form)}' THEN try_cast({column} AS {self.spark_type}) END"

    def read(self, column: str) -> Column:
        return F.expr(self.read_sql(column))


TEXT = ValueType("text", "string")
INTEGER = ValueType("integer", "int", r"-?[0-9]{1,9}")
AMOUNT = ValueType("amount", "decimal(12,2)", r"-?[0-9]{1,10}(\.[0-9]{1,2})?")
LARGE_AMOUNT = ValueType("amount", "decimal(14,2)", r"-?[0-9]{1,12}(\.[0-9]{1,2})?")
DATE = ValueType("date", "date", _DATE_PATTERN)
TIME = ValueType("time", "timestamp_ntz", f"{_DATE_PATTERN}T{_TIME_PATTERN}")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(_anchor_pattern(pattern))


def parse_time_to_second(text: Column) -> Column:
    """Parse a timestamp, truncated to whole seconds. Malformed text yields null."""
    return F.when(
        is_full_match(text, TIME.form),
        F.substring(text, 1, 19).try_cast(TIME.spark_type),
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift it by the system and session time zones."""
    return F.lit(timestamp and timestamp.isoformat()).cast(TIME.spark_type)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like every timestamp in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)
