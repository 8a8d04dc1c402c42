from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.calendar import date_key, date_from_key
from tillhouse.functions.hashing import delimited_hash, fingerprint, record_hash
from tillhouse.functions.measures import percentage, ratio
from tillhouse.functions.values import (
    AMOUNT,
    DATE,
    INTEGER,
    LARGE_AMOUNT,
    TIME,
    parse_time_to_second,
)


@pytest.fixture
def check(spark):
    def assert_expression_results(spark_type: str, expression, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {spark_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (result for (result,) in input_df.select(expression).collect()),
                )
            )
            == cases
        )

    return assert_expression_results


def test_email_validation_requires_full_match(check):
    # These addresses are synthetic test data.
    invalid_emails = [
        "kim.mail.example",
        "kim@mail.example\n",
        " kim@mail.example",
        "kim@mail.x",
        "é@mail.example",
        "",
        None,
    ]
    cases = {"kim@mail.example": True, "K.i_m%+-@a-b.c.Example": True} | dict.fromkeys(
        invalid_emails, False
    )
    check("string", rules.is_valid_email(F.col("value")), cases)


def test_zero_is_non_negative_but_not_a_positive_quantity(check):
    check(
        "double",
        rules.is_non_negative(F.col("value")),
        {0.01: True, 0.0: True, -0.01: False, None: False},
    )
    check(
        "int",
        rules.is_positive_quantity(F.col("value")),
        {1: True, 0: False, -1: False, None: False},
    )


def test_currency_validation_requires_exact_match(check):
    cases = dict.fromkeys(["USD", "EUR", "GBP"], True) | dict.fromkeys(
        ["usd", "EUR ", "CHF", "", None], False
    )
    check("string", rules.is_known_currency(F.col("value")), cases)


def test_is_future_date_excludes_today(check):
    cases = {
        date(2026, 6, 29): False,
        date(2026, 6, 30): False,
        date(2026, 7, 1): True,
        None: False,
    }
    check("date", rules.is_future_date(F.col("value"), date(2026, 6, 30)), cases)


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            INTEGER,
            {"007": 7, "-999999999": -999999999},
            ["1000000000", "+1", "1.0", " 1", "1\n", "٣", "-"],
        ),
        (
            AMOUNT,
            {"12.5": Decimal("12.50"), "-0": Decimal(0)},
            ["1.234", "1.", ".5", "1e2", "12,50", "10000000000"],
        ),
        (
            LARGE_AMOUNT,
            {"999999999999.99": Decimal("999999999999.99")},
            ["1000000000000"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "1899-12-31", "2024-2-3", "2024", "2024-01-01T"],
        ),
        (
            TIME,
            {"2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
            [
                "2025-01-01T24:00:00",
                "2025-01-01 10:00:00",
                "2025-01-01T10:00:00Z",
                "2025-01-01T10:00:00.1234567",
            ],
        ),
    ],
)
def test_parsing_requires_exact_format(check, kind, readable, unreadable):
    check(
        "string", kind.read("value"), readable | dict.fromkeys([*unreadable, "", None])
    )


def test_fractional_seconds_are_truncated_not_rounded(check):
    truncated = datetime(2026, 8, 2, 23, 59, 59)
    check(
        "string",
        parse_time_to_second(F.col("value")),
        {"2026-08-02T23:59:59.999999": truncated, "2026-08-02T23:59:59.": None},
    )


def test_ratios_round_half_away_from_zero_and_return_null_for_zero_divisor(check):
    check(
        "int",
        ratio(F.lit(1), "value"),
        {8: Decimal("0.13"), -8: Decimal("-0.13"), 0: None, None: None},
    )
    check(
        "int",
        percentage(F.lit(1), "value"),
        {800: Decimal("0.13"), 3: Decimal("33.33"), 0: None},
    )


def test_converts_between_dates_and_date_keys(check):
    check("date", date_key("value"), {date(2024, 2, 29): 20240229, None: None})
    check("int", date_from_key("value"), {19000101: date(1900, 1, 1), None: None})


def test_record_hash_depends_on_values_not_column_order(spark):
    df = spark.createDataFrame(
        [("é", None), ("é", None), (None, "é")], "a string, b string"
    )
    original, duplicate, swapped = df.select(
        record_hash("ab"), record_hash("ba"), fingerprint("ab")
    ).collect()
    assert original == duplicate
    assert (
        original[0]
        == original[1]
        == hashlib.sha256('{"a":"é","b":null}'.encode()).hexdigest()
    )
    assert original[0] != swapped[0] and original[2] != swapped[2]


def test_delimited_hash_preserves_null_position(spark):
    actual = (
        spark.createDataFrame([(None, "x")], "a string, b string")
        .select(delimited_hash("ab"))
        .first()[0]
    )
    assert actual == hashlib.sha256(b"|x").hexdigest().upper()
