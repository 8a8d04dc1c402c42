"""All addresses, numbers and accounts in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    executed_plan,
    make_edge_case_rows,
    create_texts_df,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import pii, queries

CARD_NUMBER = "4111111111111111"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_standard_spans_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "000000000007",
        CARD_NUMBER,
        "4111 1111-",
        "+49 30 1234",
        "+",
        "-",
    ]
    parts += [" ", " ", "(0)", "é", "😀", "\n", "version ", "order ", "9"]
    rng = random.Random(1)
    rows = make_edge_case_rows(
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500))
    )
    actual = pii.find_personal_data(
        with_conflicting_columns(create_texts_df(spark, rows))
    ).collect()
    assert normalize_rows((row.doc_id, row.text) for row in actual) == normalize_rows(
        rows
    )
    assert {span.kind for row in actual for span in row.spans} >= set(
        REFERENCE_RECOGNIZERS
    )
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RECOGNIZERS
        ] == reference_spans(row.text), row.text


def test_redaction_uses_checksums_and_context(spark):
    expected = {
        f"😀 pay {CARD_NUMBER}, é ann@mail.example.": "😀 pay <CARD>, é <EMAIL>.",
        "fails Luhn: 4111111111111112": "fails Luhn: 4111111111111112",
        "to DE89 3704 0044 0532 0130 00 now": "to <IBAN> now",
        "GB82WEST12345698765432": "<IBAN>",
        "fails mod 97: GB83WEST12345698765432": "fails mod 97: GB83WEST12345698765432",
        f"+1 (855) 555-0108 {CARD_NUMBER}": "<TEL> <PAN>",
        "amex 378282246310005": "amex <PAN>",
        "invoice 378282246310005": "invoice 378282246310005",
        "SSN: 219-09-9999": "SSN: <SSN>",
        "part 219-09-9999": "part 219-09-9999",
        "SSN 000-09-9999": "SSN 000-09-9999",
        "212-555-0123 is my phone": "<TEL> is my phone",
        "hotel 212-555-0123": "hotel 212-555-0123",
        "root@10.0.0.1 and 10.0.0.256": "<EMAIL> and 10.0.0.256",
        "+1 10.20.30.40": "<PHONE>",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(create_texts_df(spark, enumerate(expected)))
    redacted_df = pii.redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_context_raises_or_lowers_score(spark):
    texts = [
        "at 10.1.2.3",
        "Server 10.1.2.3",
        "version 10.1.2.3",
        "server" + " " * 41 + "10.1.2.3",
    ]
    actual = pii.find_personal_data(create_texts_df(spark, enumerate(texts))).collect()
    assert [row.spans[0].score for row in actual] == pytest.approx(
        [0.75, 1.0, 0.5, 0.75]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 500_000 + " x@y.z",
        "é x@y.z " * 20_000,
    ]
    docs = create_texts_df(spark, enumerate(texts))
    spans = [row.spans for row in pii.find_personal_data(docs).collect()]
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 1, 20_000]
    assert spans[2][0].start == 500_001 and spans[3][-1].end == len(texts[3]) - 1
    assert pii.redact_personal_data(docs).collect()[3].text == "é <EMAIL> " * 20_000


def test_empty_input_returns_no_rows(spark):
    assert (
        pii.redact_personal_data(
            pii.find_personal_data(create_texts_df(spark, []))
        ).collect()
        == []
    )


def test_detects_pii_in_sample_documents_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    def build_expected_row(doc) -> tuple:
        spans = reference_spans(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        )
        return doc.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    docs = queries.read_table(spark, medium_dir, "documents")
    spans_df = queries.personal_data_spans(spark, medium_dir)
    assert normalize_rows(spans_df.drop("spans").collect()) == normalize_rows(
        map(build_expected_row, docs.collect())
    )
    assert not re.search("Exchange|Python|Arrow", executed_plan(spans_df))
