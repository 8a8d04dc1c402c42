"""Tests for parsing landing files. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime

import pytest

from tests.support.by_hand import parse_records
from tests.support.tables import collect_records, collect_sorted_rows
from tillhouse.plans.ingestion import QUARANTINE, ingest
from tillhouse.sources.feeds import ORDERS, RETURNS, Feed
from tillhouse.sources.landing import FILE_SCHEMA, parse
from tillhouse.sources.landing_folder import read_landing_folder

NOON = datetime(2026, 7, 1, 12)
CSV_FRAGMENTS = ['"', '"', ",", ",", "\n", "\r\n", "a", " ", "\\", "😀", "\u2028"]


def parse_texts(spark, feed: Feed, texts: list[str]) -> list[list[dict] | None]:
    files = [
        (file_id, feed.source_system, "file", NOON, text)
        for file_id, text in enumerate(texts)
    ]
    results = [[] for _ in texts]
    for row in collect_records(
        parse(spark.createDataFrame(files, FILE_SCHEMA), feed).orderBy("position")
    ):
        if row["unreadable_text"] is not None:
            results[row["file_id"]] = None
        elif row["position"] is not None:
            results[row["file_id"]].append({name: row[name] for name in feed.columns})
    return results


def test_json_preserves_number_formatting_and_digits_in_strings(spark):
    text = r'[{"total_amount": 12.50, "order_id": -0, "store_id": 1E+2, "currency": "say \"1.0\", \\", "other": 3}]'
    [[record]] = parse_texts(spark, ORDERS, [text])
    non_null_fields = {
        "order_id": "-0",
        "store_id": "1E+2",
        "currency": 'say "1.0", \\',
        "total_amount": "12.50",
    }
    assert record == dict.fromkeys(ORDERS.columns) | non_null_fields


def test_json_must_be_single_array_of_flat_objects(spark):
    texts = [
        "",
        " ",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[]]",
        "[{}] []",
        "[{},]",
        '[{"a": {}}]',
        '[{"a": [1]}]',
    ]
    texts += [
        '[{"order_id": "1"',
        "[{'a': 1}]",
        '[{"a": 01}]',
        '[{"a": NaN}]',
        '[{"a": "line\nbreak"}]',
    ]
    assert parse_texts(spark, ORDERS, texts) == [None] * len(texts)


def test_json_fields_match_by_exact_name(spark):
    texts = [" [ ] \n", "[{}]", '[{"ORDER_ID": "1", "order_id ": "2", "currency": ""}]']
    assert parse_texts(spark, ORDERS, texts) == [
        [],
        *[[dict.fromkeys(ORDERS.columns)]] * 2,
    ]


def test_csv_keeps_commas_quotes_and_line_breaks_inside_quotes(spark):
    text = '\r\nreturn_reason,"return_id",remark\r\n"a, ""b""\r\n\r\nc",R1,x,surplus\r\n\n ,""\nshort'
    actual = [
        (record["return_id"], record["return_reason"])
        for record in parse_texts(spark, RETURNS, [text])[0]
    ]
    assert actual == [("R1", 'a, "b"\r\n\r\nc'), (None, " "), (None, "short")]


@pytest.mark.parametrize(
    "feed, start, pieces",
    [
        (RETURNS, "return_reason,return_id\n", CSV_FRAGMENTS),
        (
            ORDERS,
            '[{"order_id":',
            [
                '"',
                '"',
                "}]",
                "}]",
                "1",
                "-",
                ".0",
                "\\",
                " ",
                "null",
                ',"currency":',
                "é",
            ],
        ),
    ],
)
def test_parser_matches_standard_library_on_random_input(spark, feed, start, pieces):
    rng = random.Random(3)
    texts = [
        start + "".join(rng.choices(pieces, k=rng.randrange(1, 12)))
        for _ in range(4000)
    ]
    expected = [parse_records(text, feed) for text in texts]
    assert sum(map(bool, expected)) > 10
    assert parse_texts(spark, feed, texts) == expected


def test_large_files_and_values_are_not_truncated(spark):
    long_text = 'a,"\n' * 500_000
    orders = json.dumps(
        [{"order_id": i} for i in range(50_000)] + [{"currency": long_text}]
    )
    returns = (
        "return_id,return_reason\n"
        + "R,x\n" * 50_000
        + 'R,"'
        + long_text.replace('"', '""')
        + '"'
    )
    for feed, text in {ORDERS: orders, RETURNS: returns}.items():
        [records] = parse_texts(spark, feed, [text])
        assert len(records) == 50_001 and long_text in records[-1].values()


def from_folder(spark, folder, feed: Feed) -> dict[str, list[dict] | None]:
    """Return each file's records in order, or None if unreadable, asserting that positions are contiguous from 0."""
    results = {}
    for row in collect_records(
        parse(read_landing_folder(spark, str(folder), NOON), feed).orderBy("position")
    ):
        file_records = results.setdefault(
            row["source_file"], None if row["unreadable_text"] else []
        )
        if row["position"] is not None:
            assert row["position"] == len(file_records)
            file_records.append({name: row[name] for name in feed.columns})
    return results


@pytest.fixture(params=["2000", "128m"])
def any_split_size(request, configure):
    return configure({"spark.sql.files.maxPartitionBytes": request.param})


def test_csv_records_and_positions_are_independent_of_split_size(
    any_split_size, tmp_path
):
    rng = random.Random(5)
    texts = {
        "returns_empty.csv": "",
        "returns_[1].csv": 'return_id,x\n5" disk\n\n,\nR2,a,b',
    }
    file_specs = [
        ("returns.csv", "return_id,return_reason", "\r\n"),
        ("returns_2.csv", "x,return_id", "\n"),
    ]
    for name, header, newline in file_specs:
        rows = (
            ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(8))) for _ in "ab"]
            for _ in range(2000)
        )
        csv.writer(body := io.StringIO(), lineterminator=newline).writerows(rows)
        texts[name] = (
            newline
            + header
            + newline
            + body.getvalue()
            + "mixed,ends\r\n\r\nand,more\n"
        )
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    assert from_folder(any_split_size, tmp_path, RETURNS) == {
        name: parse_records(t, RETURNS) for name, t in texts.items()
    }


def test_csv_file_is_unreadable_iff_quote_is_unclosed(any_split_size, tmp_path):
    rng = random.Random(6)
    header = "return_id,return_reason\n"
    texts = [
        header + "".join(rng.choices(['"a"', 'b"', '"\n""",', ",", "\n"], k=60))
        for _ in range(20)
    ]
    texts += [
        header + "R,fine\n" * 900 + 'R,"never closed\n' + 'R,""\n' * 900,
        header + 'R,"' + "long\n" * 900 + '"',
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"returns_{i}.csv").write_text(text)
    unclosed = [
        parse_records(text + "\nlast", RETURNS)[-1]["return_id"] != "last"
        for text in texts
    ]
    actual = from_folder(any_split_size, tmp_path, RETURNS)
    assert [actual[f"returns_{i}.csv"] is None for i in range(len(texts))] == unclosed
    assert unclosed[-2:] == [True, False] and 2 < sum(unclosed) < 20


def test_json_array_larger_than_split_loads_and_malformed_json_is_unreadable(
    any_split_size, tmp_path
):
    valid_json = (
        "["
        + ",\n".join(
            f'{{"order_id": "}}{i}", "total_amount": 12.50}}' for i in range(3000)
        )
        + "]"
    )
    texts = {
        "orders.json": valid_json,
        "orders_cut.json": valid_json[:-20],
        "orders_blank.json": " ",
        "orders_none.json": "[]",
    }
    texts |= {
        "orders_twice.json": '[{"order_id": 1}]\n' * 2,
        "orders_lines.json": '{"order_id": 1}\n' * 2,
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    expected = {name: parse_records(text, ORDERS) for name, text in texts.items()}
    assert from_folder(any_split_size, tmp_path, ORDERS) == expected


def test_quarantine_preserves_json_lines_record_positions(
    any_split_size, warehouse, tmp_path
):
    lines = [
        json.dumps({"order_id": i, "updated_at": "2026-01-01T00:00:00"})
        for i in range(1500)
    ]
    lines[10], lines[509], lines[1009] = (
        '{"order_id": "undated"}',
        '{"order_id": ',
        '{"updated_at": "n/a"}',
    )
    (folder := tmp_path / "landing").mkdir()
    (folder / "orders.jsonl").write_text("\n\n".join(lines))
    counts_df = ingest(
        warehouse,
        read_landing_folder(any_split_size, str(folder), NOON),
        feeds=[ORDERS],
    )
    assert collect_sorted_rows(
        counts_df, "files", "records_read", "rows_loaded", "rows_quarantined"
    ) == [(1, 1500, 1497, 3)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "position", "reason") == [
        (10, "unreadable updated_at"),
        (509, "unreadable record"),
        (1009, "unreadable updated_at"),
    ]


def test_landing_files_are_routed_to_feeds_by_file_name(spark, tmp_path):
    (tmp_path / "more").mkdir()
    texts = {
        "orders.json": '\ufeff[{"order_id": "1"}]',
        "more/orders_2.jsonl": '{"order_id": 2}\n\n{"order_id": "3"}\n{"order_id": \n',
        "order_items.csv": "order_id\n4",
        "orders.csv": "order_id\n5",
        "notes.txt": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    files_df = read_landing_folder(spark, str(tmp_path), NOON)
    assert set(collect_sorted_rows(files_df, "source_system")) == {
        ("orders_api",),
        ("order_items_csv",),
    }
    assert collect_sorted_rows(
        parse(files_df, ORDERS), "order_id", "source_file", "unreadable_text IS NULL"
    ) == [
        (None, "orders_2.jsonl", False),
        ("1", "orders.json", True),
        ("2", "orders_2.jsonl", True),
        ("3", "orders_2.jsonl", True),
    ]
