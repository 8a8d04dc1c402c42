"""Small tables dense in edge cases: ties, duplicates, nulls, unparseable values, overflows and cutoff boundaries.

All names, addresses and malformed values here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

from tests.support.tables import write_tables
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SALES_TARGETS,
    STORES,
    Feed,
)

ROW_COUNTS = {
    CUSTOMERS: 160,
    PRODUCTS: 130,
    ORDERS: 700,
    ORDER_ITEMS: 2000,
    RETURNS: 500,
    STORES: 30,
    SALES_TARGETS: 200,
}

LOAD_TIMES = [
    "2023-03-05 02:00:00",
    "2024-12-31 23:59:59",
    "2024-12-31 23:59:59.5",
    "2025-12-17 08:00:00",
    "2025-12-24 08:00:00",
    "2025-12-31 08:00:00.000001",
    "2025-12-31 23:59:59.999999",
    "2026-01-01 00:00:00",
    "2026-06-30 12:00:00",
    "2026-06-30 23:00:00",
    "2026-07-02 01:00:00",
]
DELIVERY_TIMES = [
    datetime(2026, 7, 31, 23),
    datetime(2026, 8, 31, 23, 0, 0, 5),
    datetime(2026, 9, 30, 23),
]

# Value pools for each data type, as (common values, rare edge cases).
TEXTS = (
    ["a", "b", "B"],
    [
        " a",
        "é",
        "￮",
        "😀",
        'say "hi", ok',
        "two\nlines",
        "a|b",
        "back\\slash/",
        "tab\t",
        "1",
    ],
)
DATES = (
    [
        "2024-02-29",
        "2024-12-01",
        "2025-03-09",
        "2025-06-30",
        "2025-12-01",
        "2025-12-31",
        "2026-01-01",
        "2026-06-30",
    ],
    [
        "2026-07-01",
        "2017-12-31",
        "2028-01-01",
        "1900-01-01",
        "1899-12-31",
        "2024-02-30",
        "2024-2-3",
        "2024-01-01 ",
    ],
)
TIMES = (
    [
        "2025-03-09T02:30:00",
        "2025-12-17T08:00:00",
        "2025-12-24T08:00:00",
        "2025-12-24T08:00:00.5",
    ]
    + ["2026-06-30T23:00:00"],
    [
        "2025-12-24T08:00:00.50",
        "2026-01-01T24:00:00",
        "2026-01-01 10:00:00",
        "2026-01-01T10:00:00Z",
    ]
    + ["2026-02-30T10:00:00"],
)
DELIVERED_TIMES = (
    [
        f"2026-{month:02}-{day:02}T10:00:00{fraction}"
        for month in (7, 8, 9)
        for day in (5, 28)
        for fraction in ("", ".25")
    ],
    [
        "2026-06-30T23:00:00.9",
        "2026-06-30T23:00:01",
        "2026-06-30T22:00:00",
        "2026-07-01T10:00:00.1234567",
        "n/a",
    ],
)
AMOUNTS = (
    ["0", "1.25", "5", "12.5", "12.50", "012.5", "9.99", "50"],
    [
        "-0.01",
        "-0",
        "-7",
        "9999999999.99",
        "99999999999",
        "12,50",
        "1.234",
        " 5",
        "5\n",
        "1e2",
        ".5",
        "5.",
        "+5",
        "٣",
    ],
)
INTEGERS = (
    ["1", "2", "02", "3", "10"],
    ["0", "-1", "150", "999999999", "1000000000", "1.0", "n/a", " 1", "+1"],
)


def _generate_ids(
    prefix: str, count: int, digits: int = 9
) -> tuple[list[str], list[str]]:
    return [f"{prefix}{n:0{digits}}" for n in range(1, count + 1)], [
        f"{prefix.lower()}1",
        f"{prefix}￮",
        f"{prefix}😀",
    ]


VALUES_BY_COLUMN = {
    "customer_id": _generate_ids("CUST", 40),
    "product_id": _generate_ids("PROD", 16),
    "store_id": _generate_ids("STORE", 7, digits=4),
    "order_id": _generate_ids("ORD", 220),
    "order_item_id": _generate_ids("OI", 1100),
    "return_id": _generate_ids("RET", 300),
    "email": (
        [f"{name}{n}@mail.example" for name in ("user", "USER") for n in range(400)],
        [
            "user_at_mail.example",
            "user1@mail.example\n",
            " user2@mail.example",
            "é@mail.example",
            "a@b.c",
        ],
    ),
    "phone": (
        [template % n for template in ("555-%04d", "(555) %04d") for n in range(600)],
        ["0", "none", "12-34-56"],
    ),
    "order_status": (
        ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"],
        ["placed", "LOST"],
    ),
    "currency": (["USD", "EUR", "GBP"], ["usd", "EUR ", "XXX"]),
    "year": (["2024", "2025", "2026"], ["FY24", "2017", "2028", "0000", "25"]),
    "month": (["1", "01", "3", "6", "7", "12"], ["13", "0", "004", "99"]),
    **dict.fromkeys(
        ["registration_date", "order_date", "return_date", "opening_date"], DATES
    ),
    **dict.fromkeys(["created_at", "updated_at"], TIMES),
    **dict.fromkeys(["quantity", "return_quantity"], INTEGERS),
    **dict.fromkeys(
        ["unit_cost", "list_price", "total_amount", "unit_price", "discount_amount"],
        AMOUNTS,
    ),
    **dict.fromkeys(
        ["tax_amount", "refund_amount", "sales_target", "profit_target"], AMOUNTS
    ),
}


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        {feed: _generate_raw_rows(rng, feed) for feed in FEEDS},
        _generate_landing_files(rng),
    )


def _random_value(
    rng: random.Random, common_values: list[str], rare_values: list[str]
) -> str | None:
    return rng.choice(
        rng.choices([common_values, rare_values, [None, ""]], [88, 9, 3])[0]
    )


def _random_record(rng: random.Random, feed: Feed) -> dict[str, str | None]:
    return {
        column: _random_value(rng, *VALUES_BY_COLUMN.get(column, TEXTS))
        for column in feed.columns
    }


def _generate_raw_rows(rng: random.Random, feed: Feed) -> list[dict]:
    rows = []
    for _ in range(ROW_COUNTS[feed]):
        ingested_at = datetime.fromisoformat(rng.choice(LOAD_TIMES))
        lineage = {
            "ingestion_timestamp": ingested_at,
            "batch_id": f"{rng.choice('mn')}_{ingested_at:%Y%m%d}",
        }
        row = _random_record(rng, feed) | lineage
        if rows and rng.random() < 0.25:
            row = rng.choice(rows) | {
                column: row[column]
                for column in rng.sample(list(row), rng.randrange(3))
            }
        rows.append(row)
    return rows


def _generate_landing_files(rng: random.Random) -> list[dict]:
    files = [("other_system", DELIVERY_TIMES[0], "a,b\n1,2\n")]
    for delivery_index, delivered_at in enumerate(DELIVERY_TIMES):
        for feed in rng.sample(FEEDS, len(FEEDS) - delivery_index % 2):
            for row_count in (0, 8, ROW_COUNTS[feed] // 10):
                records = [
                    _random_record(rng, feed) | {"remark": "unlisted"}
                    for _ in range(row_count)
                ]
                for record in records if feed.versioned else ():
                    record["updated_at"] = _random_value(
                        rng,
                        DELIVERED_TIMES[0][: 4 * delivery_index + 5],
                        DELIVERED_TIMES[1],
                    )
                content = (
                    _generate_json_text(rng, records)
                    if feed.file_format == "json"
                    else _generate_csv_text(rng, feed, records)
                )
                files.append((feed.source_system, delivered_at, content))
            malformed_content = content[:-9] if feed.file_format == "json" else "\r\n"
            files.append(
                (
                    feed.source_system,
                    delivered_at,
                    rng.choice([content, "", malformed_content]),
                )
            )
    return [
        {
            "file_id": n,
            "source_system": system,
            "source_file": f"file_{n}",
            "delivered_at": timestamp,
            "content": content,
        }
        for n, (system, timestamp, content) in enumerate(files)
    ]


def _generate_json_text(rng: random.Random, records: list[dict]) -> str:
    shuffled = [
        dict(rng.sample(list(record.items()), len(record) - (rng.random() < 0.1)))
        for record in records
    ]
    text = json.dumps(
        shuffled, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    for number in ("12.50", "1e2", "-0", "5"):
        text = text.replace(f': "{number}"', f": {number}")
    return text


def _generate_csv_text(rng: random.Random, feed: Feed, records: list[dict]) -> str:
    header = rng.sample(
        [*feed.columns, "remark"], len(feed.columns) + (rng.random() < 0.8)
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for record in records:
        fields = [record[column] for column in header]
        writer.writerow(
            rng.choices([fields, fields[:-2], [*fields, "surplus"]], [90, 5, 5])[0]
        )
        buffer.write(line_ending * (rng.random() < 0.05))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
