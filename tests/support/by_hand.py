"""Reference implementation for ingestion tests: parse and load delivered files record by record with the standard library."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from tillhouse.sources.feeds import FEEDS, Feed


@dataclass
class Batch:
    delivered_at: datetime
    files: int
    read: list[dict]
    loaded: list[dict]
    watermark: datetime | None


def parse_records(text: str, feed: Feed) -> list[dict] | None:
    """Parse a file into records with the feed's declared columns, or return None if it cannot be parsed."""
    records = (
        _parse_json_records(text)
        if feed.file_format == "json"
        else _parse_csv_records(text)
    )
    return records and [
        {name: record.get(name) or None for name in feed.columns} for record in records
    ]


def _parse_json_records(text: str) -> list[dict] | None:
    try:
        records = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=lambda _: []
        )
    except ValueError:
        return None
    is_flat = isinstance(records, list) and all(
        isinstance(record, dict)
        and not any(isinstance(value, list | dict) for value in record.values())
        for record in records
    )
    return records if is_flat else None


def _parse_csv_records(text: str) -> list[dict]:
    rows = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]
    return [dict(zip(rows[0], fields)) for fields in rows[1:]]


def parse_update_time(record: dict) -> datetime | None:
    text = record["updated_at"] or ""
    if (
        not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII)
        or text < "1900"
    ):
        return None
    try:
        return datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def batches(
    files: list[dict], feed: Feed, watermark: datetime | None
) -> Iterator[Batch]:
    source_systems = {known_feed.source_system for known_feed in FEEDS}
    for delivered_at in sorted(
        {
            file["delivered_at"]
            for file in files
            if file["source_system"] in source_systems
        }
    ):
        batch_files = [
            f
            for f in files
            if f["delivered_at"] == delivered_at
            and f["source_system"] == feed.source_system
        ]
        lineage = {
            "source_system": feed.source_system,
            "ingestion_timestamp": delivered_at,
        }
        loaded_records = parsed_records = [
            record | lineage | {"source_file": file["source_file"]}
            for file in batch_files
            for record in parse_records(file["content"], feed) or []
        ]
        if feed.versioned:
            loaded_records = [
                record
                for record in parsed_records
                if (parse_update_time(record) or datetime.min)
                > (watermark or datetime.min)
            ]
            watermark = max(map(parse_update_time, loaded_records), default=watermark)
        yield Batch(
            delivered_at, len(batch_files), parsed_records, loaded_records, watermark
        )
