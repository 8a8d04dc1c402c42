"""All pages and archives in these tests, including the malformed ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.llm.support import generate_text, normalize_rows, with_conflicting_columns
from tillhouse.llm import queries, warc
from tillhouse.llm.warc_format import parse_records

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(
    record_type: str, record_id: str, block: bytes = b"", *extra_headers: str
) -> bytes:
    content_type = "warc-fields" if record_type in ("metadata", "warcinfo") else "http"
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Type: application/{content_type}",
    ]
    return (
        "\r\n".join(
            [*lines, *extra_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    many_partitions, tmp_path
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\n\n😀"
    long_html = generate_text(1, 300_000)
    pages = [
        (1, "http://a.example/x y\r\nInjected: 1", warc_like_html),
        (2, None, long_html),
        (3, "", None),
        (4, "é", ""),
    ]
    pages += [(page_id, "http://b.example/", "same") for page_id in (None, 5, 9, 9, 7)]
    archive_dir = tmp_path / "web archive"
    pages_df = with_conflicting_columns(
        many_partitions.createDataFrame(pages, PAGE_SCHEMA)
    )
    assert sum(
        file.captures
        for file in warc.write_archives(pages_df, str(archive_dir), NOON).collect()
    ) == len(pages)

    captures_df = warc.read_captures(many_partitions, str(archive_dir))
    actual = captures_df.withColumn(
        "key", warc.metadata_field("Page-ID").cast("long")
    ).collect()
    payloads = normalize_rows(
        (row.key, bytes(row.payload).decode(), row.response.payload_digest)
        for row in actual
    )
    assert payloads == normalize_rows(
        (page_id, html or "", digest(html)) for page_id, _, html in pages
    )
    page_id_by_capture = {row.capture_id: row.key for row in actual}
    revisits = [
        (row.key, page_id_by_capture[row.response.refers_to])
        for row in actual
        if row.response.record_type == "revisit"
    ]
    assert normalize_rows(revisits) == normalize_rows(
        [(3, 4), (None, 9), (5, 9), (7, 9), (9, 9)]
    )
    assert {
        (len(row.requests), len(row.metadata), row.response.status) for row in actual
    } == {(1, 1, 200)}
    assert {row.url for row in actual} >= {
        "http://a.example/x%20y%0D%0AInjected:%201",
        "about:blank",
        "%C3%A9",
    }


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(page_id, "http://a.example/", "tiny") for page_id in range(2)], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path), NOON, min_revisit_bytes=5)
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc.gz"))
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert b"WARC-Date: 2026-07-01T12:00:00Z\r\n" in record and record.endswith(
            b"\r\n\r\n"
        )
        record_types.append(re.findall(rb"WARC-Type: (\w+)", record))
    assert record_types == [[b"request"], [b"response"], [b"metadata"]] * 2


def test_write_task_retry_does_not_duplicate_captures(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def flaky_write_file(batches, **options):
        return warc._write_file(fail_first_attempt(batches), **options)

    monkeypatch.setattr(warc, "_write_file", flaky_write_file)
    pages_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    warc.write_archives(pages_df, str(archive_dir := tmp_path / "archive"), NOON)
    assert list(archive_dir.glob(".*.open"))
    assert (
        warc.read_records(spark, str(archive_dir), False, ["response"]).count() == 3000
    )


def test_assembles_captures_across_files_via_bidirectional_and_transitive_references(
    spark, tmp_path
):
    response = make_warc_record(
        "response",
        "a",
        b"HTTP/1.1 404 Gone\nServer: x\n y\n\nbody",
        "WARC-Concurrent-To: <ask-a>",
    )
    first_file_records = [
        make_warc_record("warcinfo", "info", b"software: test\r\n"),
        response,
        make_warc_record(
            "revisit", "b", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <a>"
        ),
        make_warc_record("revisit", "c", b"", "WARC-Refers-To: <elsewhere>"),
    ]
    second_file_records = [
        response,
        make_warc_record(
            "request", "ask-a", b"GET /a HTTP/1.1\r\nHost: a.example\r\n\r\n"
        ),
        make_warc_record(
            "metadata", "chained", b"via: seed\r\n", "WARC-Concurrent-To: <ask-a>"
        ),
        make_warc_record(
            "metadata",
            "torn",
            b"",
            "WARC-Concurrent-To: <c>",
            "WARC-Concurrent-To: <b>",
        ),
        make_warc_record(
            "request",
            "unanswered",
            b"GET / HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To: <lost>",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    rows = sorted(warc.read_captures(spark, str(tmp_path)).collect())
    actual = [
        (
            row.capture_id,
            [record.record_id for record in row.requests + row.metadata],
            row.payload,
        )
        for row in rows
    ]
    assert actual == [
        ("<a>", ["<ask-a>", "<chained>"], b"body"),
        ("<b>", ["<torn>"], b"body"),
        ("<c>", [], None),
        ("<unanswered>", ["<unanswered>"], None),
    ]
    assert (rows[0].response.status, rows[0].response.headers) == (
        404,
        [("server", "x y")],
    )
    assert [row.response and row.response.payload_bytes for row in rows] == [
        4,
        4,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        make_warc_record("response", "a")[:30],
        make_warc_record("response", "a", b"body")[:-6],
    ],
)
def test_malformed_or_truncated_archive_raises(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_writes_no_captures_and_missing_directory_raises(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warc.read_captures(spark, archive_dir)
    assert (
        warc.write_archives(
            spark.createDataFrame([], PAGE_SCHEMA), archive_dir, NOON
        ).collect()
        == []
    )
    assert warc.read_captures(spark, archive_dir).collect() == []


def test_round_trip_of_sample_pages_with_duplicates(spark, small_dir, tmp_path):
    pages = queries.read_table(spark, small_dir, "pages").collect()
    pages += [(-1 - page_id, url, html) for page_id, url, html in pages[:10]]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    revisit_fields = [
        ("revisit", -1 - page_id) if page_id < 0 else ("response", None)
        for page_id, *_ in pages
    ]
    expected = [
        (page_id, len(html.encode()), digest(html), *fields)
        for (page_id, _, html), fields in zip(pages, revisit_fields)
    ]
    assert normalize_rows(
        queries.archive_round_trip(spark, str(tmp_path)).collect()
    ) == normalize_rows(expected)
