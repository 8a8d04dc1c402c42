"""WARC 1.1 serialization and parsing: build the records for a capture and parse records from a byte stream."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

FIELDS_TYPE = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string, "
    f"declared_digest string, first_line string, fields {FIELDS_TYPE}, payload_bytes long, payload_digest string"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI (with a scheme, not percent-encoded)."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def encode_base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def build_capture_records(
    url: str | None,
    date: str,
    sha1: bytes,
    payload: bytes | None,
    payload_id: str,
    metadata: dict[str, str | None],
) -> list[bytes]:
    """Build the serialized request, response and metadata records for one capture.

    ``payload_id`` is the ID of the response record that stores the payload. If ``payload`` is None, the response is
    replaced by a revisit record that references that ID.
    """
    target_uri = quote(url, safe=string.punctuation) if url else UNKNOWN_URL
    common_headers = f"WARC-Date: {date}\r\nWARC-Target-URI: {target_uri}\r\n"
    payload_headers = f"WARC-Payload-Digest: sha1:{encode_base32(sha1)}\r\nContent-Type: application/http; msgtype=response\r\n"
    http_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        response_id = _new_record_id()
        revisit_headers = f"WARC-Profile: {IDENTICAL_PAYLOAD_PROFILE}\r\nWARC-Refers-To: {payload_id}\r\n"
        response = _serialize_record(
            "revisit",
            response_id,
            common_headers + revisit_headers + payload_headers,
            f"{http_prefix}\r\n".encode(),
        )
    else:
        response_id = payload_id
        http_head = f"{http_prefix}Content-Length: {len(payload)}\r\n\r\n"
        response = _serialize_record(
            "response",
            response_id,
            common_headers + payload_headers,
            http_head.encode() + payload,
        )
    auxiliary_prefix = f"{common_headers}WARC-Concurrent-To: {response_id}\r\nContent-Type: application/"
    host, _, path = target_uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "".join(
        f"{name}: {' '.join(value.split())}\r\n"
        for name, value in metadata.items()
        if value is not None
    )
    return [
        _serialize_record(
            "request",
            _new_record_id(),
            f"{auxiliary_prefix}http; msgtype=request\r\n",
            request.encode(),
        ),
        response,
        _serialize_record(
            "metadata",
            _new_record_id(),
            f"{auxiliary_prefix}warc-fields\r\n",
            fields.encode(),
        ),
    ]


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record of an uncompressed stream as a dict of the ``RECORD_SCHEMA`` fields plus ``payload``.

    Blocks are framed by their declared Content-Length alone. A malformed or truncated record raises ValueError.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n"):
            if not line:
                raise ValueError("the archive ends within the header of a record")
            header_lines.append(line)
        headers = _fields(b"".join(header_lines))
        length = dict(headers).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"a record is shorter than its declared length {length!r}")
        yield _parse_record_fields(headers, block)


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def _serialize_record(
    record_type: str, record_id: str, headers: str, block: bytes
) -> bytes:
    prefix = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n"
    return (
        f"{prefix}{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines into pairs with lower-case names, unfolding indented continuation lines."""
    text = (
        lines.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in text.split("\n"))
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def _parse_record_fields(headers: list[tuple[str, str]], block: bytes) -> dict:
    header_map = dict(headers)
    record_type = header_map.get("warc-type")
    content_type = header_map.get("content-type", "").lower()
    first_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_head, separator, payload = block.partition(b"\r\n\r\n")
        if not separator or b"\n\n" in http_head:
            http_head, _, payload = block.partition(b"\n\n")
        start_line, _, http_headers = http_head.partition(b"\n")
        first_line = start_line.decode(errors="replace").strip()
        fields = _fields(http_headers)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block), b""
    has_payload = record_type in ("response", "resource") or (
        record_type != "revisit" and bool(payload)
    )
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": record_type,
        "url": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "declared_digest": header_map.get("warc-payload-digest"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload) if has_payload else None,
        "payload_digest": (
            encode_base32(hashlib.sha1(payload).digest()) if has_payload else None
        ),
        "payload": payload if has_payload else None,
    }
