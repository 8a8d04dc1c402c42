"""Write pages to WARC web archives and read archives back as one nested row per capture."""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays, warc_format
from tillhouse.llm.columns import as_column, sanitize_text
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.sources.filesystem import Folder

Batches = Iterator[pa.RecordBatch]

KEY_FIELD = "page-id"
RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
_BATCH_BYTES = 8 * arrays.MEGABYTE


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Write request, response and metadata records for each page, and return the number of ``captures`` per ``file``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key gets the
    response record, and the others get a revisit record that references it. The key is stored in the metadata record.
    Each task streams one ``.warc.gz``, with one gzip member per record, to a temporary path and renames it on
    completion, so a retried task overwrites its own file. PyArrow must be able to access the folder from all executors.

    Null HTML becomes an empty payload, long payloads are not truncated, and a null URL becomes ``about:blank``. Null
    keys sort lowest. Duplicate rows each produce a capture, and only one of the rows tied for the largest key gets the
    response. Other columns are ignored, and an empty input writes no files.
    """
    ship_package(pages.sparkSession)
    payload = sanitize_text(html).cast("binary")
    hashed_pages = pages.select(
        as_column(key).alias("key"),
        sanitize_text(url).alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    duplicates = by_digest.agg(
        F.max("key").alias("largest"), F.count("*").alias("copies")
    ).where("copies > 1")
    annotated = lookup(
        hashed_pages, materialize(duplicates, "repeated_payloads"), "sha1"
    )
    has_max_key = F.expr("copies IS NOT NULL AND key <=> largest")
    is_canonical = F.row_number().over(Window.partitionBy("sha1").orderBy("url")) == 1
    captures = (
        annotated.where(~has_max_key)
        .withColumn("stored", F.col("copies").isNull())
        .unionByName(annotated.where(has_max_key).withColumn("stored", is_canonical))
        .selectExpr(
            "string(key) AS key",
            "url",
            "sha1",
            "copies",
            "if(stored, payload, NULL) AS payload",
        )
    )
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    write_partition = partial(
        _write_file,
        folder=output_folder.location,
        run=uuid.uuid4(),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        level=compression_level,
    )
    return materialize(
        captures.mapInArrow(write_partition, "file string, captures long"), "archives"
    )


def read_records(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    record_types: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files under the folder, returning one row per record.

    Files are streamed, so a task buffers only a few megabytes regardless of file size. ``first_line`` and ``fields``
    hold the block's HTTP start line and headers, or its metadata. ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) are computed from the raw bytes, without transfer decoding. A malformed or truncated file fails the job
    with an error that names the file.
    """
    ship_package(spark)
    schema = StructType.fromDDL(
        warc_format.RECORD_SCHEMA + (", payload binary" if with_payloads else "")
    )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("file"))
    return files.mapInArrow(
        partial(_read_files, layout=to_arrow_schema(schema), record_types=record_types),
        schema,
    )


def read_captures(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the archives under the folder as captures (see ``assemble_captures``), optionally with their ``payload``.

    Captures are assembled without payloads, which are read in a second pass only if ``with_payloads`` is set.
    """
    captures = assemble_captures(
        materialize(
            read_records(
                spark, folder, False, RESPONSE_RECORD_TYPES + AUXILIARY_RECORD_TYPES
            ),
            "records",
        )
    )
    if not with_payloads:
        return captures
    payloads = read_records(spark, folder, True, ("response", "resource")).selectExpr(
        "record_id AS holder", "payload"
    )
    keyed_captures = captures.withColumn(
        "holder", F.coalesce("response.refers_to", "capture_id")
    )
    return lookup(keyed_captures, payloads.dropDuplicates(["holder"]), "holder").drop(
        "holder"
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with ``capture_id``, ``url``, ``date``, ``response``, ``requests`` and ``metadata``.

    A capture is a response, revisit or resource record plus the records linked to it by WARC-Concurrent-To. Links are
    followed transitively, in both directions and across files. A revisit reports the size and digest of the payload
    it references, or nulls if that payload is missing.

    A record linked to several captures is assigned to the nearest one, with ties broken by the smallest ID. An orphan
    record becomes its own capture with a null response. Duplicate records count once, and records of other types or
    without an ID are dropped.
    """
    with_ids = records.where("record_id IS NOT NULL")
    responses, auxiliary = (
        with_ids.where(F.col("record_type").isin(*types))
        for types in (RESPONSE_RECORD_TYPES, AUXILIARY_RECORD_TYPES)
    )

    def collect_records(record_type: str) -> Column:
        record = F.when(
            F.col("record_type") == record_type,
            F.struct("record_id", "first_line", "fields"),
        )
        return F.sort_array(F.collect_set(record))

    grouped = (
        _propagate_capture_ids(auxiliary, responses)
        .repartition("capture_id")
        .groupBy("capture_id")
        .agg(
            F.min(F.struct("date", "url")).alias("earliest"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return (
        _resolve_responses(responses)
        .join(grouped, "capture_id", "full")
        .select(
            "capture_id",
            F.coalesce("url", "earliest.url").alias("url"),
            F.coalesce("date", "earliest.date").try_cast("timestamp").alias("date"),
            "response",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("requests", "metadata")
            ),
        )
    )


def metadata_field(name: str) -> Column:
    """Return the first value of the named field in a capture's metadata, or null if it is absent."""
    fields = F.flatten(F.col("metadata.fields"))
    return F.get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def _propagate_capture_ids(auxiliary: DataFrame, responses: DataFrame) -> DataFrame:
    """Propagate response IDs to linked auxiliary records, breadth-first. Typical archives need one iteration."""
    pending = auxiliary.select(
        "record_id",
        "record_type",
        "url",
        "date",
        "concurrent_to",
        "first_line",
        "fields",
    )
    frontier = responses.withColumn("capture_id", F.col("record_id"))
    assigned = None
    while True:
        edges = pending.select("record_id", F.explode("concurrent_to").alias("other"))
        frontier_ids = frontier.selectExpr("record_id AS other", "capture_id")
        links = frontier.select(
            F.explode("concurrent_to").alias("record_id"), "capture_id"
        ).unionByName(edges.join(frontier_ids, "other").drop("other"))
        joined = pending.join(
            links.groupBy("record_id").agg(F.min("capture_id").alias("capture_id")),
            "record_id",
            "left",
        )
        joined = materialize(joined, "companions")
        matched_count, total_count = joined.agg(
            F.count("capture_id"), F.count("*")
        ).first()
        converged = matched_count in (0, total_count)
        frontier = joined if converged else joined.where("capture_id IS NOT NULL")
        assigned = frontier if assigned is None else assigned.unionByName(frontier)
        if converged:
            return assigned.withColumn(
                "capture_id", F.coalesce("capture_id", "record_id")
            )
        pending = joined.where("capture_id IS NULL").drop("capture_id")


def _resolve_responses(responses: DataFrame) -> DataFrame:
    """Resolve revisits against their original records and return one ``response`` struct per distinct record ID."""
    originals = responses.where("record_type != 'revisit'").withColumn(
        "refers_to", F.lit(None).cast("string")
    )
    payloads = originals.selectExpr(
        "record_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = responses.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    response = F.struct(
        "record_type",
        F.regexp_extract("first_line", r"^\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.col("fields").alias("headers"),
        "refers_to",
        "declared_digest",
        "payload_bytes",
        "payload_digest",
    )
    resolved = originals.unionByName(revisits.join(payloads, "refers_to", "left"))
    deduplicated = resolved.withColumnRenamed("record_id", "capture_id").dropDuplicates(
        ["capture_id"]
    )
    return deduplicated.select("capture_id", "url", "date", response.alias("response"))


def _write_file(
    batches: Batches, folder: str, run: uuid.UUID, date: str, level: int
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    task, (file_system, path) = TaskContext.get(), warc_format.resolve_file_system(
        folder
    )
    file_name = f"pages-{run.hex}-{task.partitionId():06d}.warc.gz"
    capture_count = 0
    temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=arrays.MEGABYTE
    ) as stream:
        for batch in chain([first_batch], batches):
            for page in (
                page
                for start in range(0, len(batch), 256)
                for page in batch.slice(start, 256).to_pylist()
            ):
                # Derive a shared payload's record ID from its digest so revisits in other tasks can reference it.
                payload_id = (
                    uuid.uuid5(run, page["sha1"].hex())
                    if page["copies"]
                    else uuid.uuid4()
                )
                for record in warc_format.build_capture_records(
                    page["url"],
                    date,
                    page["sha1"],
                    page["payload"],
                    f"<{payload_id.urn}>",
                    {KEY_FIELD: page["key"]},
                ):
                    stream.write(
                        zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)
                    )
            capture_count += len(batch)
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "captures": [capture_count]}
    )


def _read_files(
    batches: Batches, layout: pa.Schema, record_types: Sequence[str] | None
) -> Batches:
    buffer, buffered_bytes = [], 0
    for location in (
        unquote(file) for batch in batches for file in batch["file"].to_pylist()
    ):
        file_system, path = warc_format.resolve_file_system(location)
        with io.BufferedReader(
            file_system.open_input_stream(path), arrays.MEGABYTE
        ) as stream:
            try:
                for record in warc_format.parse_records(stream):
                    if record_types is None or record["record_type"] in record_types:
                        buffer.append(record)
                        buffered_bytes += 2048 + (record["payload_bytes"] or 0)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, layout)
                        buffer, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(
                    f"cannot read the archive {location}: {error}"
                ) from error
    yield pa.RecordBatch.from_pylist(buffer, layout)
