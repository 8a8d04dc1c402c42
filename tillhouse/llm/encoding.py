"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so duplicates,
near-duplicates and boilerplate produce identical chunks. Each repeated chunk is encoded once for the whole corpus,
and the documents that contain it are reassembled from their segments. All other documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays, bloom
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.columns import as_column, sanitize_text
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

Batches = Iterator[pa.RecordBatch]

HASH_WINDOW = 32
_GEAR = arrays.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_TOKENS_PER_BATCH = 500_000


def encode(
    docs: DataFrame,
    tokenizer: ByteBpe,
    key: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 512,
    max_filter_bytes: int = 32 * arrays.MEGABYTE,
) -> DataFrame:
    """Return the ``key`` and ``token_ids`` for each row of ``docs``, without adding special tokens.

    The ids are identical to those from encoding the full text at once. Tasks detect shared chunks with a Bloom filter
    of at most ``max_filter_bytes``. False positives are shuffled unnecessarily but do not change the result.

    Null or empty texts produce no ids, and long texts are chunked and reassembled like any other. Null keys and
    duplicate rows are encoded row by row. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    key_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(as_column(key).alias("key"), sanitize_text(text).alias("text"))
    shared_filter = sc.broadcast(
        _build_shared_chunk_filter(texts, chunk_bytes, max_filter_bytes)
    )
    chunk_kwargs = {"shared_filter": shared_filter, "chunk_bytes": chunk_bytes}
    vocabulary = sc.broadcast(tokenizer)
    output_schema = f"key {key_type}, token_ids array<int>"

    segment_schema = f"key {key_type}, row long, start long, shared boolean, digest binary, text string"
    with_row_id = texts.withColumn("row", F.monotonically_increasing_id())
    segments = materialize(
        with_row_id.mapInArrow(
            partial(_split_docs_with_shared_chunks, **chunk_kwargs), segment_schema
        ),
        "pieces",
    )
    distinct_chunks = segments.filter("shared").select("digest", "text").distinct()
    encoded_chunks = distinct_chunks.mapInArrow(
        partial(_encode_chunks, vocabulary=vocabulary), "digest binary, ids binary"
    )
    shared_segments = lookup(
        segments.filter("shared").drop("text"), encoded_chunks, "digest", "inner"
    )
    reassembled_docs = (
        shared_segments.unionByName(
            segments.filter("NOT shared"), allowMissingColumns=True
        )
        .select("row", "start", "key", "ids", "text")
        .repartition("row")
        .sortWithinPartitions("row", "start")
        .mapInArrow(
            partial(_reassemble_documents, vocabulary=vocabulary), output_schema
        )
    )
    unshared_docs = texts.mapInArrow(
        partial(_encode_unshared, vocabulary=vocabulary, **chunk_kwargs), output_schema
    )
    return unshared_docs.unionByName(reassembled_docs).withColumnRenamed("key", key)


def decode(token_ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Unknown and null ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array decodes to an empty string.
    """
    ship_package(spark := SparkSession.active())
    # All out-of-vocabulary ids map to an extra, empty entry.
    vocabulary = spark.sparkContext.broadcast(
        pa.array([*tokenizer.token_bytes, b""], pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_bytes = vocabulary.value
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, offsets = arrays.flatten_texts(
            token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
        )
        texts = arrays.binary_array(
            data, offsets[arrays.lengths_to_offsets(arrays.list_lengths(id_lists))]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        row_slices = arrays.slice_by_size(
            arrays.list_lengths(id_lists), _TOKENS_PER_BATCH
        )
        texts = pa.concat_arrays(
            [decode_batch(id_lists[rows]) for rows in row_slices],
            pa.system_memory_pool(),
        )
        # Arrow's default pool would otherwise retain tens of megabytes for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return texts

    return decode_udf(as_column(token_ids).cast("array<int>"))


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack ids as little-endian uint32, the format that trainers memory-map. A null array gives empty bytes."""
    ship_package(SparkSession.active())

    @F.arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        ids, lengths = arrays.flatten_lists(id_lists)
        return arrays.binary_array(
            ids.astype("<i4", copy=False), arrays.lengths_to_offsets(lengths)
        )

    return pack_udf(as_column(token_ids).cast("array<int>"))


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of very roughly ``chunk_bytes``, and return them in order with their text indices.

    A chunk starts at a character boundary where the gear hash of the last 32 bytes is below a threshold, unless that
    position is too close to the previous candidate or to the start of the text.
    """
    data, offsets = arrays.flatten_texts(texts)
    rolling_hash = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolling_hash[width:] += rolling_hash[:-width] << width
    boundaries = np.flatnonzero(rolling_hash < 2**32 // chunk_bytes)
    text_idx = np.searchsorted(offsets, boundaries, "right") - 1
    is_valid = (boundaries - offsets[text_idx] >= HASH_WINDOW) & (
        data[boundaries] & 0xC0 != 0x80
    )
    boundaries = boundaries[is_valid]
    text_idx = text_idx[is_valid]
    has_min_gap = (
        np.minimum(np.diff(boundaries, prepend=0), boundaries - offsets[text_idx])
        >= chunk_bytes // 4
    )
    chunks = arrays.binary_array(
        data, np.sort(np.concatenate([offsets, boundaries[has_min_gap]]))
    )
    return chunks, np.sort(
        np.concatenate([np.arange(len(texts)), text_idx[has_min_gap]])
    )


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    """Return the 128-bit digest of each chunk as a row of two uint64 values."""
    digest_bytes = b"".join(
        [blake2b(chunk, digest_size=16).digest() for chunk in chunks.to_pylist()]
    )
    return np.frombuffer(digest_bytes, np.uint64).reshape(-1, 2)


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in arrays.slice_texts_by_bytes(batch["text"])
    )


def _build_shared_chunk_filter(
    texts: DataFrame, chunk_bytes: int, max_bytes: int
) -> np.ndarray:
    def compute_chunk_keys(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            chunks, _ = split_into_chunks(batch["text"], chunk_bytes)
            yield pa.record_batch(
                {"chunk": _hash_chunks(chunks)[:, 0].astype(np.int64)}
            )

    counts = (
        texts.select("text")
        .mapInArrow(compute_chunk_keys, "chunk long")
        .groupBy("chunk")
        .count()
    )
    shared_keys = materialize(counts.filter("count > 1").select("chunk"), "shared")
    return bloom.build_filter(
        shared_keys,
        "chunk",
        min(
            bloom.filter_size_in_words(shared_keys.count(), 16), max(max_bytes // 8, 1)
        ),
    )


def _find_shared_chunks(
    texts: pa.Array, shared_filter: Broadcast, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunks, their text indices, their digests, and a mask of the shared chunks."""
    chunks, text_idx = split_into_chunks(texts, chunk_bytes)
    digests = _hash_chunks(chunks)
    is_nonempty = pc.binary_length(chunks).to_numpy() > 0
    return (
        chunks,
        text_idx,
        digests,
        is_nonempty & bloom.contains(shared_filter.value, digests[:, 0]),
    )


def _split_docs_with_shared_chunks(
    batches: Batches, shared_filter: Broadcast, chunk_bytes: int
) -> Batches:
    """For documents with shared chunks, yield one segment per shared chunk and per run of unshared chunks."""
    for batch in _split_batches(batches):
        chunks, text_idx, digests, is_shared = _find_shared_chunks(
            batch["text"], shared_filter, chunk_bytes
        )
        data, offsets = arrays.flatten_texts(chunks)
        starts = np.flatnonzero(
            is_shared | np.roll(is_shared, 1) | (np.diff(text_idx, prepend=-1) > 0)
        )
        segments = {
            "key": batch["key"].take(text_idx[starts]),
            "row": batch["row"].take(text_idx[starts]),
            "start": offsets[starts],
            "shared": is_shared[starts],
            "digest": arrays.binary_array(
                digests[is_shared].ravel(),
                arrays.lengths_to_offsets(2 * is_shared[starts]),
            ),
            "text": arrays.binary_array(data, offsets[np.append(starts, -1)]).cast(
                pa.string()
            ),
        }
        yield pa.record_batch(segments).filter(
            np.isin(text_idx[starts], text_idx[is_shared])
        )


def _encode_unshared(
    batches: Batches, vocabulary: Broadcast, shared_filter: Broadcast, chunk_bytes: int
) -> Batches:
    for batch in _split_batches(batches):
        _, text_idx, _, is_shared = _find_shared_chunks(
            batch["text"], shared_filter, chunk_bytes
        )
        unshared = batch.filter(~np.isin(np.arange(len(batch)), text_idx[is_shared]))
        yield _build_encoded_batch(
            unshared["key"],
            [vocabulary.value.encode(text) for text in unshared["text"].to_pylist()],
        )


def _shuffled_id_type(tokenizer: ByteBpe) -> np.dtype:
    return np.min_scalar_type(len(tokenizer.token_bytes))


def _encode_chunks(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch in _split_batches(batches):
        tokenizer, id_type = vocabulary.value, _shuffled_id_type(vocabulary.value)
        ids = [
            np.array(tokenizer.encode(chunk), id_type).tobytes()
            for chunk in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"digest": batch["digest"], "ids": pa.array(ids, pa.binary())}
        )


def _reassemble_documents(batches: Batches, vocabulary: Broadcast) -> Batches:
    """Reassemble encoded documents from segments, which must be sorted by ``row`` and ``start``."""
    if (first_batch := next(batches, None)) is None:
        return
    tokenizer = vocabulary.value
    id_type = _shuffled_id_type(vocabulary.value)

    def get_token_ids(segment: dict) -> list[int]:
        if segment["ids"] is None:
            return tokenizer.encode(segment["text"])
        return np.frombuffer(segment["ids"], id_type).tolist()

    sorted_segments = (
        segment
        for batch in chain([first_batch], batches)
        for segment in batch.to_pylist()
    )
    keys, documents, token_count = [], [], 0
    for _, group in groupby(sorted_segments, itemgetter("row")):
        segments = list(group)
        keys.append(segments[0]["key"])
        documents.append(
            tokenizer.join([get_token_ids(segment) for segment in segments])
        )
        if (token_count := token_count + len(documents[-1])) >= _TOKENS_PER_BATCH:
            yield _build_encoded_batch(
                pa.array(keys, first_batch["key"].type), documents
            )
            keys, documents, token_count = [], [], 0
    yield _build_encoded_batch(pa.array(keys, first_batch["key"].type), documents)


def _build_encoded_batch(keys: pa.Array, documents: list[list[int]]) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": keys, "token_ids": pa.array(documents, pa.list_(pa.int32()))}
    )
