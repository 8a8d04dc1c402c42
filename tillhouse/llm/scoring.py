"""Document scoring with the n-gram model, plus an exact unigram baseline for comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, ngram_model
from tillhouse.llm.columns import as_column, sanitize_text
from tillhouse.llm.ngram_model import NgramModel
from tillhouse.llm.shipping import ship_package
from tillhouse.session import materialize

Batches = Iterator[pa.RecordBatch]
LevelLookup = Callable[[np.ndarray], np.ndarray]
SliceScorer = Callable[[pa.RecordBatch, LevelLookup], pa.RecordBatch]

# Each shard replica serves roughly the total number of lookups issued by this many text slices.
_SLICES_PER_COPY = 4


@dataclass(frozen=True)
class Interpolation:
    """Interpolated smoothing: blends each order's estimate with the next lower order, down to the add-one unigram.

    A context seen ``c`` times has weight ``trust * c / (c + doubt)``, which down-weights rare contexts.
    """

    documents: int
    denominator: int
    trust: float
    doubt: float

    def log_probabilities(
        self, levels: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability from ``levels``, the quantized n-gram counts with one row per order.

        An n-gram's count is capped at those of its prefix and suffix, which corrects most filter false positives.
        """
        capped_levels = levels[0]
        probability = np.minimum(
            (ngram_model.dequantise_levels(capped_levels) + 1) / self.denominator, 1
        )
        for raw_levels in levels[1:]:
            ctx_levels = ngram_model.lag_within_text(
                capped_levels, token_counts, self.documents.bit_length()
            )
            capped_levels = np.minimum(
                raw_levels, np.minimum(ctx_levels, capped_levels)
            )
            ctx_counts = ngram_model.dequantise_levels(ctx_levels)
            counts = ngram_model.dequantise_levels(capped_levels)
            probability += (
                self.trust
                * (counts - ctx_counts * probability)
                / (ctx_counts + self.doubt)
            )
        return arrays.run_sums(np.log10(probability), token_counts)


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    key: str = "doc_id",
    text: str = "text",
    trust: float = 0.5,
    doubt: float = 100.0,
    max_broadcast_bytes: int = 128 * arrays.MEGABYTE,
    max_broadcast_words: int = 1_000_000,
    portion_bytes: int = 2 * arrays.MEGABYTE,
) -> DataFrame:
    """Score each row of ``docs``, returning ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under exact
    unigram counts with add-one smoothing. ``n_known`` is the number of the text's tokens seen in training.

    The three size limits affect only the execution plan, never the result. The filter is broadcast if it fits in
    ``max_broadcast_bytes``; otherwise it stays sharded and lookups are shuffled to the shards. Counts for up to
    ``max_broadcast_words`` of the most frequent words are broadcast, and only rarer words need a join. Each task
    processes about ``portion_bytes`` of text at a time, without splitting documents.

    A null or empty text consists of just the end token, and long texts are not truncated. Duplicate rows and rows with
    null keys are scored independently. A model trained on no data scores everything 0. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if not (0 <= trust < 1 and doubt > 0):
        raise ValueError("trust must be from 0 to below 1, and doubt positive")
    ship_package(docs.sparkSession)
    smoothing = Interpolation(
        model.documents, model.tokens + model.distinct_tokens + 1, trust, doubt
    )
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model, max_broadcast_words)
    )
    score = partial(
        _score_slice,
        order=model.order,
        smoothing=smoothing,
        frequent_words=frequent_words,
    )
    output_schema = (
        f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, known long, log_counts double, "
        "rare_words array<long>, score double"
    )
    texts = docs.select(as_column(key).alias("key"), sanitize_text(text).alias("text"))
    strategy = (
        _score_by_broadcast
        if model.filter_bytes <= max_broadcast_bytes
        else _score_by_shards
    )
    scored = strategy(texts, model, score, output_schema, portion_bytes)
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare = scored.select("row", F.explode("rare_words").alias("word")).join(
        model.word_counts(), "word"
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        F.expr("known + ifnull(rare, 0) AS n_known"),
        F.expr(
            f"log_counts + ifnull(rare_logs, 0) - n_tokens * log10({smoothing.denominator}) AS base_score"
        ),
        "score",
    )


def _collect_frequent_words(
    model: NgramModel, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted word hashes and their counts for the top frequency levels that together fit in ``max_words``."""
    words = model.word_counts().withColumn("level", F.floor(F.log2("count")))
    min_level, total_words = 64, 0
    for level, num_words in sorted(
        words.groupBy("level").count().collect(), reverse=True
    ):
        if (total_words := total_words + num_words) > max_words:
            break
        min_level = level
    frequent = (
        words.filter(F.col("level") >= min_level)
        .drop("level")
        .toArrow()
        .sort_by("word")
    )
    # Append a sentinel with count 0 so that binary search always returns a valid index.
    return np.append(frequent["word"].to_numpy(), 2**63 - 1), np.append(
        frequent["count"].to_numpy(), 0
    )


def _collect_filter(model: NgramModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect all filter shards into one array of 64-bit words, and return it with each shard's offset and size."""
    filter_words = np.empty(model.filter_bytes // 8, np.uint64)
    offset = 0
    starts, sizes = np.zeros((2, model.shard_count), np.int64)
    for shard, content in model.shards.select("shard", "filter").toLocalIterator():
        starts[shard], sizes[shard] = offset, len(content) // 8
        filter_words[offset : (offset := offset + len(content) // 8)] = np.frombuffer(
            content, np.uint64
        )
    return filter_words, starts, sizes


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _score_slice(
    portion: pa.RecordBatch,
    lookup_levels: LevelLookup,
    order: int,
    smoothing: Interpolation,
    frequent_words: Broadcast,
) -> pa.RecordBatch:
    """Score each text, count its frequent words and list its rare words. ``lookup_levels`` takes distinct n-grams."""
    keys, token_counts = ngram_model.hash_ngrams(portion["text"], order)
    ngrams, indices = _dictionary_encode(keys.ravel())
    indices = indices.reshape(keys.shape)
    tokens = keys[0].view(np.int64)
    # Distinct n-grams are ordered by first occurrence, so the unigrams come first.
    (words, word_counts), unigrams = frequent_words.value, ngrams[
        : indices[0].max() + 1
    ].view(np.int64)
    positions = np.searchsorted(words, unigrams)
    counts = np.where(words[positions] == unigrams, word_counts[positions], 0)[
        indices[0]
    ]
    known_counts = arrays.run_sums(counts > 0, token_counts)
    return pa.record_batch(
        {
            "key": portion["key"],
            "n_tokens": token_counts,
            "known": known_counts,
            "log_counts": arrays.run_sums(np.log10(counts + 1), token_counts),
            "rare_words": arrays.list_array(
                tokens[counts == 0], token_counts - known_counts
            ),
            "score": smoothing.log_probabilities(
                lookup_levels(ngrams)[indices], token_counts
            ),
        }
    )


def _score_by_broadcast(
    texts: DataFrame,
    model: NgramModel,
    score: SliceScorer,
    layout: str,
    portion_bytes: int,
) -> DataFrame:
    """Score texts against a broadcast copy of the full filter to avoid a shuffle."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(_collect_filter(model))
    max_level = model.highest_level

    def lookup_levels(ngrams: np.ndarray) -> np.ndarray:
        filter_words, starts, sizes = broadcast_filter.value
        shard_ids = ngram_model.assign_shards(ngrams, len(starts))
        return ngram_model.probe_levels(
            filter_words, ngrams, starts[shard_ids], sizes[shard_ids], max_level
        )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in arrays.slice_texts_by_bytes(batch["text"], portion_bytes):
                yield score(batch[row_slice], lookup_levels)

    return texts.mapInArrow(score_batches, layout)


def _score_by_shards(
    texts: DataFrame,
    model: NgramModel,
    score: SliceScorer,
    layout: str,
    portion_bytes: int,
) -> DataFrame:
    """Score via sharded lookups: each slice sends one row of distinct n-grams per shard and gets a byte per n-gram.

    Rows are sliced by row ID and n-grams are sharded by hash, so duplicates and frequent words cannot create a hot key.
    Requested n-grams are sorted and shards are range-partitioned, so responses only need to be sorted by shard.
    """
    order = model.order
    shard_count = model.shard_count
    max_level = model.highest_level

    def build_requests(portion: pa.Table) -> pa.Table:
        keys, _ = ngram_model.hash_ngrams(portion["text"].combine_chunks(), order)
        ngrams = np.sort(_dictionary_encode(keys.ravel())[0])
        shard_ids, offsets = ngram_model.find_shard_boundaries(ngrams, shard_count)
        slice_ids = pa.repeat(portion["portion"][0], len(shard_ids))
        return pa.table(
            {
                "portion": slice_ids,
                "shard": shard_ids,
                "ngrams": arrays.binary_array(ngrams, offsets),
            }
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        filter_words = np.frombuffer(b"".join(shard["filter"].to_pylist()), np.uint64)
        data, offsets = arrays.flatten_texts(requests["ngrams"].combine_chunks())
        ngrams = data.view(np.uint64)
        starts = np.zeros(len(ngrams), np.int64)
        levels = ngram_model.probe_levels(
            filter_words, ngrams, starts, starts + len(filter_words), max_level
        )
        packed = arrays.binary_array(levels, offsets // ngrams.itemsize)
        return requests.select(["portion", "shard"]).append_column("levels", packed)

    def score_cogroup(portion: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_levels(ngrams: np.ndarray) -> np.ndarray:
            levels = np.empty(len(ngrams), np.int8)
            levels[ngrams.argsort()] = arrays.flatten_texts(
                responses.sort_by("shard")["levels"].combine_chunks()
            )[0]
            return levels

        return pa.Table.from_batches(
            [score(portion.combine_chunks().to_batches()[0], lookup_levels)]
        )

    indexed = texts.withColumns(
        {"row": F.monotonically_increasing_id(), "bytes": F.octet_length("text") + 8}
    )
    indexed = materialize(indexed, "texts")
    slice_count = (indexed.agg(F.sum("bytes")).first()[0] or 0) // portion_bytes + 1
    replica_count = slice_count // (shard_count * _SLICES_PER_COPY) + 1
    sliced = indexed.select(
        "key", "text", F.pmod(F.xxhash64("row"), F.lit(slice_count)).alias("portion")
    )
    requests = sliced.groupBy("portion").applyInArrow(
        build_requests, "portion long, shard long, ngrams binary"
    )
    requests_by_replica = requests.withColumn(
        "copy", F.col("portion") % replica_count
    ).groupBy("shard", "copy")
    shard_replicas = model.shards.selectExpr(
        "shard", "filter", f"explode(sequence(0L, {replica_count - 1})) AS copy"
    )
    cogrouped = requests_by_replica.cogroup(shard_replicas.groupBy("shard", "copy"))
    responses = cogrouped.applyInArrow(
        probe_shard, "portion long, shard long, levels binary"
    )
    return (
        sliced.groupBy("portion")
        .cogroup(responses.groupBy("portion"))
        .applyInArrow(score_cogroup, layout)
    )
