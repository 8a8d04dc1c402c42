"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

An n-gram seen ``c`` times is added to the filter once for each level from 1 to ``1 + floor(log2 c)``. A lookup probes
successive levels until one fails, so it may overestimate the level, with geometrically decreasing probability, but
never underestimates it (Talbot and Osborne, 2007).

The filter is sharded by n-gram hash range and each shard is sized for its entries, so it grows with the corpus at a
constant false positive rate. Each shard also stores its exact unigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import arrays, bloom
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.shipping import ship_package
from tillhouse.session import materialize

# The end token is the empty string and start tokens are spaces, so neither can collide with a real word.
END_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b""))
SLICE_BYTES = 6 * arrays.MEGABYTE


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` is a materialized table of each shard's filter, word hashes and exact word counts."""

    shards: DataFrame
    shard_count: int
    order: int
    documents: int
    tokens: int
    distinct_tokens: int
    filter_bytes: int

    @property
    def highest_level(self) -> int:
        """The maximum level to probe, since no n-gram count can exceed the total token count."""
        return (self.tokens + self.distinct_tokens + 1).bit_length()

    def word_counts(self) -> DataFrame:
        """Return the hash of each distinct training token as ``word``, with its exact ``count``."""
        return self.shards.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )


def train_ngram_model(
    docs: DataFrame,
    text: str = "text",
    order: int = 2,
    bits_per_entry: int = 8,
    text_bytes_per_shard: int = 4 * arrays.MEGABYTE,
) -> NgramModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the full text of each document.

    Tokens are the ASCII-lowercased words followed by one end token; null or empty texts have only the end token.
    Duplicate rows are counted each time. Tasks pre-aggregate counts before the shuffle, so even the most frequent
    word produces only one entry per batch slice. N-grams are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    ship_package(docs.sparkSession)
    texts = docs.select(sanitize_text(text).alias("text"))
    doc_count, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    shard_count = (text_bytes or 0) // text_bytes_per_shard + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_texts_by_bytes(batch["text"], SLICE_BYTES):
                for ngram_length, keys in enumerate(
                    hash_ngrams(batch["text"][rows], order)[0], start=1
                ):
                    yield _counts_by_shard(keys, ngram_length, shard_count)

    def build_shard(shard_rows: pa.Table) -> pa.Table:
        return _build_shard(shard_rows, bits_per_entry)

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, length long, keys binary, counts binary"
    )
    shard_schema = "shard long, filter binary, words array<long>, counts array<long>, tokens long, kinds long, bytes long"
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, shard_schema),
        "ngram_shards",
    )
    totals = shards.agg(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "kinds", "bytes"))
    ).first()
    return NgramModel(shards, shard_count, order, doc_count, *totals)


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text token counts. Row ``n - 1`` holds the n-gram ending at each token."""
    word_hashes, word_counts = arrays.hash_words(texts)
    keys = np.empty((order, len(word_hashes) + len(texts)), np.uint64)
    keys[0] = np.insert(word_hashes, np.cumsum(word_counts), END_TOKEN_HASH)
    for row in range(1, order):
        contexts = lag_within_text(
            keys[row - 1], word_counts + 1, at_start=xxh3_64_intdigest(b" " * row)
        )
        keys[row] = arrays.mix64(contexts * arrays.ODD_MULTIPLIER + keys[0])
    return keys, word_counts + 1


def lag_within_text(
    values: np.ndarray, token_counts: np.ndarray, at_start: int
) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``at_start`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[arrays.lengths_to_offsets(token_counts)[:-1]] = at_start
    return shifted


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shard_count) >> 32).view(np.int64)


def find_shard_boundaries(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shards present in ``sorted_keys`` and their start offsets, followed by the final end offset."""
    shards = assign_shards(sorted_keys, shard_count)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(sorted_keys))


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to log2 levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.concatenate([[0], 1.5 * 2.0 ** np.arange(127) - 0.5])[levels]


def probe_levels(
    filter_words: np.ndarray,
    keys: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    max_level: int,
) -> np.ndarray:
    """Return each key's level, up to ``max_level``. ``offsets`` and ``sizes`` locate its filter in ``filter_words``."""
    levels = np.zeros(len(keys), np.int8)
    active = np.flatnonzero(sizes)
    for level in range(1, max_level + 1):
        active = active[
            bloom.contains(
                filter_words,
                _hash_with_level(keys[active], level),
                offsets[active],
                sizes[active],
            )
        ]
        levels[active] = level
    return levels


def _hash_with_level(keys: np.ndarray, level: int) -> np.ndarray:
    return arrays.mix64(keys + np.uint64(level))


def _counts_by_shard(
    keys: np.ndarray, ngram_length: int, shard_count: int
) -> pa.RecordBatch:
    """Return one row per shard, with its distinct keys and their counts packed as bytes."""
    keys, counts = np.unique(keys, return_counts=True)
    shards, offsets = find_shard_boundaries(keys, shard_count)
    return pa.record_batch(
        {
            "shard": shards,
            "length": np.full(len(shards), ngram_length),
            "keys": arrays.binary_array(keys, offsets),
            "counts": arrays.binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _merge_counts(shard_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(
        np.frombuffer(b"".join(shard_rows["keys"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    counts = np.frombuffer(b"".join(shard_rows["counts"].to_pylist()), np.uint32)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _build_shard(shard_rows: pa.Table, bits_per_entry: int) -> pa.Table:
    is_unigram = shard_rows["length"].to_numpy() == 1
    (word_hashes, word_counts), (ngram_hashes, ngram_counts) = _merge_counts(
        shard_rows.filter(is_unigram)
    ), _merge_counts(shard_rows.filter(~is_unigram))
    keys = np.concatenate([word_hashes, ngram_hashes])
    levels = quantise_counts(np.concatenate([word_counts, ngram_counts]))
    filter_words = np.zeros(
        bloom.filter_size_in_words(int(levels.sum()), bits_per_entry), np.uint64
    )
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        bloom.add(filter_words, _hash_with_level(keys, level))
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            "filter": [filter_words.tobytes()],
            "words": arrays.list_array(word_hashes.view(np.int64), [len(word_hashes)]),
            "counts": arrays.list_array(word_counts, [len(word_hashes)]),
            "tokens": [word_counts.sum()],
            "kinds": [len(word_hashes)],
            "bytes": [filter_words.nbytes],
        }
    )
