"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import split_words
from tillhouse.llm.columns import (
    as_column,
    row_digest,
    unique_column_name,
    sanitize_text,
)
from tillhouse.llm.hamming import find_hamming_edges
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

SEED = 42
_HASHES_PER_VOTE = 32_768


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or all words, for
    shorter texts) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half
    of the hashes, so ties give 0. Null texts and texts with no words have fingerprint 0.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(words, shingle_words)
                for words in split_words(texts)
            ],
            pa.int64(),
        )

    return simhash_udf(sanitize_text(text))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` (the group's minimum key) for each row of ``docs``.

    Groups are connected components, with edges between fingerprints within Hamming distance ``radius``. Fingerprints
    are deduplicated before comparison, so this tolerates heavy skew, such as one text making up a third of the corpus.

    Null, empty and blank texts share fingerprint 0, and long texts are not truncated. Duplicate rows are preserved.
    Rows with null keys are grouped normally; ``component_id`` is null only if every key in the group is null.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    hashed = docs.select(
        as_column(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    grouped = _group_fingerprints(hashed, F.col("key"), radius)
    component_ids = grouped.groupBy("group_id").agg(F.min("best").alias("component_id"))
    components = lookup(grouped, component_ids, "group_id").select(
        "fingerprint", "component_id"
    )
    return lookup(hashed, components, "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, keeping all columns of the row with the minimum key.

    Null keys sort last, and ties are broken by a digest of the full row. Exact duplicate rows are kept once. Texts are
    shuffled only if Spark finds the set of retained digests too large to broadcast.
    """
    digest = row_digest(docs)
    hashed = docs.select(
        as_column(key).alias("key"),
        digest.alias("digest"),
        as_column(text).alias("text"),
    )
    hashed = hashed.select(
        "key", "digest", simhash("text", shingle_words).alias("fingerprint")
    )
    rank = F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest", "count")
    grouped = _group_fingerprints(hashed.groupBy(hashed.columns).count(), rank, radius)
    canonical = (
        grouped.groupBy("group_id")
        .agg(F.min("best").alias("best"))
        .select("best.digest", "best.count")
    )
    canonical = materialize(canonical, "kept")
    join_key = unique_column_name(docs, "digest")

    def semi_join_docs(df: DataFrame) -> DataFrame:
        return docs.withColumn(join_key, digest).join(
            df.select(F.col("digest").alias(join_key)), join_key, "left_semi"
        )

    unique_docs = semi_join_docs(canonical.filter("count = 1")).drop(join_key)
    dup_digests = canonical.filter("count > 1")
    if dup_digests.isEmpty():
        return unique_docs
    # Re-key so that deduplication doesn't depend on the join's partitioning, which lets Spark split skewed partitions.
    deduped_docs = (
        semi_join_docs(dup_digests)
        .withColumn(join_key, F.hex(join_key))
        .dropDuplicates([join_key])
    )
    return unique_docs.union(deduped_docs.drop(join_key))


def _group_fingerprints(df: DataFrame, rank: Column, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum rank of its rows (``best``) and its ``group_id``."""
    vertices = materialize(
        df.groupBy("fingerprint").agg(F.min(rank).alias("best")),
        "distinct_fingerprints",
    )
    return connected_components(
        vertices,
        "fingerprint",
        find_hamming_edges(vertices.select("fingerprint"), radius),
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_VOTE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )
