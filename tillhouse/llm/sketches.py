"""Document fingerprinting with scaled MinHash (FracMinHash) sketches.

A sketch keeps every shingle hash in a fixed fraction at the bottom of the hash range. Its size grows with the text,
and shingles are sampled consistently across texts. Unlike a fixed-size sketch, it can therefore estimate containment
between texts of very different lengths, such as a paragraph and a book, and sketches can be merged by set union.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.columns import as_column, sanitize_text
from tillhouse.llm.shipping import ship_package

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the text's sorted, distinct 63-bit word shingle hashes in the lowest ``fraction`` of the hash range.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    If no hash is below the threshold, the minimum is kept, so a sketch is empty only for null text or zero words.
    """
    ship_package(SparkSession.active())
    max_hash = _max_sampled_hash(fraction)

    @F.arrow_udf("array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_texts_by_bytes(texts)
        return pa.concat_arrays(
            [
                _compute_sketches(texts[row_slice], max_hash, shingle_words)
                for row_slice in slices
            ]
        )

    return sketch_udf(sanitize_text(text))


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Add each text's ``sketch`` as the column named by ``into``, without a shuffle. Long texts are not truncated.

    Identical texts have identical sketches; null, empty and blank texts have an empty one. All rows, including duplicates,
    and other columns are preserved; an existing ``into`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(into, sketch(text, fraction))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate from two sketches the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` returns 1 if ``reference`` is also empty, and 0 otherwise. A null sketch returns null.
    """
    query = as_column(query)
    reference = as_column(reference)
    overlap_ratio = F.try_divide(
        F.array_size(F.array_intersect(query, reference)), F.array_size(query)
    )
    return F.when(
        F.array_size(query) == 0, (F.array_size(reference) == 0).cast("double")
    ).otherwise(overlap_ratio)


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate shingle Jaccard similarity from two sketches; 1 if both are empty, null if either is null."""
    left, right = as_column(left), as_column(right)
    n_union = F.array_size(F.array_union(left, right))
    return F.when(n_union == 0, 1.0).otherwise(
        F.try_divide(F.array_size(F.array_intersect(left, right)), n_union)
    )


def merge_sketches(
    left: Column | str, right: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Merge two sketches into the exact sketch of their combined shingles. Both must be built with ``fraction``."""
    union = F.sort_array(F.array_union(as_column(left), as_column(right)))
    max_hash = _max_sampled_hash(fraction)
    return F.filter(union, lambda value, i: (value <= max_hash) | (i == 0))


def as_hex(hashes: Column | str) -> Column:
    """Format a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(as_column(hashes), lambda value: F.lpad(F.hex(value), 16, "0")),
            "",
        )
    )


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1


def _compute_sketches(texts: pa.Array, max_hash: int, shingle_words: int) -> pa.Array:
    word_hashes, word_counts = arrays.hash_words(texts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    # Zero-pad each text so that a short text's single shingle never includes words from the next text.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), shingle_words), 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts + shingle_words)[:-1], shingle_counts
    )
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        combined = combined * arrays.ODD_MULTIPLIER + padded[starts + offset]
    hashes = (arrays.mix64(combined) >> 1).view(np.int64)
    hashes_by_text = np.split(hashes, np.cumsum(shingle_counts)[:-1])
    sketches = [
        sorted(set(h[h <= max(max_hash, h.min())].tolist())) if len(h) else []
        for h in hashes_by_text
    ]
    return pa.array(sketches, pa.list_(pa.int64()))
