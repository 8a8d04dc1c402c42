"""Blocked Bloom filters that store a key's four bits in one 64-bit word, so a lookup takes one memory read.

Keys must be uniformly distributed hashes: the low 24 bits select the four bits, and the high 40 select the word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def filter_size_in_words(key_count: int, bits_per_key: int) -> int:
    """Return the filter size in words. The false positive rate is about 3% at 8 bits per key, and 0.5% at 16."""
    return key_count * bits_per_key // 64 + 1


def add(words: np.ndarray, keys: np.ndarray) -> None:
    np.bitwise_or.at(words, _word_index(keys, len(words)), _bit_mask(keys))


def contains(
    words: np.ndarray,
    keys: np.ndarray,
    start: np.ndarray | int = 0,
    size: np.ndarray | None = None,
) -> np.ndarray:
    """Check whether each key may be present. For concatenated filters, ``start`` and ``size`` select the filter."""
    mask = _bit_mask(keys)
    return (
        words[start + _word_index(keys, len(words) if size is None else size)] & mask
        == mask
    )


def build_filter(df: DataFrame, key_column: str, size: int) -> np.ndarray:
    """Build a Bloom filter of a key column on the executors, collecting at most ``size`` words to the driver."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key_column}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index = F.shiftrightunsigned(key_column, _WORD_SHIFT) % size
    nonzero_words = (
        df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _word_index(keys: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (keys >> _WORD_SHIFT).view(np.int64) % size


def _bit_mask(keys: np.ndarray) -> np.ndarray:
    mask = np.zeros_like(keys)
    for shift in _BIT_SHIFTS:
        mask |= np.uint64(1) << ((keys >> shift) & 63)
    return mask
