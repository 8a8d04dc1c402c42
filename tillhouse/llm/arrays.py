"""NumPy and Arrow helpers for the work inside a task, where many texts lie end to end in one array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

MEGABYTE = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``; a larger item gets a slice to itself."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int = MEGABYTE) -> Iterator[slice]:
    """Slices of whole texts of about ``limit`` bytes, which bound a task's memory however large its batches are."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and the offset of each text followed by that of the end."""
    wide = texts.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(wide.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the items of ``data`` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the length of each list."""
    return lists.flatten().to_numpy(), list_lengths(lists)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, end to end."""
    return np.repeat(starts, lengths) + positions_in_runs(lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs; 0 for an empty one."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def mix64(keys: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit keys evenly, one to one; the shifts and multipliers are those of SplitMix64."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text: split at ASCII white space, with only A to Z lower-cased."""
    return (text.as_py().lower().split() for text in texts.cast(pa.large_binary()))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, end to end, and the number of words of each text."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in split_words(texts)
    ]
    return np.concatenate(hashes), np.array([len(each) for each in hashes])


def union_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each ``a`` and ``b`` in place; ``group`` holds the least member of everyone's group."""
    while (apart := group[a] != group[b]).any():
        a, b = group[a[apart]], group[b[apart]]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]
