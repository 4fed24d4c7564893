"""Vectorised text handling inside Arrow tasks: byte-bounded slices, words, repeated windows.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def slice_bounds(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive runs of rows that hold about ``limit`` bytes; a larger row is a run of its own."""
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n
    if len(sizes):
        yield start, len(sizes)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes per text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def by_slices(texts: pa.Array, function, limit: int = SLICE_BYTES) -> pa.Array:
    """``function`` over byte-bounded slices of ``texts``, so memory does not follow the batch's row count."""
    parts = [function(texts.slice(a, b - a)) for a, b in slice_bounds(text_sizes(texts), limit)]
    found = pa.concat_arrays(parts) if parts else function(texts)
    pa.default_memory_pool().release_unused()
    return found


def over_texts(text: Column, function, result: str, limit: int = SLICE_BYTES) -> Column:
    """A column of ``function`` applied to Arrow arrays of the texts, in byte-bounded slices."""

    @F.arrow_udf(result)
    def applied(texts: pa.Array) -> pa.Array:
        return by_slices(texts, function, limit)

    return applied(text.cast("string"))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words per text, each word's index into the distinct words, and the distinct words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.bincount(owner[full], minlength=len(texts))
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return counts, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs with the given lengths, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_keys(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """One 64-bit key per run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    key = np.full(n, mix64(np.array([seed + 1], np.uint64))[0])
    for k in range(width):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + values[k : k + n].astype(np.uint64, copy=False))
    return key


def repeated_window_words(counts: np.ndarray, words: np.ndarray, width: int = 5) -> np.ndarray:
    """Per text, the words inside ``width``-word windows that occur at least twice in that text.

    Windows are matched by key and then compared word by word; a clash of keys between
    different windows starts over with another seed, so the counts are exact.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - width + 1
    if n <= 1:
        return np.zeros(len(counts), np.int64)
    inside = np.flatnonzero(owner[:n] == owner[width - 1 :])
    for seed in range(1 << 30):
        key = mix64(window_keys(words, width, seed)[inside] ^ mix64(owner[inside].astype(np.uint64)))
        order = np.argsort(key)
        at, key = inside[order], key[order]
        twin = np.flatnonzero(key[1:] == key[:-1])
        a, b = at[twin], at[twin + 1]
        if np.array_equal(owner[a], owner[b]) and all(np.array_equal(words[a + k], words[b + k]) for k in range(width)):
            break
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(a, b)
    edge[starts] += 1
    edge[starts + width] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(counts))


def byte_counts(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Per text, the number of its UTF-8 bytes that ``table`` (256 booleans) marks."""
    joined = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(len(texts), np.int64)
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    marks = np.flatnonzero(table[data]) + offsets[0]
    at = np.searchsorted(marks, offsets)
    return np.diff(at)


def byte_table(chars: bytes) -> np.ndarray:
    """A table of 256 booleans that marks the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table
