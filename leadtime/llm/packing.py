"""Packing tokenised documents into sequences of a fixed length by patterns.

Documents longer than a sequence are cut into pieces; the first piece takes what does not
fill a whole one.  The pieces' length histogram, never larger than the sequence length, is
matched with patterns of up to three lengths that fill a sequence exactly: non-negative
least squares gives each pattern a repeat count, which is rounded to what is there.  Pieces
left over are packed by best fit, longest first, again on the histogram.  The resulting plan
says which sequence and offset the *n*-th piece of each length takes.

Null and empty texts are the end token alone.  Repeated rows are packed as often as they
occur.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import bpe, numbering, scratch
from leadtime.llm import textbatch as tb

SEQUENCE = 1024
END_TOKEN = 2
PIECES_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def piece_bounds(tokens: int, limit: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first may be shorter than ``limit``."""
    if tokens <= limit:
        return [(0, tokens)]
    first = tokens % limit
    return ([(0, first)] if first else []) + [(start, limit) for start in range(first, tokens, limit)]


def document_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and the checksum of the piece's ids."""

    def cut(texts: pa.Array) -> pa.Array:
        offsets, ids = bpe.token_ids(texts, vocabulary)
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = np.append(ids[a:b], np.uint32(end_token)).astype("<u4")
            rows.append([
                {"piece": i, "start": start, "length": length, "ids_crc32": zlib.crc32(own[start : start + length])}
                for i, (start, length) in enumerate(piece_bounds(len(own), limit))
            ])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return docs.select("doc_id", tb.over_texts(F.col("text"), cut, PIECES_TYPE, bpe.SLICE_BYTES).alias("pieces")).select("doc_id", F.inline("pieces"))


def full_patterns(present: np.ndarray, limit: int) -> np.ndarray:
    """All triples of present lengths (0 for none), longest first, that fill a sequence exactly."""
    there = np.zeros(limit + 1, bool)
    there[present] = True
    there[0] = True
    longest, second = np.meshgrid(np.arange(limit + 1), np.arange(limit + 1), indexing="ij")
    third = limit - longest - second
    fits = (longest >= second) & (second >= third) & (third >= 0)
    a, b, c = longest[fits], second[fits], third[fits]
    usable = there[a] & there[b] & there[c]
    return np.stack([a[usable], b[usable], c[usable]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose piece lengths come closest to the histogram in least squares.

    Multiplicative updates keep every count non-negative and never worsen the fit.
    """
    want = counts.astype(float)
    want[0] = 0
    used = patterns > 0
    target = (want[patterns] * used).sum(axis=1)
    repeats = np.where(target > 0, want[patterns[:, 0]] / max(len(patterns), 1) + 1e-3, 0.0)
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), weights=(repeats[:, None] * used).ravel(), minlength=len(counts))
        repeats *= target / np.maximum((made[patterns] * used).sum(axis=1), 1e-12)
    return repeats


def best_fit(left: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining pieces, longest first, each into the fullest sequence that takes it.

    Sequences with the same content are handled together, so the work follows the number of
    lengths and not of pieces.
    """
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(limit, 0, -1):
        todo = int(left[length])
        for space in range(length, limit):
            while todo and open_bins.get(space):
                content, times = open_bins[space].pop()
                each = min(space // length, -(-todo // times))
                taken = min(times, todo // each)
                if taken < times:
                    open_bins[space].append((content, times - taken))
                open_bins[space - each * length].append((content + (length,) * each, taken))
                todo -= each * taken
            if not todo:
                break
        room = limit // length
        if todo // room:
            open_bins[limit - room * length].append(((length,) * room, todo // room))
        if todo % room:
            open_bins[limit - todo % room * length].append(((length,) * (todo % room), 1))
    return [entry for entries in open_bins.values() for entry in entries]


def packing_plan(counts: np.ndarray, limit: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences with their repeat counts, which together use exactly ``counts`` pieces per length."""
    left = counts.astype(np.int64).copy()
    patterns = full_patterns(np.flatnonzero(left), limit)
    plan = []
    if len(patterns):
        # Rounding the running total keeps many small shares from all becoming 0.
        repeats = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left)) + 1e-9), prepend=0).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            if not repeats[at]:
                break
            content = tuple(int(n) for n in patterns[at] if n)
            times = min(int(repeats[at]), *(int(left[n]) // content.count(n) for n in content))
            if times:
                plan.append((content, times))
                for n in content:
                    left[n] -= times
    return plan + best_fit(left, limit)


def slots_of(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first number, sequence, offset``: where the pieces of each length go, by their number."""
    rows, sequence = [], 0
    used: dict[int, int] = defaultdict(int)
    for content, times in plan:
        offset = 0
        for length in content:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` is read twice and should be a stored table.
    """
    counts = np.zeros(limit + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = slots_of(packing_plan(counts, limit))
    key = slots[:, 0] << 48 | slots[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def slot(length: pa.Array, number: pa.Array) -> pa.Array:
        wanted = length.to_numpy(zero_copy_only=False)
        number = number.to_numpy(zero_copy_only=False)
        found = slots[np.searchsorted(key, wanted << 48 | number, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])], names=["sequence_id", "offset"])

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(numbering.buckets_of(pieces)))
    placed = numbering.numbered(pieces, "length", part, ["doc_id", "piece", "ids_crc32"], "number")
    return placed.withColumn("slot", slot("length", "number")).select(*pieces.columns, "slot.sequence_id", "slot.offset")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    pieces = document_pieces(docs, vocabulary or bpe.default_vocabulary(), limit)
    return packed(scratch.Scratch(docs.sparkSession, "packing").keep(pieces, "pieces"), limit)


def document_sequences(spark: SparkSession, source: str) -> DataFrame:
    """The documents of the folder packed into sequences of 1024 tokens."""
    return packed_documents(spark.read.parquet(f"{source}/documents.parquet"))
