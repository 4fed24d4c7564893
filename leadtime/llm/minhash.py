"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is its set of distinct five-word shingles, in lower case for A to Z; a shorter
one is a single shingle.  Two permutations make the whole signature: the first scatters the
shingles, the second is shifted by one more step for each coordinate.  Bands of coordinates
bring candidates together, and every link between candidates is confirmed on the full sets.

Documents with equal sets are one node from the start.  Candidate groups are compared in
blocks of bounded size, in which a document is looked up only while it is outside the
largest linked part; a task returns at most one link per document and never pairs.

Texts that are null or without words have an empty set and no links.  Repeated ids count as
one document; a null id has no component and is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import textbatch as tb
from leadtime.llm.components import connected_components
from leadtime.llm.scratch import Scratch

WIDTH = 5
BANDS, ROWS = 20, 4
BLOCK_SHINGLES = 1_000_000
SIGNATURE_TYPE = "struct<n_shingles:bigint,set_key:bigint,set_check:bigint,bands:array<bigint>>"
_SHIFT = np.uint32(0x9E3779B1)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Offsets per text and the sorted 64-bit keys of its distinct shingles."""
    counts, words, distinct = tb.words_of(pc.ascii_lower(pc.fill_null(texts, "")))
    keys = np.fromiter(map(xxhash.xxh64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))[words]
    ends = tb.starts_of(counts)
    windows = tb.window_keys(keys, width)
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        if b - a >= width:
            own = np.sort(windows[a : b - width + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            own = tb.window_keys(keys[a:b], int(b - a), seed=int(b - a))
        else:
            continue
        parts.append(own)
        sizes[i] = len(own)
    return tb.starts_of(sizes), np.concatenate(parts) if parts else np.empty(0, np.uint64)


def signatures(offsets: np.ndarray, keys: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One row of band keys per non-empty set.

    Coordinate *k* is the least value of the second permutation, shifted by *k* steps, over
    the scattered shingles.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), bands), np.uint64)
    scattered = (tb.mix64(keys) >> np.uint64(32)).astype(np.uint32)
    sizes = np.diff(np.append(starts, len(keys)))
    for a, b in tb.slice_bounds(sizes, 1 << 16):
        own = scattered[starts[a] : starts[a] + sizes[a:b].sum()]
        at = starts[a:b] - starts[a]
        for band in range(bands):
            key = np.full(b - a, band, np.uint64)
            for row in range(rows):
                x = own + np.uint32((band * rows + row) * int(_SHIFT) & 0xFFFFFFFF)
                x ^= x >> np.uint32(16)
                x *= np.uint32(0x85EBCA6B)
                x ^= x >> np.uint32(13)
                x *= np.uint32(0xC2B2AE35)
                x ^= x >> np.uint32(16)
                key = tb.mix64(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(x, at))
            out[a:b, band] = key
    return out


def _signed(texts: pa.Array) -> pa.StructArray:
    offsets, keys = shingle_sets(texts)
    sizes = np.diff(offsets)
    full = sizes > 0
    bands = signatures(offsets, keys)
    sums = np.zeros((2, len(sizes)), np.uint64)
    if full.any():
        for row, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
            sums[row, full] = np.add.reduceat(tb.mix64(keys ^ np.uint64(salt)), offsets[:-1][full])
    lists = pa.ListArray.from_arrays(pa.array(tb.starts_of(full * bands.shape[1]).astype(np.int32)), pa.array(bands.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists], names=["n_shingles", "set_key", "set_check", "bands"])


def _set_column(texts: pa.Array) -> pa.Array:
    offsets, keys = shingle_sets(texts)
    raw = keys.tobytes()
    return pa.array([raw[8 * a : 8 * b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected by ``100 * intersection >= percent * union``.

    A document is compared with all others at once through the shingles they share.  Each
    comparison covers all pairs of that document, so those inside the largest linked part
    can be left out without losing a connection.
    """
    full = np.fromiter((len(s) > 0 for s in sets), bool, len(sets))
    ids, sets = np.asarray(ids)[full], [s for s in sets if len(s)]
    n = len(ids)
    if not n:
        return []
    sizes = np.fromiter(map(len, sets), np.int64, n)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    ordered = flat[order]
    part = np.arange(n)
    asked = np.zeros(n, bool)
    links = []
    while True:
        sizes_of = np.bincount(part, minlength=n)
        waiting = np.flatnonzero(~asked & (part != np.argmax(sizes_of)))
        if not asked.any():
            waiting = np.arange(n)
        if not len(waiting):
            return links
        for i in waiting[: max(1, len(waiting) // 4)]:
            asked[i] = True
            first, last = np.searchsorted(ordered, sets[i], "left"), np.searchsorted(ordered, sets[i], "right")
            spans = last - first
            ends = np.cumsum(spans)
            hits = owner[np.repeat(first - (ends - spans), spans) + np.arange(ends[-1])]
            common = np.bincount(hits, minlength=n)
            near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
            for j in near[part[near] != part[i]]:
                if part[j] != part[i]:
                    links.append((int(ids[i]), int(ids[j])))
                    part[part == part[j]] = part[i]


def near_duplicate_classes(docs: DataFrame, scratch: Scratch, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to."""
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tb.over_texts(F.col("text"), _signed, SIGNATURE_TYPE).alias("s"))
    signed = scratch.keep(signed.select("doc_id", "s.*"), "signatures")
    same_set = ["n_shingles", "set_key", "set_check"]
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands"))
    nodes = scratch.keep(nodes, "nodes")

    # Candidates: each node and the least one of every band bucket that it shares.
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    least = keyed.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1").select("band", "least")
    candidates = connected_components(keyed.join(least, "band").select(F.col("node").alias("a"), F.col("least").alias("b")), scratch, "candidates")

    # Groups are cut into blocks of bounded size, and every two blocks of a group meet once.
    weighed = candidates.join(nodes.select("node", "n_shingles"), "node")
    blocks = F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    grouped = weighed.join(weighed.groupBy("component").agg(blocks), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = grouped.select(F.col("node").alias("doc_id"), "component", "block", "blocks")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id")
    sets = texts.select("doc_id", "component", "block", "blocks", tb.over_texts(F.col("text"), _set_column, "binary").alias("shingles"))
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "shingles"
    )

    def confirm(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        links = confirmed_links(table["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = met.groupBy("component", "low", "high").applyInArrow(confirm, "a long, b long")
    found = connected_components(links, scratch, "links").select(F.col("node"), F.col("component"))
    classes = nodes.select(*same_set, "node").join(found, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return signed.join(classes, same_set, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document of the folder with its class of near copies; ``kept`` marks one of each class."""
    classes = near_duplicate_classes(spark.read.parquet(f"{source}/documents.parquet"), Scratch(spark, "near-duplicates"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The input without all but one document of each class, with all its columns.

    The document with the least id stays, once if its row is repeated.  Of documents without
    an id, one of each text stays.
    """
    scratch = Scratch(docs.sparkSession, "distinct-documents")
    classes = scratch.keep(near_duplicate_classes(docs, scratch, percent).select(F.col("doc_id").alias("id"), "component_id"), "classes")
    dropped = scratch.keep(classes.where("id <> component_id").select("id").distinct(), "dropped")
    repeated = classes.where("id = component_id").groupBy("id").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("id")
    repeated = scratch.keep(repeated, "repeated")

    # The input's columns stay inside ``row``, so none of them can clash with the ids.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    kept = rows.where("id is not null").join(dropped, "id", "left_anti")
    single = kept.join(repeated, "id", "left_anti").select("row")
    again = kept.join(repeated, "id", "left_semi").withColumn("same", F.col("id").cast("string"))
    nameless = rows.where("id is null").withColumn("same", F.concat(F.lit("text "), F.sha2(F.col("row.text").cast("string").cast("binary"), 256)))
    once = again.unionByName(nameless).groupBy("same").agg(F.first("row").alias("row")).select("row")
    return single.union(once).select("row.*")
