"""Finding and cutting byte strings that occur more than once in a corpus.

Every suffix is sorted, as far as its first ``LENGTH`` bytes, one bucket at a time; suffixes
that tie over that length mark their bytes as repeated.  A difference cover keeps the number
of suffixes small.  It is a set of residues modulo ``PERIOD`` whose differences give every
residue, so two equal strings always have a sampled position in common within the first
``PERIOD`` bytes.

1. *Cover samples.*  The sampled suffixes are ranked over the length that any tie must share
   with them.  Only suffixes beside a repeated sample can tie at all.
2. *Long ties.*  Repeated samples are ranked again over a length that decides all ``PERIOD``
   suffixes from there on, which settles the inside of long copies.
3. *The rest.*  The remaining suffixes, near the ends of copies, are compared one by one,
   with each other and with the first copy of everything that step 2 has settled.

Suffixes are compared by 64-bit keys of their bytes.  A key's bucket holds a bounded number
of keys whatever the corpus, equal keys of one chunk of documents travel once, and only one
bit per key comes back.  A null text is empty; matches never cross documents; repeated rows
are copies of each other.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import TaskContext

from leadtime.llm import textbatch as tb
from leadtime.llm.scratch import Scratch

LENGTH = 200
PERIOD = 91
# A perfect difference cover: each residue but 0 is the difference of exactly one pair.
COVER = [0, 1, 3, 9, 27, 49, 56, 61, 77, 81]
CHUNK_BYTES = 2 << 20
BUCKET_KEYS = 2_000_000

_BASE = 0x9E3779B97F4A7C15
RESULTS = "doc_id long, text_key string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:bigint,length:bigint>>"
CHUNKS = "chunk long, size long, doc_ids array<long>, sizes array<long>, body binary"


@functools.cache
def _byte_values() -> np.ndarray:
    return tb.mix64(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of a base modulo 2**64, from 0 on."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


class Chunk:
    """Documents in a row, with the positions that may start a string of a given length.

    What only some steps need is made when first asked for and goes with the chunk, since
    workers outlive their tasks.
    """

    def __init__(self, body: bytes, sizes: list[int]):
        self.data = np.frombuffer(body, np.uint8)
        self.starts = tb.starts_of(np.asarray(sizes, np.int64))

    @functools.cached_property
    def end(self) -> np.ndarray:
        """Where the document around each position ends."""
        return np.repeat(self.starts[1:].astype(np.int32), np.diff(self.starts))

    @functools.cached_property
    def sums(self) -> np.ndarray:
        """Rolling sums, from whose differences the keys follow."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        within = sums[1:]
        within[:] = _byte_values()[self.data]
        within *= _powers(_BASE, len(self.data))
        np.cumsum(within, out=within)
        return sums

    @functools.cached_property
    def inverse(self) -> np.ndarray:
        return _powers(pow(_BASE, -1, 1 << 64), len(self.data))

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """One key per string of ``length`` bytes from the given positions."""
        return tb.mix64((self.sums[at + length] - self.sums[at]) * self.inverse[at])

    def samples(self) -> np.ndarray:
        """Positions in the cover that are followed by as many bytes as any tie shares."""
        covered = np.zeros(PERIOD, bool)
        covered[COVER] = True
        at = np.arange(len(self.data), dtype=np.int32)
        at -= np.repeat(self.starts[:-1].astype(np.int32), np.diff(self.starts))
        at %= PERIOD
        found = np.flatnonzero(covered[at])
        return found[found + LENGTH - PERIOD + 1 <= self.end[found]]


def _chunk_of(row: dict) -> Chunk:
    return Chunk(zstandard.decompress(row["body"], max_output_size=max(row["size"], 1)), row["sizes"])


def _sampled(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray]:
    chunk = _chunk_of(row)
    at = chunk.samples()
    return chunk, at, chunk.keys(at, LENGTH - PERIOD + 1)


def _long_ties(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray]:
    chunk = _chunk_of(row)
    at = _positions(row["samples"])
    at = at[at + LENGTH + PERIOD - 1 <= chunk.end[at]]
    return chunk, at, chunk.keys(at, LENGTH + PERIOD - 1)


def _near(size: int, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """Marks the positions from ``before`` ahead of the given ones to below ``after`` past them."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, np.maximum(at - before, 0), 1)
    np.add.at(edge, np.minimum(at + after, size), -1)
    return np.cumsum(edge[:-1]) > 0


def _rest(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray]:
    chunk = _chunk_of(row)
    size = len(chunk.data)
    settled = _near(size, _positions(row["ties"]), 0, PERIOD)
    # The first settled copy of a string lies in no tie that also occurs earlier.
    copies = _near(size, _positions(row["ties_later"]), 0, PERIOD)
    at = np.flatnonzero(_near(size, _positions(row["samples"]), PERIOD - 1, 1) & ~settled | settled & ~copies)
    at = at[at + LENGTH <= chunk.end[at]]
    return chunk, at, chunk.keys(at, LENGTH)


def _positions(packed: bytes | None) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.uint32).astype(np.int64)) if packed else np.empty(0, np.int64)


def _packed(positions: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(positions, prepend=0).astype(np.uint32).tobytes())


class Dealt:
    """The distinct keys of a chunk, in order of the buckets that compare them."""

    def __init__(self, keys: np.ndarray, buckets: int):
        found, first, where, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.keys, self.bucket = found[order], bucket[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.place = self.place[where]
        self.repeated = times[order] > 1
        self.first = np.zeros(len(keys), bool)
        self.first[first] = True


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
    # Workers live on after a task; what it needed should not stay with them.
    pa.default_memory_pool().release_unused()


def repeated_positions(chunks: DataFrame, keyed, buckets: int, width: int = 8) -> DataFrame:
    """For every chunk, the positions whose key occurs elsewhere too: ``hits``, and ``later`` for all but its first place.

    ``keyed`` gives a chunk row's positions and keys.  ``width`` is the number of key bytes
    that a bucket compares; a filter can do with 4.
    """

    def send(batches):
        for row in _rows(batches):
            dealt = Dealt(keyed(row)[2], buckets)
            if not len(dealt.keys):
                continue
            kept = dealt.keys.view(np.uint8).reshape(-1, 8)[:, 8 - width :]
            at = np.flatnonzero(np.diff(dealt.bucket, prepend=-1))
            ends = np.append(at[1:], len(kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(dealt.bucket[at]), pa.array([row["chunk"]] * len(at), pa.int64()), pa.array([kept[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary())],
                names=["bucket", "chunk", "keys"],
            )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        blobs = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(blobs), np.uint64 if width == 8 else np.uint32)
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        hit, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        later[order[same + 1]] = True
        hit[order[same]] = hit[order[same + 1]] = True
        ends = tb.starts_of(np.fromiter((len(b) // width for b in blobs), np.int64, len(blobs)))
        bits = [[np.packbits(mark[a:b]).tobytes() if hit[a:b].any() else None for a, b in zip(ends[:-1], ends[1:], strict=True)] for mark in (hit, later)]
        out = pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "hits": pa.array(bits[0], pa.binary()), "later": pa.array(bits[1], pa.binary())})
        return out.filter(out["hits"].is_valid())

    def settle(batches):
        for row in _rows(batches):
            at, keys = keyed(row)[1:]
            dealt = Dealt(keys, buckets)
            hit, later = dealt.repeated, np.zeros(len(dealt.keys), bool)
            for answer in row["answers"] or []:
                a, b = np.searchsorted(dealt.bucket, [answer["bucket"], answer["bucket"] + 1])
                for marks, bits in ((hit, answer["hits"]), (later, answer["later"])):
                    marks[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
            hits, copies = hit[dealt.place], later[dealt.place]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["chunk"]], pa.int64()), pa.array([_packed(at[hits])], pa.binary()), pa.array([_packed(at[hits & (copies | ~dealt.first)])], pa.binary())],
                names=["chunk", "hits", "later"],
            )

    answers = chunks.mapInArrow(send, "bucket long, chunk long, keys binary").groupBy("bucket").applyInArrow(compare, "chunk long, bucket long, hits binary, later binary")
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "hits", "later")).alias("answers"))
    return chunks.join(answers, "chunk", "left").mapInArrow(settle, "chunk long, hits binary, later binary")


def _chunks(docs: DataFrame) -> DataFrame:
    """The texts in compressed chunks of whole documents."""

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def row():
            body = b"".join(texts)
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([number], pa.int64()),
                "size": pa.array([len(body)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                "body": pa.array([zstandard.compress(body, 1)], pa.binary()),
            })

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                text = text.as_py() or b""
                if held and held + len(text) > CHUNK_BYTES:
                    yield row()
                    number, ids, texts, held = number + 1, [], [], 0
                ids.append(doc_id.as_py())
                texts.append(text)
                held += len(text)
        if ids:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, CHUNKS)


def _result(doc_id: int | None, text: bytes, starts: np.ndarray) -> dict:
    """What is left of a text without the strings that start at the given positions."""
    gone = _near(len(text), starts, 0, LENGTH)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2)
    return {
        "doc_id": doc_id,
        "text_key": hashlib.sha256(text).hexdigest(),
        "n_bytes": len(text),
        "n_removed": int(gone.sum()),
        "n_spans": len(edges),
        "kept_sha256": hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest(),
        "spans": [{"start": int(a), "length": int(b - a)} for a, b in edges],
    }


def _finish(batches):
    schema = pa.schema([
        ("doc_id", pa.int64()), ("text_key", pa.string()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
    ])
    for row in _rows(batches):
        chunk = _chunk_of(row)
        found = _near(len(chunk.data), _positions(row["ties"]), 0, PERIOD) if row["ties"] else np.zeros(len(chunk.data), bool)
        found[_positions(row["rest"])] = True
        at = np.flatnonzero(found)
        cuts = np.searchsorted(at, chunk.starts)
        rows = [
            _result(doc_id, chunk.data[a:b].tobytes(), at[i:j] - a)
            for doc_id, a, b, i, j in zip(row["doc_ids"], chunk.starts[:-1], chunk.starts[1:], cuts[:-1], cuts[1:], strict=True)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document, the maximal runs of bytes inside strings of ``LENGTH`` bytes that start anywhere else too."""
    scratch = Scratch(docs.sparkSession, "repeats")
    chunks = scratch.keep(_chunks(docs), "chunks")
    total = chunks.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + total * len(COVER) // PERIOD // BUCKET_KEYS
    found = chunks
    for name, keyed, width in (("samples", _sampled, 4), ("ties", _long_ties, 8), ("rest", _rest, 8)):
        hits = scratch.keep(repeated_positions(found, keyed, buckets, width), name)
        found = found.join(hits.select("chunk", F.col("hits").alias(name), F.col("later").alias(f"{name}_later")), "chunk", "left")
    return found.mapInArrow(_finish, RESULTS)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their spans; a character that is only partly inside one stays."""
    out = []
    for text, gone in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        if gone:
            kept, at = [], 0
            for span in gone:
                start, end = span["start"], span["start"] + span["length"]
                while start < end and text[start] & 0xC0 == 0x80:
                    start += 1
                while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                    end -= 1
                kept.append(text[at:start])
                at = end
            text = b"".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """The input with repeated strings cut out of ``text``, and ``n_chars`` counted anew where it exists.

    What is cut depends on the text alone, so rows are matched by their text's checksum.
    """
    scratch = Scratch(docs.sparkSession, "without-repeats")
    spans = repeated_spans(docs).where("n_removed > 0").groupBy("text_key").agg(F.first("spans").alias("spans"))
    spans = scratch.keep(spans, "spans")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        return _cut(texts, gone)

    # The input's columns stay inside ``row``, so none of them can clash with the spans.
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.col("text").cast("string").cast("binary"), 256).alias("text_key"))
    text = F.col("row.text").cast("string")
    joined = rows.join(spans, "text_key", "left")
    joined = joined.withColumn("text", F.when(F.col("spans").isNull(), text).otherwise(cut(text, "spans")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        row = row.withField("n_chars", F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("text")).cast(kind))
    return joined.select(row.alias("row")).select("row.*")


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Repeated bytes of every document of the folder, and a checksum of what is left."""
    return repeated_spans(spark.read.parquet(f"{source}/documents.parquet")).drop("text_key", "spans")
