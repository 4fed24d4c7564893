"""k-means in whole numbers, which rescans only the vectors whose bounds have expired.

Vectors lie in blocks.  For each vector a block knows by how much its own centroid was nearer
than any other when it was last compared with all of them.  Every move of centroids can shrink
this gap by at most the way of its own centroid plus the longest way of another, so a cluster
adds up these amounts once for all its vectors.  Each cluster keeps its gaps in a heap, raised
by the sum at the time of entry; only vectors at the top whose gap is used up are taken out,
compared exactly and put back.  The results equal those of comparing everything every time.

Only the blocks' sums per cluster meet in one place.  Vectors of another length, null vectors
and those with null or non-finite components take no part.  Repeated rows count as often as
they occur.  A null id is kept and never starts a centroid while others can.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.scratch import Scratch

SCALE = 1024
CLUSTERS, ROUNDS, SIZE = 8, 10, 64
# Scaled components stay within this bound, so that squared distances fit a long.
LARGEST = 2**27
# Gaps this small are compared exactly, whatever rounding did to them.
SLACK = 1e-3
BLOCK = "ids array<long>, points binary, own binary, keys binary, members binary, sizes array<long>, sums array<array<long>>"
RESULT = "vec_id long, cluster int, distance long"


class Centres(NamedTuple):
    """The centroids of a round, and what each cluster's gaps have lost by all moves so far."""

    points: np.ndarray
    spent: np.ndarray


def whole_numbers(vectors: list[list[float]]) -> np.ndarray:
    """Vectors scaled and rounded down."""
    return np.clip(np.floor(np.array(vectors, np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One row per point, one column per centroid."""
    return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


class Block:
    """Vectors with their clusters, one heap of gaps per cluster, and count and sum per cluster."""

    def __init__(self, points: np.ndarray, clusters: int):
        self.points = points
        self.own = np.full(len(points), -1, np.int64)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        self.sums = np.zeros((clusters, points.shape[1] + 1), np.int64)

    @classmethod
    def restored(cls, row: dict) -> Block:
        points = np.frombuffer(row["points"], np.int32).reshape(len(row["ids"]), -1).astype(np.int64)
        block = cls(points, len(row["sizes"]))
        block.own, block.sums = np.frombuffer(row["own"], np.int64).copy(), np.array(row["sums"], np.int64)
        entries = list(zip(np.frombuffer(row["keys"], np.float64).tolist(), np.frombuffer(row["members"], np.int64).tolist(), strict=True))
        ends = np.cumsum(row["sizes"]).tolist()
        block.heaps = [entries[end - size : end] for end, size in zip(ends, row["sizes"], strict=True)]
        return block

    def stored(self, ids: list[int | None]) -> dict:
        entries = [entry for heap in self.heaps for entry in heap]
        return {
            "ids": ids, "points": self.points.astype(np.int32).tobytes(), "own": self.own.tobytes(),
            "keys": np.array([key for key, _ in entries], np.float64).tobytes(), "members": np.array([member for _, member in entries], np.int64).tobytes(),
            "sizes": [len(heap) for heap in self.heaps], "sums": self.sums.tolist(),
        }

    def assign(self, centres: Centres) -> int:
        """Bring every vector to its nearest centroid; returns how many had to be compared."""
        expired = np.flatnonzero(self.own < 0).tolist()
        for heap, spent in zip(self.heaps, centres.spent.tolist(), strict=True):
            while heap and heap[0][0] <= spent + SLACK:
                expired.append(heapq.heappop(heap)[1])
        if not expired:
            return 0
        at = np.array(expired, np.int64)
        far = squared_distances(self.points[at], centres.points)
        own = far.argmin(axis=1)
        roots = np.sqrt(far.astype(np.float64))
        nearest = roots[np.arange(len(at)), own]
        roots[np.arange(len(at)), own] = math.inf
        for key, cluster, member in zip((roots.min(axis=1) - nearest + centres.spent[own]).tolist(), own.tolist(), expired, strict=True):
            heapq.heappush(self.heaps[cluster], (key, member))
        moved = own != self.own[at]
        counted = np.column_stack([np.ones(len(at), np.int64), self.points[at]])[moved]
        before = self.own[at][moved]
        np.subtract.at(self.sums, before[before >= 0], counted[before >= 0])
        np.add.at(self.sums, own[moved], counted)
        self.own[at] = own
        return len(at)


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


_BLOCK_TYPE = pa.schema([
    ("ids", pa.list_(pa.int64())), *((name, pa.binary()) for name in ("points", "own", "keys", "members")), ("sizes", pa.list_(pa.int64())), ("sums", pa.list_(pa.list_(pa.int64()))),
])


def _assigned(blocks: DataFrame, centres: Centres) -> DataFrame:
    def assign(batches):
        for row in _rows(batches):
            block = Block.restored(row)
            block.assign(centres)
            yield pa.RecordBatch.from_pylist([block.stored(row["ids"])], _BLOCK_TYPE)

    return blocks.mapInArrow(assign, BLOCK)


def _moved(blocks: DataFrame, centres: Centres) -> Centres:
    """Centroids at the rounded-down means of their vectors; those without vectors stay."""
    sums = blocks.select(F.posexplode("sums").alias("cluster", "sums")).select("cluster", F.posexplode("sums").alias("part", "value"))
    total = {(r.cluster, r.part): int(r.value) for r in sums.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}
    points = centres.points.copy()
    for cluster in range(len(points)):
        if count := total.get((cluster, 0), 0):
            points[cluster] = [total[cluster, part + 1] // count for part in range(points.shape[1])]
    ways = np.sqrt(((points - centres.points) ** 2).sum(axis=1).astype(np.float64))
    others = np.array([np.delete(ways, cluster).max(initial=0.0) for cluster in range(len(ways))])
    return Centres(points, centres.spent + ways + others)


def usable_vectors(vectors: DataFrame, size: int = SIZE) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part."""
    v = F.col("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where((F.size(v) == size) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)))


def clustered(vectors: DataFrame, scratch: Scratch, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the centroids.

    The vectors whose seeded id has the least hashes are the first centroids; with fewer
    vectors than clusters there are fewer centroids.
    """
    rows = usable_vectors(vectors, size)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centres = Centres(whole_numbers([r.vector for r in first]).reshape(-1, size), np.zeros(len(first)))

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                block = Block(whole_numbers(batch.column("vector").to_pylist()), len(first))
                yield pa.RecordBatch.from_pylist([block.stored(batch.column("vec_id").to_pylist())], _BLOCK_TYPE)

    blocks = scratch.keep(rows.mapInArrow(pack, BLOCK), "round-0")
    for number in range(1, rounds + 1):
        blocks = scratch.keep(_assigned(blocks, centres), f"round-{number}")
        scratch.drop(f"round-{number - 1}")
        centres = _moved(blocks, centres)

    def finish(batches):
        for row in _rows(batches):
            block = Block.restored(row)
            block.assign(centres)
            away = ((block.points - centres.points[block.own]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(block.own, pa.int32()), pa.array(away)], names=["vec_id", "cluster", "distance"])

    found = scratch.keep(blocks.mapInArrow(finish, RESULT), "assigned")
    scratch.drop(f"round-{rounds}")
    return found, centres.points


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster of every vector of the folder, with the sums of squared distances and the centroid's checksum."""
    found, centres = clustered(spark.read.parquet(f"{source}/embeddings.parquet"), Scratch(spark, "centroids"))
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    marks = [(i, total, hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest()) for i, total in sums.items()]
    about = spark.createDataFrame(marks, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256")
