"""Approximate nearest vectors by largest inner product, over neighbour graphs.

*Building.*  Equal vectors become one node.  Nodes are dealt at random into shards of bounded
size, and each shard gets a graph of its own.  Random planes cut it into small cells, several
times over, and each cell links its nearest members.  NN-descent then improves the links: at
every node its neighbours, in both directions, meet and are compared with each other, since a
neighbour of a neighbour is likely a neighbour too.  Vectors get one more component that makes
all norms equal, so the nearest is also the largest inner product.  It is stored as what it
falls short of the largest norm, which leaves distances as they are and keeps it small beside a
few very long vectors.

*Searching.*  A query searches every shard, from the best of a sample of its nodes.  Each hop
opens the best nodes not yet opened, scores their neighbours and keeps the best again, until
nothing new is left to open.  The best of all shards are then scored again in double precision.
As a table grows it gets more shards, not larger ones, so a search of fixed width keeps finding
the few nearest nodes that each shard holds.

Vectors that are null, empty, zero or of another length than most, or that hold a null or a
non-finite component, take no part; of rows that share a ``vec_id`` one takes part, the one
with the least vector.  Equal scores are ordered by the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtime.llm.scratch import Scratch

SHARD_ROWS, ASKED_ROWS = 16_384, 16_384
LINKS, CELLINGS, CELL_ROWS, ROUNDS = 20, 4, 512, 2
BEAM, OPENED, STARTS = 192, 64, 1024


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    v = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    fine = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(v, lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & fine)
    usual = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (usual.n if usual else 0))


def _matrix(column) -> np.ndarray:
    """Vectors stored as bytes of 32-bit floats, one per row."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), len(values[0]) // 4 if values else 0)


def _closeness(x: np.ndarray) -> np.ndarray:
    """Half the squared distance between all rows of each matrix, negated; rows are infinitely far from themselves."""
    products = x @ x.swapaxes(-1, -2)
    half = np.einsum("...ii->...i", products) / 2
    products -= half[..., :, None]
    products -= half[..., None, :]
    products[..., np.arange(x.shape[-2]), np.arange(x.shape[-2])] = -np.inf
    return products


def _top(sims: np.ndarray, size: int) -> np.ndarray:
    size = min(size, sims.shape[-1])
    return np.argpartition(-sims, size - 1, axis=-1)[..., :size]


def _best(src: np.ndarray, dst: np.ndarray, sim: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most similar links of each ``src``, each once and best first."""
    order = np.lexsort((dst, -sim, src))
    src, dst, sim = src[order], dst[order], sim[order]
    once = np.sort(np.unique(src * total + dst, return_index=True)[1])
    src, dst, sim = src[once], dst[once], sim[once]
    kept = np.arange(len(src)) - np.searchsorted(src, src) < LINKS
    return src[kept], dst[kept], sim[kept]


def _cell_links(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First links: the nearest members of the same cell."""
    random, links = np.random.default_rng(0), []
    for _ in range(CELLINGS):
        cells = [random.permutation(len(x))]
        while len(cells[0]) > CELL_ROWS:
            cells = [half for cell in cells for half in np.array_split(cell[np.argsort(x[cell] @ (x[cell[0]] - x[cell[1]]))], 2)]
        for cell in cells:
            sims = _closeness(x[cell])
            near = _top(sims, min(LINKS, len(cell) - 1))
            links.append((np.repeat(cell, near.shape[1]), cell[near].ravel(), np.take_along_axis(sims, near, 1).ravel()))
    return _best(*(np.concatenate(part) for part in zip(*links, strict=True)), len(x))


def _table(src: np.ndarray, dst: np.ndarray, total: int) -> np.ndarray:
    """Links, ordered by ``src``, as one row of neighbours per node; rows, and one more row, are filled up with ``total``."""
    place = np.arange(len(src)) - np.searchsorted(src, src)
    table = np.full((total + 1, place.max(initial=0) + 1), total)
    table[src, place] = dst
    return table


def _around(links: tuple[np.ndarray, np.ndarray, np.ndarray], total: int) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of every node in both directions, as links."""
    src, dst, sim = links
    back = _best(dst, src, sim, total)
    return np.divmod(np.unique(np.concatenate([src * total + dst, back[0] * total + back[1]])), total)


def _descend(x: np.ndarray, links: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round of NN-descent: neighbours that share a node are compared and the best links kept."""
    total = len(x)
    src, _, sim = links
    count = np.bincount(src, minlength=total)
    # A node with enough links takes only better ones; the filler takes none.
    least = np.append(np.where(count < LINKS, -np.inf, sim[np.cumsum(count) - 1]), np.inf)
    table, padded = _table(*_around(links, total), total), np.append(x, np.zeros_like(x[:1]), axis=0)
    found = [links]
    for first in range(0, total, 512):
        met = table[first : first + 512]
        sims = _closeness(padded[met])
        sims[np.broadcast_to((met == total)[:, None, :], sims.shape)] = -np.inf
        near = _top(sims, 5)
        sims = np.take_along_axis(sims, near, 2)
        ids, others = np.broadcast_to(met[:, :, None], near.shape), met[np.arange(len(met))[:, None, None], near]
        better = (sims > least[ids]) & (sims > -np.inf)
        found.append((ids[better], others[better], sims[better]))
    return _best(*(np.concatenate(part) for part in zip(*found, strict=True)), total)


def neighbour_graph(nodes: DataFrame, total: int, scratch: Scratch, rounds: int = ROUNDS) -> DataFrame:
    """``shard``, ``node`` and ``around`` (neighbour ids in the shard) for nodes with vectors ``vec`` of equal norm."""
    shards = max(1, math.ceil(total / SHARD_ROWS))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        x, ids = _matrix(table["vec"]), table["node"].to_numpy()
        src = dst = np.zeros(0, np.int64)
        if len(x) > 1:
            links = _cell_links(x)
            for _ in range(rounds):
                links = _descend(x, links)
            src, dst = _around(links, len(x))
        around = pa.ListArray.from_arrays(np.searchsorted(src, np.arange(len(x) + 1)).astype(np.int32), pa.array(ids[dst], pa.int64()))
        return pa.table({"shard": table["shard"], "node": table["node"], "around": around})

    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"), "node", "vec")
    graph = dealt.repartition(2 * shards, "shard").groupBy("shard").applyInArrow(link, "shard long, node long, around array<long>")
    return scratch.keep(graph, "graph")


def beam_size(total: int) -> int:
    """How many nodes a search of a graph of ``total`` nodes keeps.

    A fixed number would lose more and more of the true neighbours in larger graphs.  On random
    vectors, the hardest case, about the power 0.65 of the nodes keeps their share; 0.75 leaves room.
    """
    return math.ceil(BEAM * max(1.0, total / SHARD_ROWS) ** 0.75)


def _walk(asked: np.ndarray, x: np.ndarray, table: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and scores that a few queries find in one graph, in no order; scores of places left empty are infinitely low."""
    rows, total = np.arange(len(asked))[:, None], len(x)
    seen = np.zeros((len(asked), total + 1), bool)
    seen[:, starts] = seen[:, total] = True
    latest = np.zeros(seen.size, np.int64)
    sims = asked @ x[starts].T
    best = _top(sims, beam)
    ids, sims, closed = starts[best], np.take_along_axis(sims, best, 1), np.zeros(best.shape, bool)
    while not closed.all():
        chosen = _top(np.where(closed, -np.inf, sims), OPENED)
        # Places that are closed already are chosen only when fewer are left; their neighbours were seen.
        beside = (table[ids[rows, chosen]].reshape(len(asked), -1) + rows * (total + 1)).ravel()
        closed[rows, chosen] = True
        beside = beside[~seen.ravel()[beside]]
        latest[beside] = np.arange(len(beside))
        beside = beside[latest[beside] == np.arange(len(beside))]
        seen.ravel()[beside] = True
        query, node = np.divmod(beside, total + 1)
        count = np.bincount(query, minlength=len(asked))
        place = np.arange(len(query)) - (np.cumsum(count) - count)[query]
        more, scores = np.full((len(asked), count.max()), total), np.full((len(asked), count.max()), -np.inf, np.float32)
        more[query, place], scores[query, place] = node, np.einsum("ij,ij->i", x[node], asked[query])
        ids, sims, closed = np.hstack([ids, more]), np.hstack([sims, scores]), np.hstack([closed, more == total])
        best = _top(sims, beam)
        ids, sims, closed = ids[rows, best], sims[rows, best], closed[rows, best]
    return ids, sims


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, total: int, scratch: Scratch, k: int | None = None) -> DataFrame:
    """``query``, ``ids`` and ``sims``, best first: the nodes found for each query in all shards of ``graph``.

    ``total`` is the size of a shard; a graph without ``shard`` is one.  ``queries`` has ``query``
    and ``vec``, and may have ``start``, the node to begin at instead of the best of a sample.
    With ``k`` only nodes whose score is at most the query's ``slack`` below its ``k`` + 1st best
    are returned.
    """
    beam = max(beam_size(total), 2 * (k or 0) + 2)
    graph = graph if "shard" in graph.columns else graph.withColumn("shard", F.lit(0).cast("long"))
    shards = 1 + (graph.agg(F.max("shard")).first()[0] or 0)
    parts = 1 + queries.count() // ASKED_ROWS

    def look(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("node")
        ids, x, around = held["node"].to_numpy(), _matrix(held["vec"]), held["around"].to_pylist()
        table = _table(np.repeat(np.arange(len(ids)), [len(a) for a in around]), np.searchsorted(ids, np.array([i for a in around for i in a], np.int64)), len(ids))
        starts = np.random.default_rng(0).permutation(len(ids))[: max(STARTS, len(ids) // 4)]
        given = np.searchsorted(ids, asked["start"].to_numpy()) if "start" in asked.column_names else None
        vectors, step = _matrix(asked["vec"]), 64 if given is None else 1
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for first in range(0, len(vectors) if len(ids) else 0, step):
            near, sims = _walk(vectors[first : first + step], x, table, starts if given is None else given[first : first + 1], beam)
            fine = near < len(ids)
            if k is not None and sims.shape[1] > k:
                fine &= sims >= (-np.partition(-sims, k, axis=1)[:, k] - asked["slack"].to_numpy()[first : first + step])[:, None]
            query, place = np.nonzero(fine)
            found.append((query + first, ids[near[query, place]], sims[query, place]))
        query, near, sims = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table({"query": asked["query"].to_numpy()[query], "node": near, "sim": sims})

    def dealt(df: DataFrame):
        return df.repartition(2 * shards * parts, "shard", "part").groupBy("shard", "part")

    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
    held = nodes.select("node", F.col("vec").alias("vec")).join(graph, "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    found = scratch.keep(dealt(asked).cogroup(dealt(held)).applyInArrow(look, "query long, node long, sim float"), "found")
    found = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("sim", "node")), asc=False).alias("found"))
    if k is not None:
        least = F.coalesce(F.get("found.sim", F.lit(k)) - F.col("slack"), F.lit(-math.inf))
        found = found.join(queries.select("query", "slack"), "query").withColumn("least", least).withColumn("found", F.filter("found", lambda f: f.sim >= F.col("least")))
    return found.select("query", F.col("found.node").alias("ids"), F.col("found.sim").alias("sims"))


def nearest(vectors: DataFrame, asks, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` that the condition ``asks`` selects, itself left out."""
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest-vectors")
    rows = usable_vectors(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # Of equal vectors only the least ids can be among the nearest.
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    nodes = ranked.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("members"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    nodes = scratch.keep(nodes.withColumn("norm", norm), "nodes")
    total, largest = nodes.agg(F.count(F.lit(1)), F.max("norm")).first()

    def floats(batches):
        for batch in batches:
            packed = [np.array(v, np.float32).tobytes() for v in batch.column("levelled").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "vec"])

    largest = largest or 0.0
    extra = F.col("norm") / (F.lit(math.sqrt(largest)) + F.sqrt(F.greatest(F.lit(largest) - F.col("norm"), F.lit(0.0))))
    levelled = scratch.keep(nodes.select("node", F.concat("vector", F.array(extra)).alias("levelled")).mapInArrow(floats, "node long, vec binary"), "levelled")
    graph = neighbour_graph(levelled, total, scratch)

    # All that 32-bit rounding could have kept out of the best are scored again.  The query's own
    # node need not be found: its other members are candidates too.
    slack = (F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)) * (F.size("vector") + 2) * (math.sqrt(largest) * 2.0**-22)).alias("slack")
    asking = rows.where(asks).join(nodes.select("vector", "node"), "vector")
    asking = scratch.keep(asking.select(F.col("vec_id").alias("query"), "node", "vector", slack), "asking")
    queries = asking.select(F.col("query").alias("node"), F.concat("vector", F.array(F.lit(0.0))).alias("levelled"))
    queries = queries.mapInArrow(floats, "node long, vec binary").withColumnRenamed("node", "query").join(asking.select("query", "slack"), "query")
    found = search(queries, levelled, graph, min(total, SHARD_ROWS), scratch, k)
    near = found.select("query", F.explode("ids").alias("node")).union(asking.select("query", "node")).distinct()
    product = F.aggregate(F.zip_with("vector", "asked", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = near.join(asking.select("query", F.col("vector").alias("asked")), "query").join(nodes, "node")
    scored = scored.select("query", product.alias("score"), F.explode("members").alias("vec_id")).where("vec_id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every row of the folder whose id is divisible by ``every``."""
    return nearest(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % every == 0)
