"""A Merkle manifest of a dataset, and proofs that documents belong to it.

A document's leaf is the hash of its fields.  The leaves of a source, in order of ``doc_id``,
form a tree in which up to 16 neighbours become their parent; the sources' tops, in order of
their names, form the dataset's tree in the same way, and its top is the root.

Proofs are made for whole partitions of leaves at once (an octopus multiproof).  A partition
works out the least set of tree nodes that it cannot derive from its own leaves, fetches them
once, derives the nodes that its proofs share, and expands every single proof locally.

All hashes are lowercase hex SHA-256.  A null field differs from an empty one.  A null source
is a source of its own and comes first, as does a null ``doc_id`` within its source.  Repeated
rows are leaves of their own beside each other.  An empty table has no leaves, and its root is
null.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import numbering
from leadtime.llm.scratch import Scratch

FANOUT = 16
PARTITION_LEAVES = FANOUT**3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The hash of the parts joined together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


class Tree(NamedTuple):
    """Trees in one table per level: ``tree``, ``place`` in the level, ``width`` of the level and ``hash``."""

    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """The last node of every tree."""
        return reduce(DataFrame.union, (level.where("width = 1").select("tree", "hash") for level in self.levels))


def grow(leaves: DataFrame, scratch: Scratch, name: str) -> Tree:
    """All levels above the leaves; a node is the hash of up to 16 nodes in a row below it."""
    levels = [leaves.select("tree", "place", "width", "hash")]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        parent, width = F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("width") / FANOUT).alias("width")
        runs = levels[-1].where("width > 1").groupBy("tree", parent, width).agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "hash"))).alias("run"))
        nodes = runs.select("tree", "place", "width", digest(F.array_join("run.hash", "")).alias("hash"))
        levels.append(scratch.keep(nodes, f"{name}-{len(levels)}"))
        widest = -(-widest // FANOUT)
    return Tree(levels)


def placed(rows: DataFrame, order: list, scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, in the given order, and the tree's ``width``."""
    numbers = numbering.numbered_in_order(rows, "tree", order, "place", scratch, f"{name}-ranges")
    return scratch.keep(numbers.join(rows.groupBy("tree").agg(F.count(F.lit(1)).alias("width")), "tree"), name)


def missing_nodes(places: np.ndarray, width: int) -> list[np.ndarray]:
    """Per level, the places that proofs of these leaves need but that no hash of theirs gives."""
    found = []
    while width > 1:
        parents = np.unique(places // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        found.append(np.setdiff1d(children[children < width], places))
        places, width = parents, -(-width // FANOUT)
    return found


def expand(places: list[int], hashes: list[str], width: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """Per leaf, the nodes before and after it and then its parents, as joined hashes, up to the top."""
    known, above = dict(zip(places, hashes, strict=True)), []
    while width > 1:
        beside, parents = {}, {}
        for parent in {place // FANOUT for place in known}:
            first = parent * FANOUT
            run = [known[p] if p in known else fetched[len(above), p] for p in range(first, min(first + FANOUT, width))]
            for i, own in enumerate(run):
                if first + i in known:
                    beside[first + i] = "".join(run[:i]), "".join(run[i + 1 :])
            parents[parent] = hashlib.sha256("".join(run).encode()).hexdigest()
        above.append(beside)
        known, width = parents, -(-width // FANOUT)
    return [[beside[place // FANOUT**level] for level, beside in enumerate(above)] for place in places]


def with_proofs(leaves: DataFrame, tree: Tree) -> DataFrame:
    """``leaves``, all or some of a tree's, with the ``steps`` that lead from each to the top of its tree."""
    parts = leaves.withColumn("part", F.floor(F.col("place") / PARTITION_LEAVES))

    def lack(table: pa.Table) -> pa.Table:
        found = missing_nodes(np.unique(table["place"].to_numpy()), table["width"][0].as_py())
        places = np.concatenate([*found, np.empty(0, np.int64)])
        same = [pa.array([table[c][0].as_py()] * len(places), table[c].type) for c in ("tree", "part")]
        return pa.table([*same, pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]), pa.int32()), pa.array(places, pa.int64())], names=["tree", "part", "level", "place"])

    wanted = parts.select("tree", "part", "place", "width").groupBy("tree", "part").applyInArrow(lack, "tree string, part long, level int, place long")
    depth = {r.level for r in wanted.select("level").distinct().collect()}
    nodes = [tree.levels[level].select("tree", "place", "hash").withColumn("level", F.lit(level)) for level in sorted(depth)] or [tree.levels[0].select("tree", "place", "hash", F.lit(0).alias("level")).where("false")]
    fetched = wanted.join(reduce(DataFrame.union, nodes), ["tree", "level", "place"])

    def prove(own: pa.Table, others: pa.Table) -> pa.Table:
        known = dict(zip(zip(others["level"].to_pylist(), others["place"].to_pylist(), strict=True), others["hash"].to_pylist(), strict=True))
        proofs = expand(own["place"].to_pylist(), own["hash"].to_pylist(), own["width"][0].as_py() if len(own) else 0, known)
        sides = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
        ends = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
        return own.append_column("steps", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, names=["before", "after"])))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return parts.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(prove, f"{schema}, steps {STEPS}").drop("part")


def fold(leaf: Column, steps: Column) -> Column:
    """The top that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda own, step: digest(step.before, own, step.after))


def dataset_proofs(docs: DataFrame, *changed: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and the proof's ``steps`` of every document.

    ``changed`` are further columns over ``docs`` that stay beside their leaf.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    # A source's key is never null or empty and sorts like its name, a null source first.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("tree"), leaf_hash(*(F.col(f) for f in FIELDS)).alias("hash"), *changed)
    leaves = placed(rows, ["doc_id", "hash"], scratch, "leaves")
    tree = grow(leaves, scratch, "nodes")

    sources = tree.tops().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    sources = placed(sources, ["name"], scratch, "sources")
    top = grow(sources, scratch, "tops")
    root = top.tops().first()
    above = scratch.keep(with_proofs(sources, top).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), F.col("steps").alias("above")), "above")
    proofs = with_proofs(leaves, tree).join(above, "tree")
    kept = [c for c in rows.columns if c not in ("doc_id", "tree", "hash")]
    return proofs.select("doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(root.hash if root else None).cast("string").alias("root"), F.concat("steps", "above").alias("steps"), *kept)


def document_proofs(spark: SparkSession, source: str, tampered: int = 5) -> DataFrame:
    """Proof of every document of the folder, and whether it holds.

    To show that changes are noticed, the text is put in lower case before the proof is checked
    wherever ``tampered`` divides the checksum of ``doc_id``.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % tampered == 0
    given = F.when(chosen, leaf_hash(*(lowered if f == "text" else F.col(f) for f in FIELDS))).alias("given")
    proofs = dataset_proofs(docs, given)
    siblings = F.array_join(F.flatten(F.transform("steps", lambda step: F.array(step.before, step.after))), "")
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), fold(F.coalesce("given", "leaf"), F.col("steps")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
