"""Placing rows on shards by a hierarchical, weighted hash tree.

The tree has regions, racks and shards.  A row descends from the root: at each level every
branch below the node reached draws ``-ln(u) / weight``, with ``u`` hashed from the row's key
and the branch, and the smallest draw wins.  A branch weighs as much as all its shards.  A
changed weight alters only the draws on its own path, so at every level rows move only into
or out of the branch that changed.  A shard added as a region of its own takes rows only into
itself, in proportion to its weight.

The key and the tree alone decide, so a null key has one fixed place, repeated rows stay
together, and no row moves when other rows come or go.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import numbering


class Shard(NamedTuple):
    """A leaf of the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def shard_tree(founded: int, added: int = 0, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards: the founded ones fill racks and regions in order, each one added later is a region of its own."""
    tree = [Shard(i // (per_rack * racks_per_region), i // per_rack, i) for i in range(founded)]
    for shard in range(founded, founded + added):
        tree.append(Shard(tree[-1].region + 1 if tree else 0, tree[-1].rack + 1 if tree else 0, shard))
    return tree


def _winner(key: Column, shards: list[Shard], depth: int) -> Column:
    """The branch with the smallest draw among those that the shards form at one level."""
    draws = []
    for branch in sorted({leaf[: depth + 1] for leaf in shards}):
        weight = sum(leaf.weight for leaf in shards if leaf[: depth + 1] == branch)
        hashed = F.shiftrightunsigned(F.xxhash64(key, *(F.lit(number) for number in branch)), 11)
        draw = -F.log((hashed + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(weight))
        draws.append(F.struct(draw.alias("draw"), F.lit(branch[depth]).alias("branch")))
    return (draws[0] if len(draws) == 1 else F.least(*draws))["branch"]


def place(rows: DataFrame, key: Column, tree: list[Shard], name: str = "place") -> DataFrame:
    """``rows`` with a column ``name``, the path ``struct<region, rack, shard>`` that each row takes down the tree.

    Only the branches below the winner of a level draw at the next one.
    """
    levels = Shard._fields[:3]
    placed = rows.withColumn(name, F.struct(_winner(key, tree, 0).alias(levels[0])))
    for depth in (1, 2):
        below: Column | None = None
        for above in sorted({leaf[:depth] for leaf in tree}):
            here = F.lit(True)
            for level, number in zip(levels, above):
                here = here & (F.col(name)[level] == number)
            drawn = _winner(key, [leaf for leaf in tree if leaf[:depth] == above], depth)
            below = F.when(here, drawn) if below is None else below.when(here, drawn)
        placed = placed.withColumn(name, F.struct(*(F.col(name)[level].alias(level) for level in levels[:depth]), below.alias(levels[depth])))
    return placed


def document_shards(spark: SparkSession, source: str, founded: int = 16, added: int = 0) -> DataFrame:
    """Shard, slot within the shard, size and checksum of every document, and its shard once one more is added.

    A null text has size 1 and the checksum of an empty one.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = place(placed, F.col("doc_id"), shard_tree(founded, added), "now")
    placed = place(placed, F.col("doc_id"), shard_tree(founded, added + 1), "grown")
    placed = placed.select("doc_id", "size", "text_crc32", "law", F.col("now.region").alias("region"), F.col("now.rack").alias("rack"), F.col("now.shard").alias("shard"), F.col("grown.shard").alias("grown_shard"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(numbering.buckets_of(docs)))
    return numbering.numbered(placed, "shard", part, ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack"
    )
