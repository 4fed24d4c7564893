"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.scratch import Scratch


def buckets_of(df: DataFrame) -> int:
    """How many parts a group is split into: the session's shuffle partitions, which follow the data's size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, group: str, bucket: Column, order: list, name: str) -> DataFrame:
    """``df`` with the column ``name`` counting the rows of each ``group`` from 0 without gaps.

    ``bucket`` deals the rows of a group into parts by a hash, so that no task sorts a whole
    group.  Parts are numbered on their own and start where the parts before them end; only
    the parts' row counts meet in one place.
    """
    dealt = df.withColumn("_part", bucket)
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(starts, [group, "_part"]).withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


def numbered_in_order(df: DataFrame, group: str, order: list, name: str, scratch: Scratch, table: str = "ranges") -> DataFrame:
    """``df`` with ``name`` counting the rows of each ``group`` from 0 in the given order.

    Rows are dealt into ranges of the order, so a group of any size is spread over many tasks.
    ``group`` must not be null.  The ranges are kept as ``table``.
    """
    ranges = df.repartitionByRange(buckets_of(df), group, *order).withColumn("_range", F.spark_partition_id())
    return numbered(scratch.keep(ranges, table), group, F.col("_range"), order, name).drop("_range")
