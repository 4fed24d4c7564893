"""Keep one row per group by an explicit ordering.

Every "best row per bucket" rule in the engine is a ``row_number() == 1`` over a window
partitioned by the group.  Spark plans that as a partial ``WindowGroupLimit`` before the
shuffle (each map task keeps only its best row per group, which is the map-side
combine that keeps hot stations cheap) and a final one after it.  The ordering always
ends in ``row_id``, so the choice never depends on partitioning; exact repeated rows
share a ``row_id`` and are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK, _BEST, _MARK = "__rank", "__best", "__mark"


def first_per_group(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """The first row of each group of ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def freshest_order(t: str = "predicted_time", label: str = "label") -> list[Column]:
    """Lowest lead first (nulls last), then nearest to the label, then lowest ``row_id``."""
    return [
        F.col("prediction_offset").asc_nulls_last(),
        F.abs(F.col(t) - F.col(label)).asc(),
        F.col("row_id").asc(),
    ]


def day_ahead_order(lead: int = 24, t: str = "predicted_time", label: str = "label") -> list[Column]:
    """Leads of at least ``lead`` first, lowest first; then shorter leads, longest first.

    Null leads come last, so 24 beats 25, 48 beats 23 and 23 beats 22.
    """
    off = F.col("prediction_offset")
    return [
        F.when(off >= lead, 0).when(off < lead, 1).otherwise(2).asc(),
        F.when(off >= lead, off).otherwise(-off).asc_nulls_last(),
        F.abs(F.col(t) - F.col(label)).asc(),
        F.col("row_id").asc(),
    ]


def freshest_per_bucket(df: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """One forecast row per ``keys`` and bucket label, by the freshest rule."""
    return first_per_group(df, [*keys, label], freshest_order(label=label))


def day_ahead_per_bucket(df: DataFrame, keys: Sequence[str], label: str = "label", lead: int = 24) -> DataFrame:
    """One forecast row per ``keys`` and bucket label, preferring a lead of about a day."""
    return first_per_group(df, [*keys, label], day_ahead_order(lead, label=label))


def mark_best_at_some_time(df: DataFrame, keys: Sequence[str], since: str, mark: str, label: str = "label") -> DataFrame:
    """Add ``mark``: whether a row was the freshest of its ``keys`` and bucket among those known at some moment.

    A row is known from its time ``since`` on.  Of rows that became known together only the
    best counts; of exact repeated rows one does.
    """
    bucket = Window.partitionBy(*keys, label)
    placed = df.withColumn(_RANK, F.row_number().over(bucket.orderBy(*freshest_order(label=label))))
    so_far = F.min(_RANK).over(bucket.orderBy(since))
    return placed.withColumn(_BEST, so_far).withColumn(mark, F.col(_RANK) == F.col(_BEST)).drop(_RANK, _BEST)


def best_at_some_time(df: DataFrame, keys: Sequence[str], since: str, label: str = "label") -> DataFrame:
    """Only the rows that ``mark_best_at_some_time`` marks."""
    return mark_best_at_some_time(df, keys, since, _MARK, label).where(_MARK).drop(_MARK)


def one_per_row_id(df: DataFrame) -> DataFrame:
    """One row per ``row_id`` of a raw table (or any projection of it that keeps ``row_id``).

    Rows sharing a ``row_id`` are exact re-deliveries of one row, so ``distinct()``
    removes exactly the copies.  It plans as a hash aggregate on the columns, combined
    map-side, where ``dropDuplicates(["row_id"])`` would need a sort-based aggregate to
    carry string columns along.
    """
    return df.distinct()
