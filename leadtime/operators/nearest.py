"""Nearest-in-time match within a tolerance (an as-of join in both directions).

For each distinct ``(keys, t)`` on the left, find the right row with the smallest
``|t - time|`` not above ``tolerance``, then the lowest ``row_id``.  Spark has no such
join, so it is built from an equi-join on time slots of width ``2 * tolerance``:

1. the right side is reduced to its best row per ``(keys, time)`` (lowest ``row_id``),
   and the left side to its distinct ``(keys, t)``; a busy station then costs at most
   one row per second on each side, however many rows it stores;
2. each left time goes to the (at most two) slots its tolerance window touches, each
   right row to its one slot, and the sides are joined on ``(keys, slot)``;
3. the nearest pair per left time wins.

The result is joined back to the full left rows on ``(keys, t)`` by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.ranking import first_per_group

_SLOT = "__near_slot"


def nearest_within(left_times: DataFrame, right: DataFrame, keys: Sequence[str], t: str, time: str,
                   row_id: str, tolerance: int) -> DataFrame:
    """Best right row for each distinct ``(keys, t)`` of ``left_times`` within ``tolerance`` seconds.

    ``right`` holds ``keys``, ``time``, ``row_id`` and any payload; its column names must
    not clash with ``t``.  Returns ``keys``, ``t`` and the chosen right row's columns.
    """
    width = 2 * tolerance
    lt = F.col(t)
    left = left_times.select(*keys, t).distinct().withColumn(
        _SLOT,
        F.explode(F.sequence(F.floor((lt - tolerance) / width).cast("bigint"),
                             F.floor((lt + tolerance) / width).cast("bigint"))),
    )
    per_time = first_per_group(right, [*keys, time], [F.col(row_id).asc()])
    right_slots = per_time.withColumn(_SLOT, F.floor(F.col(time) / width).cast("bigint"))
    pairs = left.join(right_slots, [*keys, _SLOT], "inner").where(F.abs(lt - F.col(time)) <= tolerance)
    best = first_per_group(pairs, [*keys, t], [F.abs(lt - F.col(time)).asc(), F.col(row_id).asc()])
    return best.drop(_SLOT)
