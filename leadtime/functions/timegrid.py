"""Column expressions for the forecast time grid.

Times are whole Unix seconds in ``LONG`` columns.  All arithmetic here is exact integer
arithmetic that stays inside whole-stage code generation and does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
HOUR = 3600

# Bucket widths in seconds and the horizon (seconds after the clock) below which each
# applies: under 24 h 15-minute buckets, under 48 h 2-hour, under 96 h 3-hour, else 6-hour.
FINE_WIDTH = 900
WIDTH_TIERS = ((24 * HOUR, 900), (48 * HOUR, 7200), (96 * HOUR, 10800))
WIDEST_WIDTH = 21600

MAX_HOURS = 168


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t, width) -> Column:
    """``t`` floored to a multiple of ``width`` counted from the epoch (exact for negatives)."""
    t, w = _col(t), (width if isinstance(width, Column) else F.lit(width))
    return t - F.pmod(t, w)


def bucket_label(t, width=FINE_WIDTH) -> Column:
    """Centred bucket label: ``t`` rounded to the nearest multiple of ``width``, halves up.

    The label of ``t`` is ``floor((t + w/2) / w) * w``, so label ``b`` covers
    ``[b - w/2, b + w/2)``; ``t = 450`` with ``w = 900`` gives 900.
    """
    w = width if isinstance(width, Column) else F.lit(width)
    shifted = _col(t) + F.floor(w / 2).cast("bigint")
    return floor_to(shifted, w).cast("bigint")


def horizon_width(t, clock, tiers=WIDTH_TIERS, widest: int = WIDEST_WIDTH) -> Column:
    """Bucket width of a row predicting ``t`` as seen from ``clock`` (a literal or a column).

    Past rows fall in the first tier; a row exactly on a tier boundary takes the wider bucket.
    """
    t = _col(t)
    c = clock if isinstance(clock, Column) else F.lit(int(clock))
    expr = None
    for horizon, width in tiers:
        cond = t < c + F.lit(horizon)
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr.otherwise(F.lit(widest)).cast("int")


def utc_date(seconds: int) -> dt.date:
    """UTC calendar date of whole Unix seconds, as a Python value for literals."""
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(seconds) // DAY)


def utc_day(t) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(t) / DAY).cast("int"))


def epoch_seconds(ts) -> Column:
    """Whole Unix seconds of a timestamp (fraction dropped)."""
    return F.unix_seconds(_col(ts))


def known_from(received="received_at") -> Column:
    """The first whole second at which a row received at a timestamp is known."""
    return F.ceil(F.unix_micros(_col(received)) / F.lit(1_000_000)).cast("bigint")


def instant(seconds: int) -> Column:
    """A timestamp literal for whole Unix seconds, for comparisons with ``received_at``."""
    return F.timestamp_seconds(F.lit(int(seconds)))
