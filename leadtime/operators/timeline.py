"""Named DataFrame operators of the forecast time line.

Each is a function from DataFrame to DataFrame made of built-in expressions, so they
compose with ``DataFrame.transform`` and stay inside whole-stage code generation.  The
served queries are compositions of these; ``leadtime.plans.serving`` fuses a few of
them into single passes (one scan, one window) that return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.timegrid import DAY, FINE_WIDTH, HOUR, bucket_label, horizon_width
from leadtime.operators.ranking import first_per_group


def filter_model(df: DataFrame, model: str = "DMI") -> DataFrame:
    """Rows of one model, by exact match (case and blanks count)."""
    return df.where(F.col("model_name") == F.lit(model))


def filter_time_range(df: DataFrame, time_col: str, start: int, end: int) -> DataFrame:
    """Half-open range ``start <= t < end`` on integer literals (pushed to the scan)."""
    t = F.col(time_col)
    return df.where((t >= F.lit(int(start))) & (t < F.lit(int(end))))


def filter_relative_window(df: DataFrame, as_of: int, back: int = 0, ahead: int = DAY, closed: bool = False,
                           time_col: str = "predicted_time") -> DataFrame:
    """Rows with ``as_of - back <= t < as_of + ahead`` (``<=`` at the end when ``closed``)."""
    t = F.col(time_col)
    upper = t <= F.lit(int(as_of + ahead)) if closed else t < F.lit(int(as_of + ahead))
    return df.where((t >= F.lit(int(as_of - back))) & upper)


def filter_target_hour(df: DataFrame, target: int, label: str = "label") -> DataFrame:
    """Buckets whose label lies in the UTC clock hour of ``target``."""
    hour = target - target % HOUR
    b = F.col(label)
    return df.where((b >= F.lit(hour)) & (b < F.lit(hour + HOUR)))


def with_clock(df: DataFrame, as_of: int) -> DataFrame:
    """Attach the clock values as literal columns: now, a day back and ahead, and the target hour."""
    target = as_of + DAY
    hour = target - target % HOUR
    clock = {"now": as_of, "day_back": as_of - DAY, "day_ahead": target, "target_hour_start": hour, "target_hour_end": hour + HOUR}
    return df.withColumns({name: F.lit(int(t)).cast("bigint") for name, t in clock.items()})


def bucket_fixed(df: DataFrame, width: int = FINE_WIDTH, time_col: str = "predicted_time",
                 out: str = "label") -> DataFrame:
    """Label every row with its centred bucket of a fixed width."""
    return df.withColumn(out, bucket_label(time_col, width))


def with_horizon_width(df: DataFrame, as_of, time_col: str = "predicted_time", out: str = "bucket_width") -> DataFrame:
    """The bucket width of each row from its distance to the clock (a literal or a column)."""
    return df.withColumn(out, horizon_width(time_col, as_of))


def bucket_by_horizon(df: DataFrame, as_of, time_col: str = "predicted_time", out: str = "label") -> DataFrame:
    """Label every row with the centred bucket of its own horizon-dependent width."""
    return df.withColumn(out, bucket_label(time_col, horizon_width(time_col, as_of)))


def sort_by_time(df: DataFrame, time_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Ascending final order: keys, then time, then ``row_id`` where the table has one."""
    return df.orderBy(*keys, time_col, *(["row_id"] if "row_id" in df.columns else []))


def nearest_bucket(df: DataFrame, target: int, keys: Sequence[str] = ("station_id",), label: str = "label") -> DataFrame:
    """Per key, the bucket nearest ``target``; then lower lead (nulls last); then lower label."""
    b = F.col(label)
    order = [F.abs(b - F.lit(int(target))).asc(), F.col("prediction_offset").asc_nulls_last(), b.asc()]
    return first_per_group(df, list(keys), order)


def latest_bucket(df: DataFrame, keys: Sequence[str] = ("station_id",), label: str = "label") -> DataFrame:
    """Per key, the bucket with the greatest label."""
    return first_per_group(df, list(keys), [F.col(label).desc()])


def prefer_or_fallback(preferred: DataFrame, fallback: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Preferred rows, plus fallback rows of keys that have no preferred row."""
    return preferred.unionByName(fallback.join(preferred.select(*keys), list(keys), "left_anti"))


def splice_timeline(past: DataFrame, future: DataFrame) -> DataFrame:
    """Past rows followed by future rows; a label on both sides stays twice."""
    return past.unionByName(future)
