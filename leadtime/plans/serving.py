"""The forecast series a caller is served: one clean row per time bucket.

Successive forecast runs predict the same moment many times, at slightly different
timestamps and with different lead times.  Each query filters one model and a time
window, snaps every row to a centred bucket, keeps the best row per bucket and sorts.
Every query answers all stations of the table in one job (``keys``); the bucket is
always ranked together with the station, never across stations.

The clock ``as_of`` is an argument (whole Unix seconds), turned into integer literals so
that the time bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions import params as P
from leadtime.functions.timegrid import DAY, FINE_WIDTH, HOUR, bucket_label, floor_to, horizon_width, utc_date
from leadtime.operators.ranking import first_per_group, freshest_per_bucket, one_per_row_id
from leadtime.operators.timeline import filter_model, filter_relative_window

KEYS = ("station_id",)


def candidates(forecasts: DataFrame, model: str, lo: int, hi: int, closed: bool = False,
               keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows of one model (exact match) with non-null keys and ``lo <= t < hi`` (``<= hi`` if closed)."""
    rows = filter_relative_window(filter_model(forecasts, model), lo, back=0, ahead=hi - lo, closed=closed)
    rows = within_days(rows, "predicted_time", lo, hi)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows


# Days that date literals can name: the first second of year 1000 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -30610224000, 253402300799


def within_days(df: DataFrame, time_col: str, lo: int, hi: int) -> DataFrame:
    """Add the matching ``day`` filter when the table is partitioned by the UTC day of ``time_col``.

    A filter on the time column alone cannot prune day partitions; the equivalent day
    range lets Spark skip every other partition of a day-partitioned clean table.
    """
    if "day" not in df.columns:
        return df
    first, last = (utc_date(min(max(t, FIRST_SECOND), LAST_SECOND)) for t in (lo, hi))
    return df.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))


def _served(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    return S.project_forecast(ranked, keys).orderBy(*keys, "predictedTime")


def fixed_buckets(forecasts: DataFrame, model: str, lo: int, hi: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Freshest row per 15-minute bucket for ``lo <= t < hi``."""
    rows = candidates(forecasts, model, lo, hi, keys=keys).withColumn(
        "label", bucket_label("predicted_time", FINE_WIDTH)
    )
    return _served(freshest_per_bucket(rows, keys), keys)


def widening_buckets(forecasts: DataFrame, as_of: int, model: str, lo: int, hi: int,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Freshest row per bucket for ``lo <= t < hi``, buckets widening with distance from ``as_of``.

    Rows of different widths whose labels coincide compete in one bucket, so the width
    is not part of the group.
    """
    rows = candidates(forecasts, model, lo, hi, keys=keys).withColumn(
        "label", bucket_label("predicted_time", horizon_width("predicted_time", as_of))
    )
    return _served(freshest_per_bucket(rows, keys), keys)


def next_day(forecasts: DataFrame, as_of: int, model: str = S.DEFAULT_MODEL, keys: Sequence[str] = KEYS) -> DataFrame:
    """Freshest forecast per 15-minute bucket for ``as_of <= t < as_of + 24 h``."""
    return fixed_buckets(forecasts, model, as_of, as_of + DAY, keys)


def next_hours(forecasts: DataFrame, as_of: int, hours, model: str = S.DEFAULT_MODEL,
               keys: Sequence[str] = KEYS) -> DataFrame:
    """Freshest forecast per widening bucket for the next ``hours`` (0 < hours <= 168)."""
    h = P.check_hours(hours)
    return widening_buckets(forecasts, as_of, model, as_of, math.ceil(as_of + h * HOUR), keys)


def in_range(forecasts: DataFrame, as_of: int, start, end, model: str = S.DEFAULT_MODEL,
             keys: Sequence[str] = KEYS) -> DataFrame:
    """Freshest forecast per widening bucket for ``start <= t < end``, past rows included."""
    lo, hi = P.check_range(start, end)
    return widening_buckets(forecasts, as_of, model, lo, hi, keys)


def around_now(forecasts: DataFrame, as_of: int, model: str = S.DEFAULT_MODEL, lead: int = 24,
               keys: Sequence[str] = KEYS) -> DataFrame:
    """The past 24 hours as forecast about a day ahead, then the next 24 hours as last forecast.

    One scan and one window: past and future rows are ranked apart by adding the side
    to the group, with the day-ahead preference for past rows and the freshest rule
    for future ones.  A bucket straddling ``as_of`` can therefore appear twice.
    """
    off, t = F.col("prediction_offset"), F.col("predicted_time")
    rows = (
        candidates(forecasts, model, as_of - DAY, as_of + DAY, keys=keys)
        .withColumn("label", bucket_label(t, FINE_WIDTH))
        .withColumn("is_past", t < F.lit(int(as_of)))
    )
    past = F.col("is_past")
    order = [
        F.when(past, F.when(off >= lead, 0).when(off < lead, 1).otherwise(2))
        .otherwise(F.when(off.isNull(), 1).otherwise(0)).asc(),
        F.when(past, F.when(off >= lead, off).otherwise(-off)).otherwise(off).asc_nulls_last(),
        F.abs(t - F.col("label")).asc(),
        F.col("row_id").asc(),
    ]
    ranked = first_per_group(rows, [*keys, "is_past", "label"], order)
    return (
        S.project_forecast(ranked, [*keys, "is_past"])
        .orderBy(*keys, F.col("is_past").desc(), "predictedTime")
        .drop("is_past")
    )


def tomorrow_order(target: Column) -> list[Column]:
    """Labels in the target's clock hour first, nearest to it; then the latest label."""
    label, hour_start = F.col("label"), floor_to(target, HOUR)
    in_hour = (label >= hour_start) & (label < hour_start + HOUR)
    return [
        in_hour.desc(),
        F.when(in_hour, F.abs(label - target)).otherwise(-label).asc(),
        F.col("prediction_offset").asc_nulls_last(),
        label.asc(),
    ]


def this_time_tomorrow(forecasts: DataFrame, as_of: int, model: str = S.DEFAULT_MODEL,
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """The one bucket per station closest to ``as_of + 24 h``.

    Among freshest 15-minute buckets for ``as_of <= t <= as_of + 24 h`` (end included),
    a label inside the target's clock hour wins, nearest to the target first, then the
    lower lead, then the lower label; a station with none there gets its latest label.
    """
    target = as_of + DAY
    buckets = freshest_per_bucket(
        candidates(forecasts, model, as_of, target, closed=True, keys=keys).withColumn(
            "label", bucket_label("predicted_time", FINE_WIDTH)
        ),
        keys,
    )
    return S.project_forecast(first_per_group(buckets, keys, tomorrow_order(F.lit(target))), keys)


def bucket_labels(forecasts: DataFrame, as_of: int) -> DataFrame:
    """Each distinct forecast row with its horizon-dependent bucket width and centred label."""
    t = F.col("predicted_time")
    width = horizon_width(t, as_of)
    return (
        forecasts.where(t.isNotNull())
        .select("row_id", "predicted_time")
        .transform(one_per_row_id)
        .select("row_id", "predicted_time", width.alias("bucket_width"),
                bucket_label(t, width).alias("bucket_label"))
    )


# DuckDB statements of the serving queries over a view ``forecasts``; each is formatted
# with the query's parameters.  They state the rules row by row, one window per branch.
_LABEL_900 = "CAST(floor((predicted_time + 450) / 900.0) AS BIGINT) * 900"
_SERVED = """station_id, label AS "predictedTime", prediction_offset AS "predictionOffset", temperature,
       humidity, wind_direction AS "windDirection", wind_speed AS "windSpeed", precipitation, light"""

FRESHEST_NEXT_DAY_SQL = f"""
WITH c AS (
  SELECT *, {_LABEL_900} AS label FROM forecasts
  WHERE model_name = '{{model}}' AND station_id IS NOT NULL
    AND predicted_time >= {{as_of}} AND predicted_time < {{as_of}} + 86400
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn FROM c
)
SELECT {_SERVED} FROM r WHERE rn = 1 ORDER BY station_id, label
"""

_WIDENING_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN predicted_time < {{as_of}} + 86400 THEN 900
                 WHEN predicted_time < {{as_of}} + 172800 THEN 7200
                 WHEN predicted_time < {{as_of}} + 345600 THEN 10800 ELSE 21600 END AS w
  FROM forecasts
  WHERE model_name = '{{model}}' AND station_id IS NOT NULL
    AND predicted_time >= {{lo}} AND predicted_time < {{hi}}
), l AS (
  SELECT *, CAST(floor((predicted_time + w / 2) / w) AS BIGINT) * w AS label FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn FROM l
)
SELECT {_SERVED} FROM r WHERE rn = 1 ORDER BY station_id, label
"""

# Next hours: lo = as_of, hi = as_of + hours * 3600.
FRESHEST_NEXT_HOURS_SQL = _WIDENING_SQL.replace("{lo}", "{as_of}").replace("{hi}", "({as_of} + {hours} * 3600.0)")
# Absolute range: bounds compared as real numbers.
FRESHEST_IN_RANGE_SQL = _WIDENING_SQL.replace("{lo}", "{start}").replace("{hi}", "{end}")

AROUND_NOW_SQL = f"""
WITH past AS (
  SELECT *, {_LABEL_900} AS label FROM forecasts
  WHERE model_name = '{{model}}' AND station_id IS NOT NULL
    AND predicted_time >= {{as_of}} - 86400 AND predicted_time < {{as_of}}
), fut AS (
  SELECT *, {_LABEL_900} AS label FROM forecasts
  WHERE model_name = '{{model}}' AND station_id IS NOT NULL
    AND predicted_time >= {{as_of}} AND predicted_time < {{as_of}} + 86400
), rp AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, label ORDER BY
      CASE WHEN prediction_offset >= 24 THEN 0 WHEN prediction_offset < 24 THEN 1 ELSE 2 END,
      CASE WHEN prediction_offset >= 24 THEN prediction_offset ELSE -prediction_offset END ASC NULLS LAST,
      abs(predicted_time - label), row_id) AS rn FROM past
), rf AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn FROM fut
)
SELECT {_SERVED} FROM (
  SELECT *, 0 AS side FROM rp WHERE rn = 1
  UNION ALL
  SELECT *, 1 AS side FROM rf WHERE rn = 1
) ORDER BY station_id, side, label
"""

THIS_TIME_TOMORROW_SQL = f"""
WITH c AS (
  SELECT *, {_LABEL_900} AS label FROM forecasts
  WHERE model_name = '{{model}}' AND station_id IS NOT NULL
    AND predicted_time >= {{as_of}} AND predicted_time <= {{as_of}} + 86400
), b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, label
      ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn FROM c
  ) WHERE rn = 1
), t AS (
  SELECT {{as_of}} + 86400 AS target, ({{as_of}} + 86400) - ({{as_of}} + 86400) % 3600 AS h
), preferred AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY station_id
      ORDER BY abs(label - target), prediction_offset ASC NULLS LAST, label) AS pick
    FROM b, t WHERE label >= h AND label < h + 3600
  ) WHERE pick = 1
), fallback AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY station_id ORDER BY label DESC) AS pick FROM b
  ) WHERE pick = 1 AND station_id NOT IN (SELECT station_id FROM preferred)
)
SELECT {_SERVED} FROM (
  SELECT * FROM preferred UNION ALL SELECT * FROM fallback
)
"""

BUCKET_LABELS_SQL = """
WITH d AS (SELECT DISTINCT row_id, predicted_time FROM forecasts WHERE predicted_time IS NOT NULL),
w AS (
  SELECT *, CASE WHEN predicted_time < {as_of} + 86400 THEN 900
                 WHEN predicted_time < {as_of} + 172800 THEN 7200
                 WHEN predicted_time < {as_of} + 345600 THEN 10800 ELSE 21600 END AS bucket_width
  FROM d
)
SELECT row_id, predicted_time, bucket_width,
       CAST(floor((predicted_time + bucket_width / 2) / bucket_width) AS BIGINT) * bucket_width AS bucket_label
FROM w
"""
