"""Sensor readings as served: the latest reading, readings in a range, and per-station
summaries of the latest time.

Observations are never bucketed or merged when served: shared times and exact repeated
rows are returned as often as stored.  All queries run over every station at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions import params as P
from leadtime.functions.timegrid import FINE_WIDTH, bucket_label, instant
from leadtime.operators.ranking import first_per_group
from leadtime.plans.serving import within_days

KEYS = ("station_id",)


def _present(observations: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    cond = F.col("time").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return observations.where(cond)


def latest_rows(observations: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The one stored row per station with the greatest time; ties go to the lowest ``row_id``.

    There is no clock: a reading dated in the future wins.  The partial window limit
    keeps one row per station in every map task before the shuffle, so a busy station
    costs no more than a quiet one after the scan.
    """
    return first_per_group(_present(observations, keys), keys, [F.col("time").desc(), F.col("row_id").asc()])


def latest(observations: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each station's single latest reading, in served columns."""
    return S.project_observation(latest_rows(observations, keys), keys)


def latest_as_received(observations: DataFrame, as_of: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """The latest reading each station could have shown at ``as_of``: rows loaded by then only."""
    loaded = observations.where(F.col("received_at") <= instant(as_of))
    return latest(loaded, keys)


def in_range(observations: DataFrame, start, end, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every stored reading with ``start <= time < end``, sorted by station, time and ``row_id``."""
    lo, hi = P.check_range(start, end)
    t = F.col("time")
    rows = within_days(_present(observations, keys).where((t >= F.lit(lo)) & (t < F.lit(hi))), "time", lo, hi)
    return rows.orderBy(*keys, "time", "row_id").select(*keys, "time", *S.measure_columns())


def latest_time_by_station(observations: DataFrame) -> DataFrame:
    """Greatest non-null time and number of readings with a time, per station present."""
    return (
        observations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max("time").alias("latest_time"), F.count("time").alias("readings"))
    )


def rows_at_latest_time(observations: DataFrame) -> DataFrame:
    """Every stored row at its station's greatest time, exact repeats included.

    The per-station maximum is a partially aggregated ``groupBy`` (one row per station),
    joined back on ``(station_id, time)``.  Adaptive execution turns the join into a
    broadcast when the station list is measured small at run time, and shuffles both
    sides on the pair otherwise, which spreads a busy station over its times.
    """
    present = _present(observations)
    newest = present.groupBy("station_id").agg(F.max("time").alias("time"))
    return present.join(newest, ["station_id", "time"], "inner").select(
        "station_id", "row_id", "time", *S.measure_columns()
    )


def stale_stations(observations: DataFrame, as_of: int, max_silence: int = 10800) -> DataFrame:
    """Stations whose latest reading at or before ``as_of`` is older than ``max_silence``, or missing."""
    t = F.col("time")
    latest_t = (
        observations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max(F.when(t <= F.lit(int(as_of)), t)).alias("latest_time"))
    )
    return latest_t.where(
        F.col("latest_time").isNull() | (F.col("latest_time") < F.lit(int(as_of) - int(max_silence)))
    ).select("station_id", "latest_time", (F.lit(int(as_of)) - F.col("latest_time")).alias("silent_seconds"))


def on_forecast_grid(observations: DataFrame, width: int = FINE_WIDTH) -> DataFrame:
    """One reading per station and 15-minute label: nearest to the label, then lowest ``row_id``."""
    rows = _present(observations).withColumn("label", bucket_label("time", width))
    best = first_per_group(
        rows, ["station_id", "label"], [F.abs(F.col("time") - F.col("label")).asc(), F.col("row_id").asc()]
    )
    return best.select(
        "station_id", F.col("label").alias("predictedTime"), "time", *S.measure_columns()
    )


# DuckDB statements of the reading queries over a view ``observations``.
_SERVED = """station_id, time, temperature, humidity, wind_direction AS "windDirection",
       wind_speed AS "windSpeed", precipitation, light"""

LATEST_READING_SQL = f"""
SELECT {_SERVED} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY time DESC, row_id) AS rn
  FROM observations WHERE station_id IS NOT NULL AND time IS NOT NULL
) WHERE rn = 1
"""

LATEST_READING_AS_RECEIVED_SQL = f"""
SELECT {_SERVED} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY time DESC, row_id) AS rn
  FROM observations WHERE station_id IS NOT NULL AND time IS NOT NULL
    AND epoch_us(received_at) <= CAST({{as_of}} AS BIGINT) * 1000000
) WHERE rn = 1
"""

READINGS_IN_RANGE_SQL = f"""
SELECT {_SERVED} FROM observations
WHERE station_id IS NOT NULL AND time >= {{start}} AND time < {{end}}
ORDER BY station_id, time, row_id
"""

ROWS_AT_LATEST_TIME_SQL = """
SELECT o.station_id, o.row_id, o.time, o.temperature, o.humidity, o.wind_direction AS "windDirection",
       o.wind_speed AS "windSpeed", o.precipitation, o.light
FROM observations o
WHERE o.station_id IS NOT NULL
  AND o.time = (SELECT max(time) FROM observations i WHERE i.station_id = o.station_id)
"""

LATEST_TIME_BY_STATION_SQL = """
SELECT station_id, max(time) AS latest_time, count(time) AS readings
FROM observations WHERE station_id IS NOT NULL GROUP BY station_id
"""

STALE_STATIONS_SQL = """
SELECT station_id, latest_time, {as_of} - latest_time AS silent_seconds FROM (
  SELECT station_id, max(CASE WHEN time <= {as_of} THEN time END) AS latest_time
  FROM observations WHERE station_id IS NOT NULL GROUP BY station_id
) WHERE latest_time IS NULL OR latest_time < {as_of} - {max_silence}
"""

READINGS_ON_GRID_SQL = """
SELECT station_id, label AS "predictedTime", time, temperature, humidity, wind_direction AS "windDirection",
       wind_speed AS "windSpeed", precipitation, light
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, label ORDER BY abs(time - label), row_id) AS rn
  FROM (SELECT *, CAST(floor((time + 450) / 900.0) AS BIGINT) * 900 AS label FROM observations
        WHERE station_id IS NOT NULL AND time IS NOT NULL)
) WHERE rn = 1
"""
