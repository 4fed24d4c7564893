"""Serving jobs: read the stored tables and answer one query for every station.

Each function takes the session and the source folder (plus the query's own parameters)
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime import schema as S
from leadtime.functions import params as P
from leadtime.jobs import defaults as D
from leadtime.plans import readings, serving
from leadtime.sources.tables import read_forecasts, read_observations


def forecast_next_day(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Freshest forecast per 15-minute bucket over the next 24 hours, per station."""
    return serving.next_day(read_forecasts(spark, source), as_of, model)


def forecast_next_hours(spark: SparkSession, source: str, as_of: int = D.AS_OF, hours=D.HOURS,
                        model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Freshest forecast per widening bucket over the next ``hours``, per station."""
    P.check_hours(hours)
    return serving.next_hours(read_forecasts(spark, source), as_of, hours, model)


def forecast_in_range(spark: SparkSession, source: str, as_of: int = D.AS_OF, start=D.RANGE_START,
                      end=D.RANGE_END, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Freshest forecast per widening bucket over an absolute range, per station."""
    P.check_range(start, end)
    return serving.in_range(read_forecasts(spark, source), as_of, start, end, model)


def forecast_around_now(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Past 24 hours as forecast a day ahead, then the next 24 hours as last forecast."""
    return serving.around_now(read_forecasts(spark, source), as_of, model)


def forecast_this_time_tomorrow(spark: SparkSession, source: str, as_of: int = D.AS_OF,
                                model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The one bucket per station closest to this time tomorrow."""
    return serving.this_time_tomorrow(read_forecasts(spark, source), as_of, model)


def forecast_bucket_labels(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Bucket width and centred label of every forecast row relative to the clock."""
    return serving.bucket_labels(read_forecasts(spark, source), as_of)


def observation_latest(spark: SparkSession, source: str) -> DataFrame:
    """Each station's latest reading."""
    return readings.latest(read_observations(spark, source))


def observation_in_range(spark: SparkSession, source: str, start=D.RANGE_START, end=D.RANGE_END) -> DataFrame:
    """Every reading of every station in a half-open range, in time order."""
    P.check_range(start, end)
    return readings.in_range(read_observations(spark, source), start, end)


def observation_rows_at_latest_time(spark: SparkSession, source: str) -> DataFrame:
    """All rows stored at each station's greatest time."""
    return readings.rows_at_latest_time(read_observations(spark, source))


def observation_latest_time_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Greatest observation time and reading count per station."""
    return readings.latest_time_by_station(read_observations(spark, source))


def observation_latest_as_received(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Latest reading per station from rows loaded by ``as_of``."""
    return readings.latest_as_received(read_observations(spark, source), as_of)


def observations_on_forecast_grid(spark: SparkSession, source: str) -> DataFrame:
    """Readings snapped to the 15-minute forecast grid, one per station and bucket."""
    return readings.on_forecast_grid(read_observations(spark, source))


def stale_station_report(spark: SparkSession, source: str, as_of: int = D.AS_OF, max_silence: int = 10800) -> DataFrame:
    """Stations silent for longer than ``max_silence`` at ``as_of``."""
    return readings.stale_stations(read_observations(spark, source), as_of, max_silence)
