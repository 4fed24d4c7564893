"""Each named operator applied to a whole stored table, as a job of ``(spark, source)``.

These run one operator at a time over every row, with the serving defaults, so a single
building block can be inspected, timed or exported on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import DAY
from leadtime.jobs import defaults as D
from leadtime.operators import timeline as TL
from leadtime.operators.ranking import day_ahead_per_bucket as _day_ahead
from leadtime.operators.ranking import freshest_per_bucket as _freshest
from leadtime.plans import answers, history, readings, serving
from leadtime.session import new_run_folder
from leadtime.sources import tables


def read_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """The forecast table with its declared schema."""
    return tables.read_forecasts(spark, source)


def read_observations(spark: SparkSession, source: str) -> DataFrame:
    """The observation table with its declared schema."""
    return tables.read_observations(spark, source)


def export_json(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """The whole freshest series written as JSON Lines with every field present, read back."""
    series = history.freshest_series(read_forecasts(spark, source))
    return answers.export_json(spark, series, out or new_run_folder(spark, "export_json"))


def project_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Every served forecast row in served columns, its 15-minute label as ``predictedTime``."""
    rows = TL.bucket_fixed(history.served_models(read_forecasts(spark, source)))
    return S.project_forecast(rows, ["station_id", "model_name"])


def project_observation(spark: SparkSession, source: str) -> DataFrame:
    """Every reading in served columns."""
    return S.project_observation(read_observations(spark, source))


def filter_model(spark: SparkSession, source: str, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Forecast rows of one model, exact spelling."""
    return TL.filter_model(read_forecasts(spark, source), model)


def filter_time_range(spark: SparkSession, source: str, start: int = D.RANGE_START, end: int = D.RANGE_END) -> DataFrame:
    """Readings in a half-open range."""
    return TL.filter_time_range(read_observations(spark, source), "time", start, end)


def filter_relative_window(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Forecast rows predicting the next 24 hours from the clock."""
    return TL.filter_relative_window(read_forecasts(spark, source), as_of)


def _next_day_buckets(spark: SparkSession, source: str, as_of: int, model: str) -> DataFrame:
    rows = TL.bucket_fixed(serving.candidates(read_forecasts(spark, source), model, as_of, as_of + DAY, closed=True))
    return _freshest(rows, ["station_id"])


def filter_target_hour(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Freshest next-day buckets whose label lies in the clock hour of this time tomorrow."""
    return S.project_forecast(TL.filter_target_hour(_next_day_buckets(spark, source, as_of, model), as_of + DAY))


def with_clock(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Forecast rows with the clock values attached."""
    return TL.with_clock(read_forecasts(spark, source), as_of)


def nearest_bucket(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Per station, the freshest next-day bucket nearest this time tomorrow."""
    return S.project_forecast(TL.nearest_bucket(_next_day_buckets(spark, source, as_of, model), as_of + DAY))


def latest_bucket(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Per station, the latest freshest next-day bucket."""
    return S.project_forecast(TL.latest_bucket(_next_day_buckets(spark, source, as_of, model)))


def prefer_or_fallback(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """This time tomorrow as two branches: the nearest bucket in the target hour, else the latest."""
    buckets = _next_day_buckets(spark, source, as_of, model)
    preferred = TL.nearest_bucket(TL.filter_target_hour(buckets, as_of + DAY), as_of + DAY)
    return S.project_forecast(TL.prefer_or_fallback(preferred, TL.latest_bucket(buckets)))


def splice_timeline(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Around now as two branches: past day-ahead buckets, then future freshest buckets."""
    fc = read_forecasts(spark, source)
    past = TL.bucket_fixed(serving.candidates(fc, model, as_of - DAY, as_of))
    future = TL.bucket_fixed(serving.candidates(fc, model, as_of, as_of + DAY))
    return TL.splice_timeline(
        S.project_forecast(_day_ahead(past, ["station_id"])).withColumn("__side", F.lit(0)),
        S.project_forecast(_freshest(future, ["station_id"])).withColumn("__side", F.lit(1)),
    ).orderBy("station_id", "__side", "predictedTime").drop("__side")


def rows_at_latest_time(spark: SparkSession, source: str) -> DataFrame:
    """All readings at each station's greatest time."""
    return readings.rows_at_latest_time(read_observations(spark, source))


def latest_time(spark: SparkSession, source: str) -> DataFrame:
    """Greatest reading time per station."""
    return readings.latest_time_by_station(read_observations(spark, source)).select("station_id", "latest_time")


def freshest_per_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Freshest row per station, model and 15-minute bucket over the whole table."""
    return history.freshest_series(read_forecasts(spark, source))


def day_ahead_per_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Day-ahead row per station, model and 15-minute bucket over the whole table."""
    return history.day_ahead_series(read_forecasts(spark, source))


def sort_by_time(spark: SparkSession, source: str) -> DataFrame:
    """Every reading in served columns, sorted by station and time."""
    return TL.sort_by_time(S.project_observation(read_observations(spark, source)), "time", ["station_id"])


def bucket_fixed(spark: SparkSession, source: str) -> DataFrame:
    """Every forecast row with its 15-minute label."""
    return TL.bucket_fixed(read_forecasts(spark, source)).select("row_id", "predicted_time", "label")


def horizon_width(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Every forecast row with its bucket width as seen from the clock."""
    return TL.with_horizon_width(read_forecasts(spark, source), as_of).select("row_id", "predicted_time", "bucket_width")


def bucket_by_horizon(spark: SparkSession, source: str, as_of: int = D.AS_OF) -> DataFrame:
    """Every forecast row with its horizon-dependent width and centred label."""
    rows = TL.with_horizon_width(read_forecasts(spark, source), as_of)
    return TL.bucket_by_horizon(rows, as_of).select("row_id", "predicted_time", "bucket_width", "label")
