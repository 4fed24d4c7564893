"""History, verification, quality and estimate jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, FINE_WIDTH, utc_day
from leadtime.jobs import defaults as D
from leadtime.operators.timeline import filter_time_range
from leadtime.plans import accuracy, combined, estimates, history, quality, readings, reliability, training, verification
from leadtime.session import source_folder
from leadtime.sources.published import publish
from leadtime.sources.tables import read_forecasts, read_observations, read_requests


def freshest_series_history(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """The whole history as one freshest 15-minute series per station and model.

    The series is published as a table partitioned by model and UTC day of the label, which
    replaces the previous one as a whole, and returned as read back.
    """
    series = history.freshest_series(read_forecasts(spark, source)).withColumn("day", utc_day("predictedTime"))
    return publish(series, out or source_folder(spark, "freshest_series", source), ["model_name", "day"]).drop("day")


def day_ahead_series_history(spark: SparkSession, source: str) -> DataFrame:
    """The whole history as one 15-minute series per station and model, made about a day ahead."""
    return history.day_ahead_series(read_forecasts(spark, source))


def forecast_as_received(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The next-24-hour series as servable at a past moment, from rows loaded by then."""
    return history.as_received(read_forecasts(spark, source), as_of, model)


def this_time_tomorrow_replay(spark: SparkSession, source: str, first: int = D.REPLAY_FIRST,
                              last: int = D.REPLAY_LAST, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The this-time-tomorrow answer of every station at every hour of a period."""
    return history.this_time_tomorrow_replay(read_forecasts(spark, source), first, last, model)


def forecast_convergence(spark: SparkSession, source: str) -> DataFrame:
    """How each bucket's forecast temperature changed as the lead shrank."""
    return history.convergence(read_forecasts(spark, source))


def forecast_run_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Forecast rows per station, model and issuing hour."""
    return history.run_inventory(read_forecasts(spark, source))


def forecast_coverage_report(spark: SparkSession, source: str) -> DataFrame:
    """Covered 15-minute buckets per station, model and day."""
    return history.coverage(read_forecasts(spark, source))


def latest_observation_with_forecast(spark: SparkSession, source: str, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Each station's latest reading beside the freshest forecast for that moment."""
    return verification.latest_with_forecast(read_observations(spark, source), read_forecasts(spark, source), model)


def day_ahead_verification_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Day-ahead forecast buckets paired with the reading of the bucket."""
    return verification.day_ahead_pairs(read_forecasts(spark, source), read_observations(spark, source))


def forecast_error_by_lead(spark: SparkSession, source: str) -> DataFrame:
    """Temperature error by model and lead over the whole history."""
    pairs = verification.row_pairs(read_forecasts(spark, source), read_observations(spark, source))
    return verification.error_by_lead(pairs)


def approx_error_quantiles_by_lead(spark: SparkSession, source: str) -> DataFrame:
    """Estimated median and 90th percentile absolute error by model and lead."""
    pairs = verification.row_pairs(read_forecasts(spark, source), read_observations(spark, source))
    return verification.error_quantiles_by_lead(pairs)


def model_skill_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Per station, which model forecasts temperature a day ahead better."""
    return verification.skill_comparison(day_ahead_verification_pairs(spark, source))


def station_error_ranking(spark: SparkSession, source: str, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The ten stations with the worst day-ahead temperature forecasts of one model."""
    return verification.worst_stations(day_ahead_verification_pairs(spark, source), model)


def tomorrow_forecast_verification(spark: SparkSession, source: str, first: int = D.REPLAY_FIRST,
                                   last: int = D.REPLAY_LAST, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """Replayed this-time-tomorrow answers checked against the readings."""
    replay = this_time_tomorrow_replay(spark, source, first, last, model)
    # The answers' buckets begin at the first clock and end a day after the last one.
    near = filter_time_range(read_observations(spark, source), "time", first - FINE_WIDTH, last + DAY + FINE_WIDTH)
    return verification.tomorrow_verification(replay, near)


def recursive_bias_estimate(spark: SparkSession, source: str, gain: float = 0.1) -> DataFrame:
    """Running day-ahead bias per station and model and the error left after removing it."""
    return verification.recursive_bias(day_ahead_verification_pairs(spark, source), gain)


def temperature_bias_correction_model(spark: SparkSession, source: str) -> DataFrame:
    """Linear correction from forecast to observed temperature per model and lead band."""
    pairs = verification.row_pairs(read_forecasts(spark, source), read_observations(spark, source))
    return verification.bias_correction_model(pairs)


def forecast_blend_weights(spark: SparkSession, source: str) -> DataFrame:
    """Per station, least-squares blend of the two models' day-ahead temperatures."""
    return verification.blend_weights(day_ahead_verification_pairs(spark, source))


def forecast_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Forecast rows delivered more than once."""
    return quality.duplicate_deliveries(read_forecasts(spark, source))


def forecast_conflicting_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Forecasts that disagree for the same station, model, moment and lead."""
    return quality.conflicting_revisions(read_forecasts(spark, source))


def observation_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Stations and times with more than one reading stored."""
    return quality.reading_duplicates(read_observations(spark, source))


def observation_gap_report(spark: SparkSession, source: str, min_gap: int = 1800) -> DataFrame:
    """Silent periods of every sensor longer than ``min_gap`` seconds."""
    return quality.reading_gaps(read_observations(spark, source), min_gap)


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Per table and station, rows that arrived too late to be useful."""
    return quality.late_arrivals(read_forecasts(spark, source), read_observations(spark, source))


def future_dated_observations(spark: SparkSession, source: str) -> DataFrame:
    """Readings stamped after the moment they arrived."""
    return quality.future_dated(read_observations(spark, source))


def measure_range_violations(spark: SparkSession, source: str) -> DataFrame:
    """Impossible or missing measure values per table and measure."""
    return quality.measure_violations(read_forecasts(spark, source), read_observations(spark, source))


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Null counts of every column of the three raw tables."""
    return quality.null_profile({
        "forecasts": read_forecasts(spark, source),
        "observations": read_observations(spark, source),
        "requests": read_requests(spark, source),
    })


def model_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Every spelling of the model name in forecasts."""
    return quality.model_name_variants(read_forecasts(spark, source))


def approx_distinct_labels_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct 15-minute buckets per station and model."""
    return estimates.distinct_labels(read_forecasts(spark, source))


def approx_observation_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimated temperature percentiles per station."""
    return estimates.temperature_percentiles(read_observations(spark, source))


def approx_busiest_stations(spark: SparkSession, source: str) -> DataFrame:
    """Stations carrying at least 1% of the forecast rows."""
    return estimates.busiest_stations(read_forecasts(spark, source))


def observations_on_grid(spark: SparkSession, source: str) -> DataFrame:
    """Readings snapped to the 15-minute forecast grid."""
    return readings.on_forecast_grid(read_observations(spark, source))


def rain_occurrence_classifier(spark: SparkSession, source: str, split_at: int = D.RAIN_SPLIT) -> DataFrame:
    """Held-out quality of a per-model rain classifier trained on earlier buckets."""
    from leadtime.plans import learning

    _, metrics = learning.rain_classifier(spark, read_forecasts(spark, source), read_observations(spark, source),
                                          split_at)
    return metrics


def observation_anomaly_detector(spark: SparkSession, source: str, threshold: float = 5.0) -> DataFrame:
    """Every reading scored against its station and hour of day, with an anomaly flag."""
    from leadtime.plans import learning

    return learning.reading_anomalies(read_observations(spark, source), threshold)


def station_climate_clusters(spark: SparkSession, source: str, k: int = 4) -> DataFrame:
    """Stations grouped by their average daily temperature and humidity cycle."""
    from leadtime.plans import learning

    return learning.climate_clusters(read_observations(spark, source), k)[1]


def best_known_weather_series(spark: SparkSession, source: str, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """One 15-minute series per station: readings where there are any, the freshest forecast elsewhere."""
    return combined.best_known_series(read_observations(spark, source), read_forecasts(spark, source), model)


def corrected_forecast_next_day(spark: SparkSession, source: str, as_of: int = D.AS_OF, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The next-day forecast with its temperature corrected by what past forecasts got wrong."""
    return combined.corrected_next_day(read_forecasts(spark, source), read_observations(spark, source), as_of, model)


def station_series_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Share of 10-minute reading slots filled per station and day, and each station's reliability rank."""
    return reliability.series_completeness(read_observations(spark, source))


def observation_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Daily weather summary of every station from its readings."""
    return reliability.daily_summary(read_observations(spark, source))


def forecast_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Every forecast that could ever be served for its bucket, with its time of validity."""
    return history.version_history(read_forecasts(spark, source))


def forecast_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Error of the forecasts per model, lead day and measure, next to that of assuming no change."""
    return accuracy.scorecard(read_forecasts(spark, source), read_observations(spark, source))


def day_ahead_training_table(spark: SparkSession, source: str) -> DataFrame:
    """What was known at every station and hour beside the temperature 24 hours later."""
    return training.day_ahead_rows(read_observations(spark, source), read_forecasts(spark, source))
