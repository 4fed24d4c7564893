"""Forecasts and readings put together: one known series, and a forecast that learns from its errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import bucket_label, epoch_seconds
from leadtime.operators.ranking import first_per_group
from leadtime.plans import serving, verification

# How far a sensor's clock may run ahead of the load time before its readings are not believed.
CLOCK_TOLERANCE = 300


def believable(observations: DataFrame, tolerance: int = CLOCK_TOLERANCE) -> DataFrame:
    """Readings with a station and a time that is not ahead of the moment they were loaded."""
    ahead = F.col("time") - epoch_seconds("received_at")
    return observations.where(F.col("station_id").isNotNull() & (ahead <= tolerance))


def best_known_series(observations: DataFrame, forecasts: DataFrame, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """One row per station and 15-minute label: the reading where there is one, else the freshest forecast.

    The winner counts as a whole row; gaps in a reading are not filled from the forecast.  Both
    tables are ranked together, so each task sends on at most one row per station and label.
    """
    read = believable(observations).select(
        "station_id", F.col("time").alias("t"), F.lit("observed").alias("source"), F.lit(None).cast("int").alias("prediction_offset"), *S.MEASURES, "row_id"
    )
    expected = forecasts.where((F.col("model_name") == model) & F.col("station_id").isNotNull() & F.col("predicted_time").isNotNull()).select(
        "station_id", F.col("predicted_time").alias("t"), F.lit("forecast").alias("source"), "prediction_offset", *S.MEASURES, "row_id"
    )
    rows = read.unionByName(expected).withColumn("label", bucket_label("t"))
    order = [F.col("source").desc(), F.col("prediction_offset").asc_nulls_last(), F.abs(F.col("t") - F.col("label")), F.col("row_id")]
    best = first_per_group(rows, ["station_id", "label"], order)
    return best.select("station_id", F.col("label").alias("predictedTime"), "source", F.col("prediction_offset").alias("predictionOffset"), *S.measure_columns())


def corrected_next_day(forecasts: DataFrame, observations: DataFrame, as_of: int, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The next-day series with its temperature corrected by a line per lead band.

    The lines are fitted to all earlier forecasts of the model and the readings known before
    the clock, so later readings change nothing.  Without a line, a lead or a usable
    temperature the correction is null.
    """
    pairs = verification.row_pairs(forecasts.where(F.col("model_name") == model), observations.where(F.col("time") < as_of))
    lines = verification.fitted_lines(pairs).select("lead_band", "intercept", "slope")
    series = serving.next_day(forecasts, as_of, model).withColumn("lead_band", verification.lead_band("predictionOffset"))
    fine = F.col("predictionOffset").isNotNull() & verification.usable("temperature")
    corrected = F.when(fine, F.col("intercept") + F.col("slope") * F.col("temperature"))
    # At most four lines.
    return series.join(F.broadcast(lines), "lead_band", "left").select(
        "station_id", "predictedTime", "predictionOffset", "temperature", corrected.alias("corrected_temperature")
    )


BEST_KNOWN_SERIES_SQL = """
WITH o AS (
  SELECT *, CAST(floor((time + 450) / 900.0) AS BIGINT) * 900 AS label FROM observations
  WHERE station_id IS NOT NULL AND time - epoch_us(received_at) // 1000000 <= 300
  QUALIFY row_number() OVER (PARTITION BY station_id, label ORDER BY abs(time - label), row_id) = 1
), f AS (
  SELECT *, CAST(floor((predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label FROM forecasts
  WHERE station_id IS NOT NULL AND model_name = '{model}' AND predicted_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) = 1
)
SELECT station_id, label AS "predictedTime", 'observed' AS source, NULL AS "predictionOffset", temperature, humidity,
  wind_direction AS "windDirection", wind_speed AS "windSpeed", precipitation, light FROM o
UNION ALL
SELECT station_id, label, 'forecast', prediction_offset, temperature, humidity, wind_direction, wind_speed, precipitation, light
FROM f WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.station_id = f.station_id AND o.label = f.label)
"""

CORRECTED_NEXT_DAY_SQL = """
WITH d AS (
  SELECT DISTINCT row_id, station_id, predicted_time AS t, prediction_offset AS lead, temperature AS f FROM forecasts
  WHERE model_name = '{model}' AND station_id IS NOT NULL AND predicted_time IS NOT NULL AND prediction_offset IS NOT NULL
), near AS (
  SELECT d.*, o.temperature AS o FROM d JOIN observations o ON o.station_id = d.station_id
    AND o.time BETWEEN d.t - 300 AND d.t + 300 AND o.time < {as_of}
  QUALIFY row_number() OVER (PARTITION BY d.row_id ORDER BY abs(o.time - d.t), o.row_id) = 1
), pairs AS (
  SELECT *, CASE WHEN lead BETWEEN 0 AND 23 THEN 0 WHEN lead BETWEEN 24 AND 47 THEN 1 WHEN lead BETWEEN 48 AND 95 THEN 2 ELSE 3 END AS band
  FROM near WHERE f BETWEEN -90 AND 60 AND o BETWEEN -90 AND 60
), lines AS (
  SELECT band, CASE WHEN var_pop(f) > 0 THEN covar_pop(f, o) / var_pop(f) END AS b, avg(o) AS mo, avg(f) AS mf FROM pairs GROUP BY band
), s AS (
  SELECT *, CASE WHEN lead BETWEEN 0 AND 23 THEN 0 WHEN lead BETWEEN 24 AND 47 THEN 1 WHEN lead BETWEEN 48 AND 95 THEN 2 ELSE 3 END AS band
  FROM (SELECT *, "predictionOffset" AS lead FROM ({next_day}))
)
SELECT station_id, "predictedTime", "predictionOffset", temperature,
  CASE WHEN lead IS NOT NULL AND temperature BETWEEN -90 AND 60 AND NOT isnan(temperature) THEN mo + b * (temperature - mf) END AS corrected_temperature
FROM s LEFT JOIN lines USING (band)
"""
