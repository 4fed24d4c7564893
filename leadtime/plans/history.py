"""Whole-history forecast series and replays of past answers.

Without a clock, the history is one clean 15-minute series per station and model: the
freshest row per bucket, or the row made about a day ahead.  Replays answer a query as
it would have been answered at many past moments in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, FINE_WIDTH, HOUR, bucket_label, floor_to, instant, utc_day
from leadtime.operators.ranking import (
    best_at_some_time,
    day_ahead_per_bucket,
    first_per_group,
    freshest_order,
    freshest_per_bucket,
    one_per_row_id,
)
from leadtime.plans import serving

SERIES_KEYS = ("station_id", "model_name")


def served_models(forecasts: DataFrame) -> DataFrame:
    """Rows that can be served: station and time present, model exactly ``DMI`` or ``VIA``."""
    return forecasts.where(
        F.col("station_id").isNotNull()
        & F.col("predicted_time").isNotNull()
        & F.col("model_name").isin(*S.MODELS)
    )


def labelled(forecasts: DataFrame, width: int = FINE_WIDTH) -> DataFrame:
    return served_models(forecasts).withColumn("label", bucket_label("predicted_time", width))


def freshest_series(forecasts: DataFrame) -> DataFrame:
    """One row per station, model and 15-minute label: the freshest forecast."""
    return S.project_forecast(freshest_per_bucket(labelled(forecasts), SERIES_KEYS), SERIES_KEYS)


def day_ahead_series(forecasts: DataFrame, lead: int = 24) -> DataFrame:
    """One row per station, model and 15-minute label: the forecast made about a day ahead."""
    return S.project_forecast(day_ahead_per_bucket(labelled(forecasts), SERIES_KEYS, lead=lead), SERIES_KEYS)


def version_history(forecasts: DataFrame) -> DataFrame:
    """Every forecast that was ever the freshest of its bucket, and from when until when it was.

    At any moment the rows then valid are the freshest series over what had been received.
    """
    current = best_at_some_time(labelled(forecasts), SERIES_KEYS, "received_at")
    replaced = F.lead("received_at").over(Window.partitionBy(*SERIES_KEYS, "label").orderBy("received_at"))
    return current.select(
        *SERIES_KEYS, F.col("label").alias("predictedTime"), F.col("received_at").alias("valid_from"), replaced.alias("valid_to"),
        F.col("prediction_offset").alias("predictionOffset"), *S.measure_columns(),
    )


def as_received(forecasts: DataFrame, as_of: int, model: str = S.DEFAULT_MODEL) -> DataFrame:
    """The next-24-hour freshest series as it could have been served at ``as_of``.

    Only rows loaded by then (``received_at <= as_of``) take part.
    """
    loaded = forecasts.where(F.col("received_at") <= instant(as_of))
    return serving.next_day(loaded, as_of, model)


def this_time_tomorrow_replay(forecasts: DataFrame, first: int, last: int, model: str = S.DEFAULT_MODEL,
                              step: int = HOUR) -> DataFrame:
    """The this-time-tomorrow answer of every station at every clock ``first, first+step, ... <= last``.

    A clock ``c`` ranks rows with ``c <= t <= c + 24 h``.  Because the step and the day
    are multiples of the 15-minute width, every clock cuts a bucket at the same two
    positions (its start, and one past its end).  So each bucket is first reduced to
    the freshest row of each of its at most three pieces, independently of the clock;
    only those few rows fan out to the clocks whose window contains them (at most
    25 clocks per piece).  The fan-out is therefore bounded by stations and buckets,
    not by how many runs predicted each bucket.
    """
    if step % FINE_WIDTH or DAY % step:
        raise ValueError("step must be a multiple of 900 s that divides a day")
    if last < first:
        raise ValueError("last clock is before the first")
    clocks = (last - first) // step
    t = F.col("predicted_time")
    label = bucket_label(t, FINE_WIDTH)
    # Position of t inside its bucket, and the two cut positions shared by all clocks.
    pos = t - (label - FINE_WIDTH // 2)
    cut_start = (first + FINE_WIDTH // 2) % FINE_WIDTH
    cut_end = (first + DAY + 1 + FINE_WIDTH // 2) % FINE_WIDTH
    piece = (pos >= cut_start).cast("int") + 2 * (pos >= cut_end).cast("int")
    rows = (
        serving.candidates(forecasts, model, first, first + clocks * step + DAY, closed=True)
        .withColumn("label", label)
        .withColumn("piece", piece)
    )
    pieces = first_per_group(rows, ["station_id", "label", "piece"], freshest_order())
    # Clocks k whose window [first + k*step, first + k*step + DAY] holds t.
    k_lo = F.greatest(F.lit(0), F.ceil((t - F.lit(first + DAY)) / F.lit(step)).cast("int"))
    k_hi = F.least(F.lit(clocks), F.floor((t - F.lit(first)) / F.lit(step)).cast("int"))
    fanned = pieces.withColumn("k", F.explode(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)))).withColumn(
        "as_of", (F.lit(first) + F.col("k") * F.lit(step)).cast("bigint")
    )
    buckets = freshest_per_bucket(fanned, ["as_of", "station_id"])
    chosen = first_per_group(buckets, ["as_of", "station_id"], serving.tomorrow_order(F.col("as_of") + DAY))
    return S.project_forecast(chosen, ["as_of", "station_id"])


def convergence(forecasts: DataFrame) -> DataFrame:
    """How each bucket's temperature changed as the lead shrank.

    One row per station, model, label and distinct lead: the row nearest the label
    (then lowest ``row_id``), with the change from the next larger lead present.
    """
    rows = labelled(forecasts).where(F.col("prediction_offset").isNotNull())
    per_lead = first_per_group(
        rows, [*SERIES_KEYS, "label", "prediction_offset"],
        [F.abs(F.col("predicted_time") - F.col("label")).asc(), F.col("row_id").asc()],
    )
    w = Window.partitionBy(*SERIES_KEYS, "label").orderBy("prediction_offset")
    temp = F.col("temperature")
    prev = F.lead("temperature").over(w)
    change = F.when(~F.isnan(temp) & ~F.isnan(prev), temp - prev)
    return per_lead.select(
        *SERIES_KEYS, F.col("label").alias("predictedTime"), F.col("prediction_offset").alias("predictionOffset"),
        "temperature", change.alias("temperature_change"),
    )


def run_inventory(forecasts: DataFrame) -> DataFrame:
    """Rows per station, model and issuing hour (``t - lead hours``, floored to the hour)."""
    rows = served_models(forecasts).where(F.col("prediction_offset").isNotNull())
    rows = rows.select("row_id", *SERIES_KEYS, "predicted_time", "prediction_offset", "received_at").transform(one_per_row_id)
    issue = floor_to(F.col("predicted_time") - F.col("prediction_offset").cast("bigint") * HOUR, HOUR)
    return rows.groupBy(*SERIES_KEYS, issue.alias("issue_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("prediction_offset").alias("min_offset"),
        F.max("prediction_offset").alias("max_offset"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def coverage(forecasts: DataFrame, width: int = FINE_WIDTH) -> DataFrame:
    """Per station, model and UTC day of the label: buckets with any forecast, and their rows."""
    per_day = DAY // width
    rows = labelled(forecasts, width).select("row_id", *SERIES_KEYS, "label").transform(one_per_row_id)
    per_label = rows.groupBy(*SERIES_KEYS, "label").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_label.groupBy(*SERIES_KEYS, utc_day("label").alias("day"))
        .agg(F.count(F.lit(1)).alias("buckets"), F.sum("__n").alias("rows"))
        .select(*SERIES_KEYS, "day", "buckets", (F.col("buckets") / F.lit(per_day)).alias("share"), "rows")
    )


# DuckDB statements of the history queries over a view ``forecasts``.
_CANDIDATES_SQL = """
SELECT *, CAST(floor((predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label FROM forecasts
WHERE station_id IS NOT NULL AND predicted_time IS NOT NULL AND model_name IN ('DMI', 'VIA')
"""
_SERIES_SQL = """station_id, model_name, label AS "predictedTime", prediction_offset AS "predictionOffset",
       temperature, humidity, wind_direction AS "windDirection", wind_speed AS "windSpeed", precipitation, light"""

FRESHEST_SERIES_SQL = f"""
SELECT {_SERIES_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, model_name, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn
  FROM ({_CANDIDATES_SQL})
) WHERE rn = 1
"""

DAY_AHEAD_SERIES_SQL = f"""
SELECT {_SERIES_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, model_name, label ORDER BY
      CASE WHEN prediction_offset >= 24 THEN 0 WHEN prediction_offset < 24 THEN 1 ELSE 2 END,
      CASE WHEN prediction_offset >= 24 THEN prediction_offset ELSE -prediction_offset END ASC NULLS LAST,
      abs(predicted_time - label), row_id) AS rn
  FROM ({_CANDIDATES_SQL})
) WHERE rn = 1
"""

# A row is current when it arrives unless a better one is there, and until the first better one arrives.
VERSION_HISTORY_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, model_name, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS place
  FROM (SELECT DISTINCT * FROM ({_CANDIDATES_SQL}))
)
SELECT c.station_id, c.model_name, c.label AS "predictedTime", any_value(c.received_at) AS valid_from, min(b.received_at) AS valid_to,
  any_value(c.prediction_offset) AS "predictionOffset", any_value(c.temperature) AS temperature, any_value(c.humidity) AS humidity,
  any_value(c.wind_direction) AS "windDirection", any_value(c.wind_speed) AS "windSpeed", any_value(c.precipitation) AS precipitation,
  any_value(c.light) AS light
FROM c LEFT JOIN c b ON b.station_id = c.station_id AND b.model_name = c.model_name AND b.label = c.label AND b.place < c.place
GROUP BY c.station_id, c.model_name, c.label, c.place
HAVING count(CASE WHEN b.received_at <= c.received_at THEN 1 END) = 0
"""

AS_RECEIVED_NEXT_DAY_SQL = """
SELECT station_id, label AS "predictedTime", prediction_offset AS "predictionOffset", temperature, humidity,
       wind_direction AS "windDirection", wind_speed AS "windSpeed", precipitation, light
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn
  FROM (SELECT *, CAST(floor((predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label FROM forecasts
        WHERE model_name = '{model}' AND station_id IS NOT NULL
          AND epoch_us(received_at) <= CAST({as_of} AS BIGINT) * 1000000
          AND predicted_time >= {as_of} AND predicted_time < {as_of} + 86400)
) WHERE rn = 1
"""

# Brute force: every clock ranks its own copy of the rows in its window.
TOMORROW_REPLAY_SQL = """
WITH clocks AS (SELECT unnest(generate_series({first}, {last}, 3600)) AS as_of),
c AS (
  SELECT k.as_of, f.*, CAST(floor((f.predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label
  FROM clocks k JOIN forecasts f ON f.predicted_time >= k.as_of AND f.predicted_time <= k.as_of + 86400
  WHERE f.model_name = '{model}' AND f.station_id IS NOT NULL
), b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, station_id, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) AS rn FROM c) WHERE rn = 1
), p AS (
  SELECT *, (as_of + 86400) - (as_of + 86400) % 3600 AS h FROM b
)
SELECT as_of, station_id, label AS "predictedTime", prediction_offset AS "predictionOffset", temperature, humidity,
       wind_direction AS "windDirection", wind_speed AS "windSpeed", precipitation, light
FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of, station_id ORDER BY
      (label >= h AND label < h + 3600) DESC,
      CASE WHEN label >= h AND label < h + 3600 THEN abs(label - (as_of + 86400)) ELSE -label END,
      prediction_offset ASC NULLS LAST, label) AS pick
  FROM p
) WHERE pick = 1
"""

CONVERGENCE_SQL = f"""
WITH per_lead AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, model_name, label, prediction_offset
      ORDER BY abs(predicted_time - label), row_id) AS rn
    FROM ({_CANDIDATES_SQL}) WHERE prediction_offset IS NOT NULL
  ) WHERE rn = 1
)
SELECT station_id, model_name, label AS "predictedTime", prediction_offset AS "predictionOffset", temperature,
  CASE WHEN isnan(temperature) OR isnan(nxt) THEN NULL ELSE temperature - nxt END AS temperature_change
FROM (SELECT *, lead(temperature) OVER (PARTITION BY station_id, model_name, label ORDER BY prediction_offset) AS nxt
      FROM per_lead)
"""

RUN_INVENTORY_SQL = """
SELECT station_id, model_name,
  CAST(floor((predicted_time - 3600 * CAST(prediction_offset AS BIGINT)) / 3600.0) AS BIGINT) * 3600 AS issue_hour,
  count(*) AS rows, min(prediction_offset) AS min_offset, max(prediction_offset) AS max_offset,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM forecasts)
WHERE station_id IS NOT NULL AND predicted_time IS NOT NULL AND model_name IN ('DMI', 'VIA')
  AND prediction_offset IS NOT NULL
GROUP BY ALL
"""

COVERAGE_SQL = f"""
SELECT station_id, model_name, CAST(to_timestamp(label) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT label) AS buckets, count(DISTINCT label) / 96.0 AS share, count(DISTINCT row_id) AS rows
FROM ({_CANDIDATES_SQL}) GROUP BY ALL
"""
