"""Training rows for own forecast models, free of anything that was not yet known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, HOUR, bucket_label, floor_to, known_from
from leadtime.operators.ranking import first_per_group, freshest_per_bucket
from leadtime.plans import history
from leadtime.plans.combined import believable
from leadtime.plans.verification import PAIR_TOLERANCE, usable


def day_ahead_rows(observations: DataFrame, forecasts: DataFrame, tolerance: int = PAIR_TOLERANCE) -> DataFrame:
    """Per station and full hour: what was known then, and the temperature measured 24 hours later.

    Known are the latest reading and each model's forecast for the target hour, from rows loaded
    by then.  A reading first counts at the full hour after it was both measured and loaded; one
    row per station and hour remains before the hours are put in order.
    """
    fine = believable(observations).select("station_id", "time", "row_id", "temperature", "received_at")
    time, key = F.col("time"), ["station_id", "hour"]

    nearest = bucket_label(time, HOUR)
    targets = fine.withColumn("hour", nearest - DAY).withColumn("gap", F.abs(time - nearest)).where(F.col("gap") <= tolerance)
    targets = first_per_group(targets, key, [F.col("gap"), F.col("row_id")]).where(usable("temperature"))
    targets = targets.select(*key, F.col("temperature").alias("target_temperature"))

    since = F.greatest(time, known_from())
    arrived = fine.withColumn("hour", floor_to(since + (HOUR - 1), HOUR))
    arrived = first_per_group(arrived, key, [time.desc(), F.col("row_id")])
    reading = F.struct("time", (-F.col("row_id")).alias("first"), "temperature")
    events = arrived.select(*key, reading.alias("reading"), F.lit(None).cast("double").alias("target_temperature")).unionByName(targets, allowMissingColumns=True)
    latest = F.max("reading").over(Window.partitionBy("station_id").orderBy("hour"))
    rows = events.withColumn("latest", latest).where("target_temperature is not null")

    # The hour follows from the label, so no forecast has to be compared with several hours.
    ahead = history.labelled(forecasts).where((F.col("label") % HOUR == 0) & (known_from() <= F.col("label") - DAY))
    ahead = freshest_per_bucket(ahead, history.SERIES_KEYS).withColumn("hour", F.col("label") - DAY)
    value = F.when(usable("temperature"), F.col("temperature"))
    expected = ahead.groupBy(*key).agg(*(F.max(F.when(F.col("model_name") == m, value)).alias(f"{m.lower()}_temperature") for m in S.MODELS))

    last = F.col("latest.temperature")
    return rows.join(expected, key, "left").select(
        *key, F.col("latest.time").alias("last_time"), F.when(usable(last), last).alias("last_temperature"),
        "dmi_temperature", "via_temperature", "target_temperature",
    )


def _ahead_sql(model: str) -> str:
    return f"""(
  SELECT station_id, label - 86400 AS hour, temperature FROM (
    SELECT *, CAST(floor((predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label FROM forecasts WHERE model_name = '{model}'
  ) WHERE epoch_us(received_at) <= (label - 86400) * 1000000
  QUALIFY row_number() OVER (PARTITION BY station_id, label ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) = 1
)"""


DAY_AHEAD_ROWS_SQL = f"""
WITH o AS (SELECT * FROM observations WHERE station_id IS NOT NULL AND time - epoch_us(received_at) // 1000000 <= 300),
t AS (
  SELECT *, CAST(floor((time + 1800) / 3600.0) AS BIGINT) * 3600 AS target FROM o WHERE abs(time - target) <= 300
  QUALIFY row_number() OVER (PARTITION BY station_id, target ORDER BY abs(time - target), row_id) = 1
), h AS (SELECT station_id, target - 86400 AS hour, temperature FROM t WHERE temperature BETWEEN -90 AND 60 AND NOT isnan(temperature)),
l AS (
  SELECT h.station_id, h.hour, o.time, o.temperature FROM h JOIN o ON o.station_id = h.station_id AND o.time <= h.hour
    AND epoch_us(o.received_at) <= h.hour * 1000000
  QUALIFY row_number() OVER (PARTITION BY h.station_id, h.hour ORDER BY o.time DESC, o.row_id) = 1
)
SELECT h.station_id, h.hour, l.time AS last_time, CASE WHEN l.temperature BETWEEN -90 AND 60 AND NOT isnan(l.temperature) THEN l.temperature END AS last_temperature,
  CASE WHEN d.temperature BETWEEN -90 AND 60 AND NOT isnan(d.temperature) THEN d.temperature END AS dmi_temperature,
  CASE WHEN v.temperature BETWEEN -90 AND 60 AND NOT isnan(v.temperature) THEN v.temperature END AS via_temperature, h.temperature AS target_temperature
FROM h LEFT JOIN l ON l.station_id = h.station_id AND l.hour = h.hour
  LEFT JOIN {_ahead_sql("DMI")} d ON d.station_id = h.station_id AND d.hour = h.hour
  LEFT JOIN {_ahead_sql("VIA")} v ON v.station_id = h.station_id AND v.hour = h.hour
"""
