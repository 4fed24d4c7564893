"""How complete and how varied each station's readings are, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.timegrid import DAY, bucket_label, utc_day
from leadtime.operators.ranking import one_per_row_id
from leadtime.plans.combined import believable

SLOT = 600


def series_completeness(observations: DataFrame, slot: int = SLOT) -> DataFrame:
    """Share of reading slots filled per station and day, silent days included, and each station's rank.

    A station's days run from its first reading to the last day of any station.  Only one row
    per station meets in the ranking.
    """
    per_day = DAY // slot
    slots = believable(observations).select("station_id", bucket_label("time", slot).alias("slot")).distinct()
    filled = slots.groupBy("station_id", utc_day("slot").alias("day")).agg(F.count(F.lit(1)).alias("slots_filled"))
    stations = filled.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("latest"), F.sum("slots_filled").alias("filled"))
    last = F.max("latest").over(Window.partitionBy())
    share = F.col("filled") / (per_day * (F.datediff("last", "first") + 1))
    rated = stations.withColumn("last", last).withColumn("station_share", share)
    rated = rated.withColumn("station_rank", F.rank().over(Window.orderBy(F.desc("station_share"))).cast("bigint"))
    calendar = rated.select("station_id", F.explode(F.sequence("first", "last")).alias("day"), "station_share", "station_rank")
    found = F.coalesce("slots_filled", F.lit(0)).cast("bigint")
    return calendar.join(filled, ["station_id", "day"], "left").select(
        "station_id", "day", found.alias("slots_filled"), (found / per_day).alias("share"), "station_share", "station_rank"
    )


def daily_summary(observations: DataFrame) -> DataFrame:
    """Temperature range, humidity, strongest and prevailing wind and share of wet readings per station and day.

    Values outside a measure's possible range are left out, each measure on its own.  Counting
    the eight wind directions beside the other figures keeps this one aggregation.
    """
    allowed = {
        "temperature": lambda c: c.between(-90, 60), "humidity": lambda c: c.between(0, 100), "wind_direction": lambda c: (c >= 0) & (c < 360),
        "wind_speed": lambda c: c >= 0, "precipitation": lambda c: c >= 0,
    }
    rows = observations.where("station_id is not null and time is not null").select("row_id", "station_id", "time", *allowed).transform(one_per_row_id)
    fine = {name: F.when(~F.isnan(name) & inside(F.col(name)), F.col(name)) for name, inside in allowed.items()}
    rows = rows.select("station_id", utc_day("time").alias("day"), *(column.alias(name) for name, column in fine.items()))
    towards = F.pmod(F.floor(F.col("wind_direction") / 45 + 0.5), F.lit(8)).cast("int")
    days = rows.withColumn("towards", towards).groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"), F.avg("temperature").alias("mean_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("mean_humidity"), F.max("wind_speed").alias("max_wind_speed"),
        F.avg((F.col("precipitation") > 0).cast("double")).alias("wet_share"),
        *(F.count(F.when(F.col("towards") == i, 1)).alias(f"wind_{i}") for i in range(8)),
    )
    counts = F.array(*(f"wind_{i}" for i in range(8)))
    most = F.array_max(counts)
    prevailing = F.when(most > 0, (F.array_position(counts, most) - 1) * 45).cast("int")
    return days.select(
        "station_id", "day", "readings", "min_temperature", "mean_temperature", "max_temperature", "mean_humidity", "max_wind_speed",
        prevailing.alias("prevailing_wind"), "wet_share",
    )


SERIES_COMPLETENESS_SQL = """
WITH s AS (
  SELECT DISTINCT station_id, CAST(floor((time + 300) / 600.0) AS BIGINT) * 600 AS slot FROM observations
  WHERE station_id IS NOT NULL AND time - epoch_us(received_at) // 1000000 <= 300
), d AS (
  SELECT station_id, CAST(floor(slot / 86400.0) AS BIGINT) AS n, count(*) AS filled FROM s GROUP BY ALL
), c AS (
  SELECT station_id, unnest(generate_series(min(n), (SELECT max(n) FROM d))) AS n FROM d GROUP BY station_id
), j AS (SELECT c.station_id, c.n, coalesce(filled, 0) AS filled FROM c LEFT JOIN d ON d.station_id = c.station_id AND d.n = c.n),
t AS (SELECT station_id, sum(filled) / (144.0 * count(*)) AS share FROM j GROUP BY station_id)
SELECT j.station_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day, filled AS slots_filled, filled / 144.0 AS share,
  t.share AS station_share, 1 + (SELECT count(*) FROM t u WHERE u.share > t.share) AS station_rank
FROM j JOIN t ON t.station_id = j.station_id
"""

DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT station_id, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN temperature BETWEEN -90 AND 60 AND NOT isnan(temperature) THEN temperature END AS t,
    CASE WHEN humidity BETWEEN 0 AND 100 AND NOT isnan(humidity) THEN humidity END AS h,
    CASE WHEN wind_direction >= 0 AND wind_direction < 360 THEN CAST(floor((wind_direction + 22.5) / 45) AS INTEGER) % 8 * 45 END AS w,
    CASE WHEN wind_speed >= 0 AND NOT isnan(wind_speed) THEN wind_speed END AS s,
    CASE WHEN precipitation >= 0 AND NOT isnan(precipitation) THEN precipitation END AS p
  FROM (SELECT DISTINCT * FROM observations) WHERE station_id IS NOT NULL AND time IS NOT NULL
), v AS (
  SELECT station_id, day, w FROM r WHERE w IS NOT NULL GROUP BY station_id, day, w
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, w) = 1
)
SELECT r.station_id, r.day, count(*) AS readings, min(t) AS min_temperature, avg(t) AS mean_temperature, max(t) AS max_temperature,
  avg(h) AS mean_humidity, max(s) AS max_wind_speed, any_value(v.w) AS prevailing_wind, avg(CAST(p > 0 AS INTEGER)) AS wet_share
FROM r LEFT JOIN v ON v.station_id = r.station_id AND v.day = r.day GROUP BY r.station_id, r.day
"""
