"""Reports on the raw tables as delivered: repeats, conflicting revisions, gaps, late and
future-dated rows, impossible values, nulls and model-name spellings.

Counts of "rows" are over distinct ``row_id`` unless a report says stored rows: a
re-delivered row is an exact copy with the same ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.operators.ranking import one_per_row_id
from leadtime.functions.timegrid import DAY, HOUR, epoch_seconds

# Allowed measure values: (lowest, highest, highest is excluded).
MEASURE_LIMITS = {
    "temperature": (-90.0, 60.0, False),
    "humidity": (0.0, 100.0, False),
    "wind_direction": (0.0, 360.0, True),
    "wind_speed": (0.0, None, False),
    "precipitation": (0.0, None, False),
    "light": (0.0, None, False),
}


def duplicate_deliveries(forecasts: DataFrame) -> DataFrame:
    """``row_id``s stored more than once, with their copy count and load time."""
    return (
        forecasts.groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"))
        .where(F.col("copies") > 1)
    )


def _measures_struct() -> Column:
    return F.struct(*[F.col(m) for m in S.MEASURES])


def conflicting_revisions(forecasts: DataFrame) -> DataFrame:
    """Groups of one station, model, time and lead whose rows disagree on some measure.

    Measure combinations are compared as structs, where null equals null and NaN equals
    NaN.  A group is one forecast run's value for one moment, so its ``row_ids`` list is
    as long as that run's revisions.
    """
    keys = ["station_id", "model_name", "predicted_time", "prediction_offset"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = forecasts.where(cond).transform(one_per_row_id)
    # Two plain aggregations (per version, then per group) instead of a distinct count
    # beside a list, which Spark would plan by doubling every row.
    per_version = rows.groupBy(*keys, _measures_struct().alias("__m")).agg(F.collect_list("row_id").alias("__ids"))
    return (
        per_version.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.flatten(F.collect_list("__ids"))).alias("row_ids"))
        .where((F.size("row_ids") >= 2) & (F.col("versions") >= 2))
        .select(*keys, "versions", "row_ids")
    )


def reading_duplicates(observations: DataFrame) -> DataFrame:
    """Stations and times with more than one ``row_id``, and whether their readings differ."""
    rows = observations.where(F.col("station_id").isNotNull() & F.col("time").isNotNull()).transform(one_per_row_id)
    per_version = rows.groupBy("station_id", "time", _measures_struct().alias("__m")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        per_version.groupBy("station_id", "time")
        .agg(F.sum("__n").alias("readings"), F.count(F.lit(1)).alias("__versions"))
        .where(F.col("readings") >= 2)
        .select("station_id", "time", "readings", (F.col("__versions") > 1).alias("conflicting"))
    )


def reading_gaps(observations: DataFrame, min_gap: int = 1800) -> DataFrame:
    """Silent periods longer than ``min_gap`` between consecutive distinct reading times.

    Consecutive times are found within each station and UTC day (a group of at most one
    row per second), and across days from each day's first and last time (one row per
    station and day), so a busy station never lands in a single task.
    """
    times = (
        observations.where(F.col("station_id").isNotNull() & F.col("time").isNotNull())
        .select("station_id", "time")
        .distinct()
        .withColumn("__day", F.floor(F.col("time") / DAY))
    )
    within_w = Window.partitionBy("station_id", "__day").orderBy("time")
    within = times.select("station_id", F.col("time").alias("gap_start"),
                          F.lead("time").over(within_w).alias("gap_end"))
    days = times.groupBy("station_id", "__day").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    across_w = Window.partitionBy("station_id").orderBy("__day")
    across = days.select("station_id", F.col("last").alias("gap_start"),
                         F.lead("first").over(across_w).alias("gap_end"))
    gaps = within.unionByName(across).where(F.col("gap_end").isNotNull())
    return gaps.select(
        "station_id", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap_seconds")
    ).where(F.col("gap_seconds") > min_gap)


def late_arrivals(forecasts: DataFrame, observations: DataFrame, reading_grace: int = HOUR) -> DataFrame:
    """Per table and station: distinct rows, rows that arrived too late, and the longest delay.

    A forecast is late when it arrives after the moment it predicts; a reading when it
    arrives more than ``reading_grace`` seconds after it was taken.
    """
    micros = F.unix_micros(F.col("received_at"))

    def report(df: DataFrame, name: str, t: str, grace: int) -> DataFrame:
        rows = df.where(F.col("station_id").isNotNull() & F.col(t).isNotNull()).select(
            "row_id", "station_id", t, "received_at"
        ).transform(one_per_row_id)
        late = micros > (F.col(t) + F.lit(grace)) * F.lit(1_000_000)
        return rows.groupBy("station_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.max(epoch_seconds("received_at") - F.col(t)).alias("max_delay_seconds"),
        ).select(F.lit(name).alias("table_name"), "station_id", "rows", "late_rows", "max_delay_seconds")

    return report(forecasts, "forecasts", "predicted_time", 0).unionByName(
        report(observations, "observations", "time", reading_grace)
    )


def future_dated(observations: DataFrame, slack: int = 300) -> DataFrame:
    """Readings stamped more than ``slack`` seconds after they arrived (sensor clock ahead)."""
    ahead = F.col("time") - epoch_seconds("received_at")
    return (
        observations.where(F.col("time").isNotNull() & (ahead > slack))
        .select("row_id", "station_id", "time", "received_at", ahead.alias("ahead_seconds"))
        .transform(one_per_row_id)
    )


def _violation_counts(df: DataFrame, name: str) -> DataFrame:
    rows = df.select("row_id", *S.MEASURES).transform(one_per_row_id)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for m, (lo, hi, hi_open) in MEASURE_LIMITS.items():
        c = F.col(m)
        outside = c < lo
        if hi is not None:
            outside = outside | ((c >= hi) if hi_open else (c > hi))
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{m}__nulls"),
            F.count(F.when(F.isnan(c), 1)).alias(f"{m}__nans"),
            F.count(F.when(c.isNotNull() & ~F.isnan(c) & outside, 1)).alias(f"{m}__out"),
        ]
    wide = rows.agg(*aggs)
    stacked = ", ".join(f"'{m}', `{m}__nulls`, `{m}__nans`, `{m}__out`" for m in S.MEASURES)
    return wide.selectExpr(
        f"'{name}' AS table_name", "__rows AS rows",
        f"stack({len(S.MEASURES)}, {stacked}) AS (measure, nulls, nans, out_of_range)",
    ).select("table_name", "measure", "rows", "nulls", "nans", "out_of_range")


def measure_violations(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Per table and measure: rows checked, nulls, NaNs and values outside the allowed range."""
    return _violation_counts(forecasts, "forecasts").unionByName(_violation_counts(observations, "observations"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows and null count of every column of each table (NaN and empty strings are values)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)
        ]
        stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{name}' AS table_name", "__rows AS rows",
                f"stack({len(df.columns)}, {stacked}) AS (column_name, nulls)",
            ).select("table_name", "column_name", "rows", "nulls")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_name_variants(forecasts: DataFrame) -> DataFrame:
    """Every stored spelling of the model name, its row count, and what it would mean."""
    norm = F.upper(F.regexp_replace(F.col("model_name"), r"^\s+|\s+$", ""))
    canonical = F.when(norm.isin(*S.MODELS), norm)
    return forecasts.groupBy("model_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "model_name", "rows", canonical.alias("canonical"),
        F.coalesce(F.col("model_name").isin(*S.MODELS), F.lit(False)).alias("exact"),
    )


# DuckDB statements of the quality reports over views ``forecasts``, ``observations``, ``requests``.
DUPLICATE_DELIVERIES_SQL = """
SELECT row_id, count(*) AS copies, min(received_at) AS first_received FROM forecasts
GROUP BY row_id HAVING count(*) > 1
"""

CONFLICTING_REVISIONS_SQL = """
SELECT station_id, model_name, predicted_time, prediction_offset,
  count(DISTINCT (temperature, humidity, wind_direction, wind_speed, precipitation, light)) AS versions,
  list_sort(list(row_id)) AS row_ids
FROM (SELECT DISTINCT * FROM forecasts)
WHERE station_id IS NOT NULL AND model_name IS NOT NULL AND predicted_time IS NOT NULL
  AND prediction_offset IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
   AND count(DISTINCT (temperature, humidity, wind_direction, wind_speed, precipitation, light)) >= 2
"""

READING_DUPLICATES_SQL = """
SELECT station_id, time, count(*) AS readings,
  count(DISTINCT (temperature, humidity, wind_direction, wind_speed, precipitation, light)) > 1 AS conflicting
FROM (SELECT DISTINCT * FROM observations)
WHERE station_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

READING_GAPS_SQL = """
SELECT station_id, time AS gap_start, nxt AS gap_end, nxt - time AS gap_seconds FROM (
  SELECT station_id, time, lead(time) OVER (PARTITION BY station_id ORDER BY time) AS nxt
  FROM (SELECT DISTINCT station_id, time FROM observations WHERE station_id IS NOT NULL AND time IS NOT NULL)
) WHERE nxt - time > {min_gap}
"""

LATE_ARRIVALS_SQL = """
SELECT 'forecasts' AS table_name, station_id, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) > CAST(predicted_time AS BIGINT) * 1000000) AS late_rows,
  max(CAST(floor(epoch_us(received_at) / 1000000.0) AS BIGINT) - predicted_time) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM forecasts) WHERE station_id IS NOT NULL AND predicted_time IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'observations', station_id, count(*),
  count(*) FILTER (WHERE epoch_us(received_at) > (CAST(time AS BIGINT) + 3600) * 1000000),
  max(CAST(floor(epoch_us(received_at) / 1000000.0) AS BIGINT) - time)
FROM (SELECT DISTINCT * FROM observations) WHERE station_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""

FUTURE_DATED_SQL = """
SELECT DISTINCT row_id, station_id, time, received_at,
  time - CAST(floor(epoch_us(received_at) / 1000000.0) AS BIGINT) AS ahead_seconds
FROM observations
WHERE time IS NOT NULL AND time - CAST(floor(epoch_us(received_at) / 1000000.0) AS BIGINT) > 300
"""


def _violations_sql(table: str) -> str:
    parts = []
    for m, (lo, hi, hi_open) in MEASURE_LIMITS.items():
        outside = f"{m} < {lo}"
        if hi is not None:
            outside += f" OR {m} {'>=' if hi_open else '>'} {hi}"
        parts.append(
            f"SELECT '{table}' AS table_name, '{m}' AS measure, count(*) AS rows, "
            f"count(*) FILTER (WHERE {m} IS NULL) AS nulls, count(*) FILTER (WHERE isnan({m})) AS nans, "
            f"count(*) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m}) AND ({outside})) AS out_of_range "
            f"FROM (SELECT DISTINCT * FROM {table})"
        )
    return "\nUNION ALL\n".join(parts)


MEASURE_VIOLATIONS_SQL = _violations_sql("forecasts") + "\nUNION ALL\n" + _violations_sql("observations")


def _null_profile_sql() -> str:
    parts = []
    for table, schema in S.TABLES.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

MODEL_NAME_VARIANTS_SQL = """
SELECT model_name, count(*) AS rows,
  CASE WHEN upper(regexp_replace(model_name, '^\\s+|\\s+$', '', 'g')) IN ('DMI', 'VIA')
       THEN upper(regexp_replace(model_name, '^\\s+|\\s+$', '', 'g')) END AS canonical,
  coalesce(model_name IN ('DMI', 'VIA'), false) AS exact
FROM forecasts GROUP BY model_name
"""

HOURLY_COUNTS_SQL = """
SELECT station_id, CAST(floor(time / 3600.0) AS BIGINT) * 3600 AS hour_start, count(DISTINCT row_id) AS readings
FROM observations WHERE station_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""
