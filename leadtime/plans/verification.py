"""Forecasts checked against what the sensors measured.

Two pairings are used.  Bucket pairs join a day-ahead (or replayed) forecast bucket to
the reading nearest the same 15-minute label.  Row pairs match every distinct forecast
row to the station's reading nearest its predicted time within five minutes.  Only
usable temperatures take part: present, not NaN, and within -90..60 (which drops the
-999 sentinel).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.timegrid import FINE_WIDTH, bucket_label
from leadtime.operators.nearest import nearest_within
from leadtime.operators.ranking import freshest_per_bucket, one_per_row_id
from leadtime.plans import history, readings

TEMPERATURE_RANGE = (-90.0, 60.0)
PAIR_TOLERANCE = 300


def usable(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    lo, hi = TEMPERATURE_RANGE
    return c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi)


def bucket_pairs(series: DataFrame, grid: DataFrame, keys=("station_id", "predictedTime")) -> DataFrame:
    """Forecast buckets joined to the grid reading of the same station and label, both usable."""
    obs = grid.select(*keys, F.col("temperature").alias("observed_temperature"))
    joined = series.withColumnRenamed("temperature", "forecast_temperature").join(obs, list(keys), "inner")
    return joined.where(usable("forecast_temperature") & usable("observed_temperature")).withColumn(
        "error", F.col("forecast_temperature") - F.col("observed_temperature")
    )


def day_ahead_pairs(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Each day-ahead bucket of each station and model, with the reading of that bucket."""
    pairs = bucket_pairs(history.day_ahead_series(forecasts), readings.on_forecast_grid(observations))
    return pairs.select("station_id", "model_name", "predictedTime", "predictionOffset",
                        "forecast_temperature", "observed_temperature", "error")


def row_pairs(forecasts: DataFrame, observations: DataFrame, tolerance: int = PAIR_TOLERANCE) -> DataFrame:
    """Every distinct served forecast row with a lead, paired with the nearest reading within tolerance.

    The nearest reading is chosen first (then lowest ``row_id``); the pair is kept only
    when both temperatures are usable.
    """
    fc = (
        history.served_models(forecasts).where(F.col("prediction_offset").isNotNull())
        .select("row_id", "station_id", "model_name", "predicted_time", "prediction_offset", "temperature")
        .transform(one_per_row_id)
    )
    obs = observations.where(F.col("station_id").isNotNull() & F.col("time").isNotNull()).select(
        "station_id", "time", F.col("row_id").alias("obs_row_id"), F.col("temperature").alias("observed_temperature")
    )
    nearest = nearest_within(fc, obs, ["station_id"], "predicted_time", "time", "obs_row_id", tolerance)
    return (
        fc.join(nearest, ["station_id", "predicted_time"], "inner")
        .where(usable("temperature") & usable("observed_temperature"))
        .select("row_id", "station_id", "model_name", "predicted_time", "prediction_offset",
                F.col("temperature").alias("forecast_temperature"), "observed_temperature",
                (F.col("temperature") - F.col("observed_temperature")).alias("error"))
    )


def error_by_lead(pairs: DataFrame) -> DataFrame:
    """Pairs, mean absolute error, bias and RMSE per model and lead."""
    e = F.col("error")
    return pairs.groupBy("model_name", "prediction_offset").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def error_quantiles_by_lead(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile absolute error per model and lead (exact pair counts)."""
    q = F.percentile_approx(F.abs(F.col("error")), [0.5, 0.9], accuracy)
    return pairs.groupBy("model_name", "prediction_offset").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("__q")
    ).select("model_name", "prediction_offset", "pairs",
             F.col("__q")[0].alias("p50_abs_error"), F.col("__q")[1].alias("p90_abs_error"))


def skill_comparison(pairs: DataFrame) -> DataFrame:
    """Per station, day-ahead pair counts and MAE of both models, and the better one (``DMI`` on ties)."""
    m, ae = F.col("model_name"), F.abs(F.col("error"))
    agg = pairs.groupBy("station_id").agg(
        F.count(F.when(m == "DMI", 1)).alias("dmi_pairs"),
        F.avg(F.when(m == "DMI", ae)).alias("dmi_mae"),
        F.count(F.when(m == "VIA", 1)).alias("via_pairs"),
        F.avg(F.when(m == "VIA", ae)).alias("via_mae"),
    )
    dmi, via = F.col("dmi_mae"), F.col("via_mae")
    better = F.when(dmi.isNull() | via.isNull(), F.lit(None).cast("string")).when(via < dmi, "VIA").otherwise("DMI")
    return agg.withColumn("better_model", better)


def worst_stations(pairs: DataFrame, model: str = "DMI", min_pairs: int = 20, top: int = 10) -> DataFrame:
    """The ``top`` stations with the highest day-ahead MAE for one model (at least ``min_pairs`` pairs)."""
    per_station = (
        pairs.where(F.col("model_name") == F.lit(model))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("error"))).alias("mae"))
        .where(F.col("pairs") >= min_pairs)
    )
    order = [F.col("mae").desc(), F.col("station_id").asc()]
    worst = per_station.orderBy(*order).limit(top)
    # The ranking window sees at most ``top`` rows.
    return worst.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "station_id", "pairs", "mae"
    )


def tomorrow_verification(replay: DataFrame, observations: DataFrame) -> DataFrame:
    """Replayed this-time-tomorrow answers next to the reading of their bucket."""
    pairs = bucket_pairs(replay, readings.on_forecast_grid(observations))
    return pairs.select("as_of", "station_id", "predictedTime", "forecast_temperature",
                        "observed_temperature", "error")


# Seconds of a series that one task steps through at a time.
RECURSION_BLOCK = 30 * 86400
_SERIES = ["station_id", "model_name"]


def _residuals(errors: np.ndarray, bias: float, gain: float) -> tuple[np.ndarray, float]:
    """What is left of each error after taking off the bias known before it, and the last bias."""
    left = np.empty(len(errors))
    for i, error in enumerate(errors.tolist()):
        left[i] = error - bias
        bias += gain * left[i]
    return left, bias


def recursive_bias(pairs: DataFrame, gain: float = 0.1, block_seconds: int = RECURSION_BLOCK) -> DataFrame:
    """Running bias per station and model, updated bucket by bucket in time order.

    For each pair in ascending ``predictedTime``: ``residual = error - b``, then
    ``b += gain * residual``, starting from 0.  Over a block of time the last bias is a
    straight line of the bias before it, so blocks are first summed up on their own, their
    lines are chained per series, and each block then runs from its true start.  A task
    holds one block, however long the history is.
    """
    rows = pairs.select(*_SERIES, F.floor(F.col("predictedTime") / block_seconds).alias("block"), "predictedTime", "error")
    schema = "station_id long, model_name string, block long"

    def line(part: pd.DataFrame) -> pd.DataFrame:
        errors = part.sort_values("predictedTime", kind="stable")["error"].to_numpy(float)
        return part[[*_SERIES, "block"]].head(1).assign(shrink=(1 - gain) ** len(errors), shift=_residuals(errors, 0.0, gain)[1])

    lines = rows.groupBy(*_SERIES, "block").applyInPandas(line, f"{schema}, shrink double, shift double")
    chained = F.aggregate(
        F.array_sort(F.collect_list(F.struct("block", "shrink", "shift"))),
        F.struct(F.lit(0.0).alias("bias"), F.array().cast("array<struct<block:bigint,start:double>>").alias("starts")),
        lambda known, step: F.struct(
            (known.bias * step.shrink + step.shift).alias("bias"),
            F.concat(known.starts, F.array(F.struct(step.block.alias("block"), known.bias.alias("start")))).alias("starts"),
        ),
    )
    series = lines.groupBy(*_SERIES).agg(chained.alias("known"))
    starts = series.select(*_SERIES, F.inline("known.starts"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        errors = part.sort_values("predictedTime", kind="stable")["error"].to_numpy(float)
        left, _ = _residuals(errors, float(part["start"].iloc[0]), gain)
        return part[_SERIES].head(1).assign(pairs=len(errors), raw=np.abs(errors).sum(), corrected=np.abs(left).sum())

    sums = rows.join(starts, [*_SERIES, "block"]).groupBy(*_SERIES, "block").applyInPandas(run, "station_id long, model_name string, pairs long, raw double, corrected double")
    totals = sums.groupBy(*_SERIES).agg(*(F.sum(c).alias(c) for c in ("pairs", "raw", "corrected")))
    return totals.join(series, _SERIES).select(
        *_SERIES, "pairs", F.col("known.bias").alias("final_bias"), (F.col("raw") / F.col("pairs")).alias("raw_mae"), (F.col("corrected") / F.col("pairs")).alias("corrected_mae")
    )


def lead_band(offset) -> Column:
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.when((o >= 0) & (o <= 23), 0).when((o >= 24) & (o <= 47), 1).when((o >= 48) & (o <= 95), 2) \
        .otherwise(3).cast("int")


def fitted_lines(pairs: DataFrame) -> DataFrame:
    """Least-squares line ``observed ~ intercept + slope * forecast`` per model and lead band.

    Fitted from centred moments, which Spark aggregates partially in one pass; null when the
    band's forecasts are all equal.
    """
    f, o = F.col("forecast_temperature"), F.col("observed_temperature")
    fit = pairs.groupBy("model_name", lead_band("prediction_offset").alias("lead_band")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(f).alias("__mf"), F.avg(o).alias("__mo"),
        F.var_pop(f).alias("__vf"), F.covar_pop(f, o).alias("__cfo"),
        F.avg(F.abs(f - o)).alias("mae_before"),
    )
    slope = F.when(F.col("__vf") > 0, F.col("__cfo") / F.col("__vf"))
    return fit.withColumn("slope", slope).withColumn("intercept", F.col("__mo") - F.col("slope") * F.col("__mf"))


def bias_correction_model(pairs: DataFrame) -> DataFrame:
    """The fitted line per model and lead band, with the errors before and after correction.

    The errors after correction need the fitted line, so the few fitted rows (two models
    by four bands) are broadcast back to the pairs.
    """
    banded = pairs.withColumn("lead_band", lead_band("prediction_offset"))
    f, o = F.col("forecast_temperature"), F.col("observed_temperature")
    fit = fitted_lines(pairs)
    coef = fit.select("model_name", "lead_band", "intercept", "slope")
    after = (
        banded.join(F.broadcast(coef), ["model_name", "lead_band"])
        .groupBy("model_name", "lead_band")
        .agg(F.avg(F.abs(F.col("intercept") + F.col("slope") * f - o)).alias("mae_after"))
    )
    return fit.join(after, ["model_name", "lead_band"], "left").select(
        "model_name", "lead_band", "pairs", "intercept", "slope", "mae_before", "mae_after"
    )


def blend_weights(pairs: DataFrame, singular_tolerance: float = 1e-9) -> DataFrame:
    """Per station, ``observed ~ c + w_dmi * dmi + w_via * via`` by least squares.

    Uses the labels with a day-ahead pair for both models.  The 2x2 normal equations on
    centred moments are solved in closed form; when the moment matrix is singular
    (relative to its diagonal) the minimiser is not unique and all weights are null.
    """
    m = F.col("model_name")
    wide = (
        pairs.groupBy("station_id", "predictedTime")
        .agg(
            F.max(F.when(m == "DMI", F.col("forecast_temperature"))).alias("dmi"),
            F.max(F.when(m == "VIA", F.col("forecast_temperature"))).alias("via"),
            F.max("observed_temperature").alias("obs"),
        )
        .where(F.col("dmi").isNotNull() & F.col("via").isNotNull())
    )
    d, v, o = F.col("dmi"), F.col("via"), F.col("obs")
    mom = wide.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.avg(d).alias("md"), F.avg(v).alias("mv"), F.avg(o).alias("mo"),
        F.var_pop(d).alias("vd"), F.var_pop(v).alias("vv"), F.covar_pop(d, v).alias("cdv"),
        F.covar_pop(d, o).alias("cdo"), F.covar_pop(v, o).alias("cvo"),
    )
    vd, vv, cdv, cdo, cvo = (F.col(c) for c in ("vd", "vv", "cdv", "cdo", "cvo"))
    det = vd * vv - cdv * cdv
    unique = (vd > 0) & (vv > 0) & (det > F.lit(singular_tolerance) * vd * vv)
    w_dmi = F.when(unique, (cdo * vv - cvo * cdv) / det)
    w_via = F.when(unique, (vd * cvo - cdv * cdo) / det)
    fit = mom.select(
        "station_id", "labels", w_dmi.alias("w_dmi"), w_via.alias("w_via"), "md", "mv", "mo"
    ).withColumn("c", F.col("mo") - F.col("w_dmi") * F.col("md") - F.col("w_via") * F.col("mv"))
    mae = (
        wide.join(fit.select("station_id", "c", "w_dmi", "w_via"), "station_id")
        .groupBy("station_id")
        .agg(F.avg(F.abs(F.col("c") + F.col("w_dmi") * d + F.col("w_via") * v - o)).alias("blend_mae"))
    )
    return fit.join(mae, "station_id", "left").select("station_id", "labels", "c", "w_dmi", "w_via", "blend_mae")


def latest_with_forecast(observations: DataFrame, forecasts: DataFrame, model: str = "DMI") -> DataFrame:
    """Each station's latest reading beside the freshest forecast of its 15-minute bucket.

    Forecast rows are matched to the one label per station by an equi-join on
    ``(station_id, label)``; the latest-reading side has one row per station, so
    adaptive execution broadcasts it when it is measured small.
    """
    latest = readings.latest_rows(observations).select(
        "station_id", "time", "temperature", bucket_label("time", FINE_WIDTH).alias("label")
    )
    fc = forecasts.where(F.col("model_name") == F.lit(model)).where(
        F.col("station_id").isNotNull() & F.col("predicted_time").isNotNull()
    ).select("station_id", "row_id", "predicted_time", "prediction_offset",
             F.col("temperature").alias("forecast_temperature"),
             bucket_label("predicted_time", FINE_WIDTH).alias("label"))
    matched = fc.join(latest.select("station_id", "label"), ["station_id", "label"], "left_semi")
    best = freshest_per_bucket(matched, ["station_id"]).select(
        "station_id", "label", F.col("prediction_offset").alias("forecast_offset"), "forecast_temperature"
    )
    return latest.join(best, ["station_id", "label"], "left").select(
        "station_id", "time", "temperature", "forecast_offset", "forecast_temperature"
    )


# DuckDB statements of the verification queries over views ``forecasts`` and ``observations``.
_USABLE = "({c} IS NOT NULL AND NOT isnan({c}) AND {c} BETWEEN -90 AND 60)"
_GRID_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, label ORDER BY abs(time - label), row_id) AS rn
  FROM (SELECT *, CAST(floor((time + 450) / 900.0) AS BIGINT) * 900 AS label FROM observations
        WHERE station_id IS NOT NULL AND time IS NOT NULL)
) WHERE rn = 1
"""


def _day_ahead_pairs_sql() -> str:
    from leadtime.plans.history import DAY_AHEAD_SERIES_SQL

    return f"""
SELECT s.station_id, s.model_name, s."predictedTime", s."predictionOffset",
       s.temperature AS forecast_temperature, g.temperature AS observed_temperature,
       s.temperature - g.temperature AS error
FROM ({DAY_AHEAD_SERIES_SQL}) s JOIN ({_GRID_SQL}) g ON g.station_id = s.station_id AND g.label = s."predictedTime"
WHERE {_USABLE.format(c='s.temperature')} AND {_USABLE.format(c='g.temperature')}
"""


DAY_AHEAD_PAIRS_SQL = _day_ahead_pairs_sql()

# Brute force: every forecast row against every reading of its station within 300 s.
ROW_PAIRS_SQL = f"""
WITH f AS (
  SELECT DISTINCT row_id, station_id, model_name, predicted_time, prediction_offset, temperature FROM forecasts
  WHERE station_id IS NOT NULL AND predicted_time IS NOT NULL AND model_name IN ('DMI', 'VIA')
    AND prediction_offset IS NOT NULL
), m AS (
  SELECT f.*, o.temperature AS observed_temperature, row_number() OVER (PARTITION BY f.row_id
      ORDER BY abs(o.time - f.predicted_time), o.row_id) AS rn
  FROM f JOIN observations o ON o.station_id = f.station_id AND abs(o.time - f.predicted_time) <= 300
)
SELECT row_id, station_id, model_name, predicted_time, prediction_offset, temperature AS forecast_temperature,
       observed_temperature, temperature - observed_temperature AS error
FROM m WHERE rn = 1 AND {_USABLE.format(c='temperature')} AND {_USABLE.format(c='observed_temperature')}
"""

ERROR_BY_LEAD_SQL = f"""
SELECT model_name, prediction_offset, count(*) AS pairs, avg(abs(error)) AS mae, avg(error) AS bias,
       sqrt(avg(error * error)) AS rmse
FROM ({ROW_PAIRS_SQL}) GROUP BY ALL
"""

SKILL_SQL = f"""
SELECT station_id, dmi_pairs, dmi_mae, via_pairs, via_mae,
  CASE WHEN dmi_mae IS NULL OR via_mae IS NULL THEN NULL WHEN via_mae < dmi_mae THEN 'VIA' ELSE 'DMI' END
    AS better_model
FROM (
  SELECT station_id,
    count(*) FILTER (WHERE model_name = 'DMI') AS dmi_pairs, avg(abs(error)) FILTER (WHERE model_name = 'DMI') AS dmi_mae,
    count(*) FILTER (WHERE model_name = 'VIA') AS via_pairs, avg(abs(error)) FILTER (WHERE model_name = 'VIA') AS via_mae
  FROM ({DAY_AHEAD_PAIRS_SQL}) GROUP BY station_id
)
"""

WORST_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mae DESC, station_id) AS INTEGER) AS rank, station_id, pairs, mae FROM (
  SELECT station_id, count(*) AS pairs, avg(abs(error)) AS mae FROM ({DAY_AHEAD_PAIRS_SQL})
  WHERE model_name = '{{model}}' GROUP BY station_id HAVING count(*) >= 20
) ORDER BY mae DESC, station_id LIMIT 10
"""


def _tomorrow_sql() -> str:
    from leadtime.plans.history import TOMORROW_REPLAY_SQL

    return f"""
SELECT r.as_of, r.station_id, r."predictedTime", r.temperature AS forecast_temperature,
       g.temperature AS observed_temperature, r.temperature - g.temperature AS error
FROM ({TOMORROW_REPLAY_SQL}) r JOIN ({_GRID_SQL}) g ON g.station_id = r.station_id AND g.label = r."predictedTime"
WHERE {_USABLE.format(c='r.temperature')} AND {_USABLE.format(c='g.temperature')}
"""


TOMORROW_VERIFICATION_SQL = _tomorrow_sql()

BIAS_CORRECTION_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN prediction_offset BETWEEN 0 AND 23 THEN 0 WHEN prediction_offset BETWEEN 24 AND 47 THEN 1
                 WHEN prediction_offset BETWEEN 48 AND 95 THEN 2 ELSE 3 END AS lead_band
  FROM ({ROW_PAIRS_SQL})
), fit AS (
  SELECT model_name, lead_band, count(*) AS pairs,
    CASE WHEN var_pop(forecast_temperature) > 0
         THEN regr_intercept(observed_temperature, forecast_temperature) END AS intercept,
    CASE WHEN var_pop(forecast_temperature) > 0
         THEN regr_slope(observed_temperature, forecast_temperature) END AS slope,
    avg(abs(forecast_temperature - observed_temperature)) AS mae_before
  FROM p GROUP BY ALL
)
SELECT fit.model_name, CAST(fit.lead_band AS INTEGER) AS lead_band, fit.pairs, fit.intercept, fit.slope,
       fit.mae_before, avg(abs(fit.intercept + fit.slope * p.forecast_temperature - p.observed_temperature)) AS mae_after
FROM fit JOIN p USING (model_name, lead_band)
GROUP BY fit.model_name, fit.lead_band, fit.pairs, fit.intercept, fit.slope, fit.mae_before
"""

LATEST_WITH_FORECAST_SQL = """
WITH l AS (
  SELECT *, CAST(floor((time + 450) / 900.0) AS BIGINT) * 900 AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY time DESC, row_id) AS rn
    FROM observations WHERE station_id IS NOT NULL AND time IS NOT NULL) WHERE rn = 1
), f AS (
  SELECT * FROM (
    SELECT l.station_id, fc.prediction_offset, fc.temperature, row_number() OVER (PARTITION BY l.station_id
      ORDER BY fc.prediction_offset ASC NULLS LAST, abs(fc.predicted_time - l.label), fc.row_id) AS rn
    FROM l JOIN forecasts fc ON fc.station_id = l.station_id AND fc.model_name = '{model}'
      AND CAST(floor((fc.predicted_time + 450) / 900.0) AS BIGINT) * 900 = l.label
  ) WHERE rn = 1
)
SELECT l.station_id, l.time, l.temperature, f.prediction_offset AS forecast_offset, f.temperature AS forecast_temperature
FROM l LEFT JOIN f USING (station_id)
"""
