"""Quick estimates with bounded error, for sizing and profiling before heavy jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.ranking import one_per_row_id
from leadtime.plans import history
from leadtime.plans.verification import usable


def distinct_labels(forecasts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct 15-minute labels per station and model (HyperLogLog, ``rsd`` standard error).

    The sketch is merged map-side, so the shuffle carries one sketch per group and task
    instead of the labels themselves.  It grows with the labels it has seen, so a station
    with few of them costs little.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sketch = F.hll_sketch_agg("label", size)
    return history.labelled(forecasts).groupBy("station_id", "model_name").agg(F.hll_sketch_estimate(sketch).alias("labels"))


def temperature_percentiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile usable temperature per station (exact counts)."""
    rows = (
        observations.where(F.col("station_id").isNotNull() & usable("temperature"))
        .select("row_id", "station_id", "temperature")
        .transform(one_per_row_id)
    )
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "station_id", "readings", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p90"),
    )


def busiest_stations(forecasts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all stored forecast rows.

    Counting is exact: with partial aggregation it costs a scan of one column and a
    shuffle of one row per station and task, which is what any row sample would cost
    too, since a Parquet scan cannot skip rows it does not sample.  The total is a
    one-row aggregate attached to every station count.
    """
    per_station = forecasts.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    total = forecasts.agg(F.count(F.lit(1)).alias("__total"))
    return (
        per_station.crossJoin(total)
        .withColumn("est_share", F.col("est_rows") / F.col("__total"))
        .where(F.col("est_share") >= min_share)
        .select("station_id", "est_rows", "est_share")
    )
