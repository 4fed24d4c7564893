"""Keeping the forecast table small without changing any answer.

Runs predict the same moment again and again, but the serving queries rank rows of one exact
time by their lead alone: whatever the bucket and the clock, only the freshest row and the one
made about a day ahead can be returned.  All others can move to an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.operators.ranking import day_ahead_order, freshest_order, one_per_row_id

MOMENT = ("station_id", "model_name", "predicted_time")


def marked(forecasts: DataFrame, lead: int = 24) -> DataFrame:
    """Every distinct row, with ``archived`` telling whether no answer can return it.

    Rows without a station, model or time are never served.  Models are compared exactly.
    A group holds the runs that predicted one moment, so none grows with the history.
    """
    rows = forecasts.transform(one_per_row_id)
    filled = F.lit(True)
    for name in MOMENT:
        filled = filled & F.col(name).isNotNull()
    runs = Window.partitionBy(*MOMENT)
    # Within one exact time the distance to a label is the same for all rows.
    ranked = rows.where(filled).withColumns({
        "freshest": F.row_number().over(runs.orderBy(*freshest_order(label="predicted_time"))),
        "day_ahead": F.row_number().over(runs.orderBy(*day_ahead_order(lead, label="predicted_time"))),
    })
    served = ranked.withColumn("archived", (F.col("freshest") > 1) & (F.col("day_ahead") > 1)).drop("freshest", "day_ahead")
    return served.unionByName(rows.where(~filled).withColumn("archived", F.lit(True)))


KEPT_FORECASTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecasts),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, model_name, predicted_time
      ORDER BY prediction_offset ASC NULLS LAST, row_id) AS fresh,
    row_number() OVER (PARTITION BY station_id, model_name, predicted_time ORDER BY
      CASE WHEN prediction_offset >= 24 THEN 0 WHEN prediction_offset < 24 THEN 1 ELSE 2 END,
      CASE WHEN prediction_offset >= 24 THEN prediction_offset ELSE -prediction_offset END, row_id) AS ahead
  FROM d WHERE station_id IS NOT NULL AND model_name IS NOT NULL AND predicted_time IS NOT NULL
)
SELECT * EXCLUDE (fresh, ahead) FROM r WHERE fresh = 1 OR ahead = 1
"""
