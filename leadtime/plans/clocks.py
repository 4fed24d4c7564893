"""This-time-tomorrow answers for many lookups, each with two clocks of its own.

A lookup asks at ``as_of`` and knows the rows loaded by ``loaded_by``.  With both the same it
gives the answer as it could be served then; with a later one, the answer as it looks today.

Of a whole bucket only rows that were its best at some load time can ever be returned, so the
others are left out before any lookup is joined.  Single rows matter only where a lookup's
window cuts a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, FINE_WIDTH, HOUR, bucket_label, floor_to, known_from
from leadtime.operators.bandjoin import SLOT, slot_of
from leadtime.operators.ranking import first_per_group, freshest_per_bucket, mark_best_at_some_time
from leadtime.plans import history, serving
from leadtime.plans.requests import PLACE, SINGLE, cut_at_buckets
from leadtime.session import join_in_place

LOOKUP = ("station_id", "model_name", "as_of", "loaded_by")
# A ``loaded_by`` that leaves out no row.
ALWAYS = 2**62


def placed_rows(forecasts: DataFrame) -> DataFrame:
    """Every row at its own time, and those that were the freshest of their 15-minute bucket at some load time also at its label.

    ``level`` and ``at`` say which, ``loaded`` since when the row is known.  Rows are dealt out
    by station, model and the hour of their label once.
    """
    t, label = F.col("predicted_time"), F.col("label")
    rows = history.labelled(forecasts).withColumn("loaded", known_from()).withColumn(SLOT, slot_of(label, HOUR)).repartition(*PLACE)
    marked = mark_best_at_some_time(rows, PLACE, "loaded", "was_best")
    single, whole = (F.struct(F.lit(level).alias("level"), at.alias("at")) for level, at in ((SINGLE, t), (FINE_WIDTH, label)))
    return marked.select(*rows.columns, F.inline(F.when(F.col("was_best"), F.array(single, whole)).otherwise(F.array(single))))


def _chosen(lookups: DataFrame, rows: DataFrame) -> DataFrame:
    """One bucket per lookup from the ``placed_rows`` predicting ``a <= t < b``, joined and ranked where they lie."""
    at, start, end = F.col("at"), F.col("from"), F.col("to")
    pieces = cut_at_buckets(lookups.withColumn("width", F.lit(FINE_WIDTH)))
    hours = F.sequence(slot_of(bucket_label(start), HOUR), slot_of(bucket_label(end - 1), HOUR))
    pieces = pieces.withColumn(SLOT, F.explode(hours)).repartition(*PLACE)
    pairs = rows.join(pieces, [*PLACE, "level"]).where((at >= start) & (at < end) & (F.col("loaded") <= F.col("loaded_by")))
    return first_per_group(freshest_per_bucket(pairs, [*LOOKUP, SLOT]), LOOKUP, serving.tomorrow_order(F.col("as_of") + DAY))


def this_time_tomorrow(lookups: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The answer of each distinct lookup, in served columns; none without a candidate.

    Nearly every answer lies in the last hour or so of its window, so only lookups that find
    nothing there go through the rest of their day.
    """
    join_in_place(forecasts.sparkSession)
    target = F.col("as_of") + DAY
    turn = floor_to(target, HOUR) - FINE_WIDTH // 2
    asked = lookups.select(*LOOKUP).distinct().withColumn("a", turn).withColumn("b", target + 1)
    rows = placed_rows(forecasts)
    near = _chosen(asked, rows)
    rest = asked.join(near.select(*LOOKUP), list(LOOKUP), "left_anti").withColumn("b", F.col("a")).withColumn("a", F.col("as_of"))
    return S.project_forecast(near.unionByName(_chosen(rest, rows)), LOOKUP)


def served_and_replayed(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For every logged call, this time tomorrow as it could be served then and as all rows give it today."""
    model = F.when(F.col("model_name") == "VIA", "VIA").otherwise("DMI").alias("model")
    calls = requests.select("request_id", "asked_at", "station_id", model)
    clocks = F.explode(F.array(F.col("asked_at"), F.lit(ALWAYS))).alias("loaded_by")
    lookups = calls.where("station_id is not null").select("station_id", F.col("model").alias("model_name"), F.col("asked_at").alias("as_of"), clocks)
    found = this_time_tomorrow(lookups, forecasts)

    answer = F.struct(*S.FORECAST_RESULT_COLUMNS)
    sides = {"served": F.col("loaded_by") == F.col("as_of"), "replayed": F.col("loaded_by") == ALWAYS}
    both = found.groupBy("station_id", F.col("model_name").alias("model"), F.col("as_of").alias("asked_at")).agg(
        *(F.first(F.when(side, answer), ignorenulls=True).alias(name) for name, side in sides.items())
    )
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in sides for c in S.FORECAST_RESULT_COLUMNS]
    rows = calls.join(both, ["station_id", "model", "asked_at"], "left").select("request_id", "asked_at", "station_id", "model", *columns)
    same = F.lit(True)
    for c in S.FORECAST_RESULT_COLUMNS:
        same = same & F.col(f"served_{c}").eqNullSafe(F.col(f"replayed_{c}"))
    return rows.withColumn("changed", ~same)


# Brute force in DuckDB: every call ranks its own copy of all rows in its window, once per side.
_ANSWER = ("label", "prediction_offset", *S.MEASURES)
SERVED_AND_REPLAYED_SQL = f"""
WITH q AS (
  SELECT request_id, asked_at, station_id, CASE WHEN model_name = 'VIA' THEN 'VIA' ELSE 'DMI' END AS model FROM requests
), c AS (
  SELECT q.request_id, side, asked_at + 86400 AS target, f.*,
    CAST(floor((f.predicted_time + 450) / 900.0) AS BIGINT) * 900 AS label
  FROM q CROSS JOIN (VALUES ('served'), ('replayed')) s(side)
  JOIN forecasts f ON f.station_id = q.station_id AND f.model_name = q.model
    AND f.predicted_time >= q.asked_at AND f.predicted_time <= q.asked_at + 86400
  WHERE side = 'replayed' OR epoch_us(received_at) <= asked_at * 1000000
), b AS (
  SELECT *, label >= target - target % 3600 AND label < target - target % 3600 + 3600 AS near FROM c
  QUALIFY row_number() OVER (PARTITION BY request_id, side, label
    ORDER BY prediction_offset ASC NULLS LAST, abs(predicted_time - label), row_id) = 1
), p AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY request_id, side ORDER BY near DESC,
    CASE WHEN near THEN abs(label - target) ELSE -label END, prediction_offset ASC NULLS LAST, label) = 1
)
SELECT q.request_id, q.asked_at, q.station_id, q.model,
  {", ".join(f'{side[0]}.{c} AS "{side}_{name}"' for side in ("served", "replayed") for c, name in zip(_ANSWER, S.FORECAST_RESULT_COLUMNS))},
  {" OR ".join(f"s.{c} IS DISTINCT FROM r.{c}" for c in _ANSWER)} AS changed
FROM q LEFT JOIN p s ON s.request_id = q.request_id AND s.side = 'served'
  LEFT JOIN p r ON r.request_id = q.request_id AND r.side = 'replayed'
"""
