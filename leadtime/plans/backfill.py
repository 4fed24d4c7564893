"""Rebuilding the freshest 15-minute series of the whole history, a few UTC days per job.

The calendar is cut into spans of ``days_per_job`` UTC days, and each span is one batch of
the output.  A label belongs to its own day even when some of its rows lie across midnight,
so a span reads the rows up to half a bucket on either side.  A batch's name tells its span
and a digest of the span's forecasts: a stopped backfill resumes at the first span that is
not complete, and a span whose forecasts have changed since is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, FINE_WIDTH, utc_day
from leadtime.operators.ranking import freshest_per_bucket
from leadtime.plans import history
from leadtime.sources.batches import Batches

SERIES_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("predictedTime", T.LongType()),
    T.StructField("predictionOffset", T.IntegerType()),
    *[T.StructField(S.MEASURE_OUTPUT_NAMES[m], T.DoubleType()) for m in S.MEASURES],
])


def label_spans(forecasts: DataFrame, days: int) -> dict[int, str]:
    """Batch names by span number, for spans that hold a label; one row per span."""
    digest = F.sum(F.xxhash64(*forecasts.columns).cast("decimal(38,0)"))
    span = F.floor(F.col("label") / (days * DAY)).alias("span")
    rows = history.labelled(forecasts).groupBy(span).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))
    return {r["span"]: f"{days}d-{r['span']}-{r['n']}-{r['digest']}" for r in rows.orderBy("span").collect()}


def span_series(forecasts: DataFrame, span: int, days: int) -> DataFrame:
    """Freshest series of the labels in one span, with their UTC ``day``."""
    lo, hi = span * days * DAY, (span + 1) * days * DAY
    t, label = F.col("predicted_time"), F.col("label")
    near = forecasts.where((t >= lo - FINE_WIDTH // 2) & (t < hi + FINE_WIDTH // 2))
    best = freshest_per_bucket(history.labelled(near).where((label >= lo) & (label < hi)), ["station_id", "model_name"])
    return S.project_forecast(best, ["station_id", "model_name"]).withColumn("day", utc_day("predictedTime"))


def backfill_days(spark: SparkSession, forecasts: DataFrame, out: str, days_per_job: int = 7,
                  stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the backfill into ``out``; returns the whole series written so far.

    ``stop_after`` ends the run after that many jobs, leaving the rest for a later run.
    """
    table = Batches(spark, out)
    spans = label_spans(forecasts, days_per_job)
    done = table.complete()
    for span in [s for s, name in spans.items() if name not in done][:stop_after]:
        table.write(span_series(forecasts, span, days_per_job), spans[span], ["day"])
    return table.read(SERIES_SCHEMA, spans.values())
