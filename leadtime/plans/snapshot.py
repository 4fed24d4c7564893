"""Every station's current answers in one table, for services that look answers up.

All forecast questions are answered from one scan and one ranking: a row is dealt to each
question whose window holds it, with that question's label and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime import schema as S
from leadtime.functions.timegrid import DAY, FINE_WIDTH, HOUR, MAX_HOURS, bucket_label, horizon_width
from leadtime.operators.ranking import first_per_group
from leadtime.plans import history, readings, serving

WEEK, PAST, NEXT, TOMORROW = range(4)
KEYS = ("station_id", "model_name")


def _buckets(forecasts: DataFrame, as_of: int, lead: int) -> DataFrame:
    """The best row per station, model, question and label."""
    t, off = F.col("predicted_time"), F.col("prediction_offset")
    rows = history.served_models(forecasts).where((t >= as_of - DAY) & (t < as_of + MAX_HOURS * HOUR))
    rows = serving.within_days(rows, "predicted_time", as_of - DAY, as_of + MAX_HOURS * HOUR)
    fine, wide = bucket_label(t, FINE_WIDTH), bucket_label(t, horizon_width(t, as_of))
    asked = {
        WEEK: (t >= as_of, wide),
        PAST: (t < as_of, fine),
        NEXT: ((t >= as_of) & (t < as_of + DAY), fine),
        TOMORROW: ((t >= as_of) & (t <= as_of + DAY), fine),
    }
    questions = F.array(*(F.when(held, F.struct(F.lit(q).alias("question"), label.alias("label"))) for q, (held, label) in asked.items()))
    dealt = rows.select("*", F.inline(F.filter(questions, lambda q: q.isNotNull())))
    past = F.col("question") == PAST
    order = [
        F.when(off.isNull(), 2).when(past & (off < lead), 1).otherwise(0),
        F.when(past & (off < lead), -off).otherwise(off),
        F.abs(t - F.col("label")),
        F.col("row_id"),
    ]
    return first_per_group(dealt, [*KEYS, "question", "label"], order)


def station_answers(forecasts: DataFrame, observations: DataFrame, as_of: int, lead: int = 24) -> DataFrame:
    """One row per station and model with its latest reading, this time tomorrow, the next week and around now.

    Every station of either table is there, with null answers and empty lists where it has no
    rows.  Each answer equals the query of the same meaning, run for that station and model.
    """
    served = S.project_forecast(_buckets(forecasts, as_of, lead), [*KEYS, "question"])
    answer = F.struct(*S.FORECAST_RESULT_COLUMNS)
    question, label, offset = F.col("question"), F.col("predictedTime"), F.col("predictionOffset")
    target = as_of + DAY
    hour = target - target % HOUR
    in_hour = (label >= hour) & (label < hour + HOUR)
    # The same preferences as the query's, as one comparable value per bucket.
    wish = F.struct(~in_hour, F.when(in_hour, F.abs(label - target)).otherwise(-label), offset.isNull(), offset, label)
    lists = {"next_week": question == WEEK, "around_now": question.isin(PAST, NEXT)}
    answers = served.groupBy(*KEYS).agg(
        F.min_by(answer, F.when(question == TOMORROW, wish)).alias("tomorrow"),
        *(F.array_sort(F.collect_list(F.when(held, F.struct("question", "predictedTime", answer.alias("answer"))))).alias(name) for name, held in lists.items()),
    )
    latest = readings.latest(observations).select("station_id", F.struct(*S.OBSERVATION_RESULT_COLUMNS).alias("latest"))
    stations = forecasts.select("station_id").union(observations.select("station_id")).where("station_id is not null").distinct()
    every = stations.withColumn("model_name", F.explode(F.array(*map(F.lit, S.MODELS))))
    none = F.array().cast(f"array<{served.select(answer.alias('a')).schema['a'].dataType.simpleString()}>")
    return every.join(answers, list(KEYS), "left").join(latest, "station_id", "left").select(
        "station_id", F.col("model_name").alias("model"), "latest", "tomorrow", *(F.coalesce(F.col(f"{name}.answer"), none).alias(name) for name in lists)
    )
