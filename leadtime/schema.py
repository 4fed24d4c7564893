"""Declared schemas of the three raw tables and of the served result rows.

Every job reads its tables through these schemas (see ``leadtime.sources.tables``),
so a file written with a narrower integer type or a different timestamp flavour is
cast once at the scan, and a missing column fails before any work is scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ("temperature", "humidity", "wind_direction", "wind_speed", "precipitation", "light")

# Served names of the measures: the two wind fields are camel-cased, the rest keep their names.
MEASURE_OUTPUT_NAMES = {
    "temperature": "temperature",
    "humidity": "humidity",
    "wind_direction": "windDirection",
    "wind_speed": "windSpeed",
    "precipitation": "precipitation",
    "light": "light",
}

MODELS = ("DMI", "VIA")
DEFAULT_MODEL = "DMI"


def _measure_fields() -> list[T.StructField]:
    return [T.StructField(m, T.DoubleType(), True) for m in MEASURES]


FORECASTS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("station_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("predicted_time", T.LongType(), True),
        T.StructField("prediction_offset", T.IntegerType(), True),
        *_measure_fields(),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("station_id", T.LongType(), True),
        T.StructField("time", T.LongType(), True),
        *_measure_fields(),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("asked_at", T.LongType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("station_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("hours", T.StringType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
    ]
)

TABLES = {"forecasts": FORECASTS, "observations": OBSERVATIONS, "requests": REQUESTS}

# Clean tables add the UTC day of the event time, used as the storage partition.
CLEAN_FORECASTS = T.StructType([*FORECASTS.fields, T.StructField("day", T.DateType(), True)])
CLEAN_OBSERVATIONS = T.StructType([*OBSERVATIONS.fields, T.StructField("day", T.DateType(), True)])


def measure_columns(prefix: str | None = None) -> list[Column]:
    """The six measures under their served names."""
    return [
        F.col(m if prefix is None else f"{prefix}.{m}").alias(MEASURE_OUTPUT_NAMES[m])
        for m in MEASURES
    ]


def project_forecast(df: DataFrame, keys=("station_id",), label: str = "label") -> DataFrame:
    """Served forecast row: keys, the bucket label as ``predictedTime``, the lead and measures."""
    return df.select(
        *[F.col(k) for k in keys],
        F.col(label).cast("bigint").alias("predictedTime"),
        F.col("prediction_offset").alias("predictionOffset"),
        *measure_columns(),
    )


def project_observation(df: DataFrame, keys=("station_id",)) -> DataFrame:
    """Served observation row: keys, the stored time and the measures."""
    return df.select(*[F.col(k) for k in keys], F.col("time"), *measure_columns())


FORECAST_RESULT_COLUMNS = (
    "predictedTime",
    "predictionOffset",
    *[MEASURE_OUTPUT_NAMES[m] for m in MEASURES],
)
OBSERVATION_RESULT_COLUMNS = ("time", *[MEASURE_OUTPUT_NAMES[m] for m in MEASURES])
