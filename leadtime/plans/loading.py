"""Loading raw files into the clean tables, and adding later batches to them.

The clean forecast table holds one row per distinct ``row_id`` with a station, a
predicted time and a model spelled exactly ``DMI`` or ``VIA``; the clean observation
table one row per distinct ``row_id`` with a station and a time.  Everything else about
a row is kept as delivered (NaN, sentinels, odd leads, future-dated times).  Rows that
fail a check go to a quarantine table with the reason.

Rows never change under their ``row_id``: a re-delivery is an exact copy.  So each load adds
one batch with the rows that are not there yet, and never rewrites older ones.  Clean tables
are partitioned by the UTC day of the event time (forecasts also by model), the quarantine
by reason and arrival day; a load compares ids only with the days it holds rows of.  Loading
the same rows twice adds nothing, and a failed load leaves the tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime import schema as S
from leadtime.functions.timegrid import epoch_seconds, utc_day
from leadtime.operators.ranking import one_per_row_id
from leadtime.sources.batches import Batches


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw: T.StructType
    clean: T.StructType
    time: str
    partition_by: tuple[str, ...]

    def checks(self) -> list[tuple[str, Column]]:
        """(reason, failing condition) in the order they are applied; the first failure wins."""
        out = [("missing_station", F.col("station_id").isNull()), ("missing_time", F.col(self.time).isNull())]
        if self.name == "forecasts":
            out += [
                ("missing_model", F.col("model_name").isNull()),
                ("unknown_model", ~F.col("model_name").isin(*S.MODELS)),
            ]
        return out

    def quarantine_schema(self) -> T.StructType:
        return T.StructType([*self.raw.fields, T.StructField("reason", T.StringType(), False)])


FORECASTS = TableSpec("forecasts", S.FORECASTS, S.CLEAN_FORECASTS, "predicted_time", ("model_name", "day"))
OBSERVATIONS = TableSpec("observations", S.OBSERVATIONS, S.CLEAN_OBSERVATIONS, "time", ("day",))
SPECS = {"forecasts": FORECASTS, "observations": OBSERVATIONS}


def reason_column(spec: TableSpec) -> Column:
    expr = None
    for reason, failed in spec.checks():
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def split(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one per ``row_id``, with ``day``) and rejected rows (with ``reason``)."""
    marked = raw.withColumn("reason", reason_column(spec))
    clean = (
        marked.where(F.col("reason").isNull())
        .drop("reason")
        .transform(one_per_row_id)
        .withColumn("day", utc_day(spec.time))
        .select(*[f.name for f in spec.clean.fields])
    )
    rejected = marked.where(F.col("reason").isNotNull()).transform(one_per_row_id).select(
        *[f.name for f in spec.quarantine_schema().fields]
    )
    return clean, rejected


def add_new(table: Batches, rows: DataFrame, schema: T.StructType, partition_by: tuple[str, ...], day: str) -> None:
    """Add the rows whose ``row_id`` the table does not hold yet, as one batch.

    Only ids under the rows' own values of the partition column ``day`` are read; there are
    as many values as days, whatever the number of rows.
    """
    if table.complete():
        days = [r[0] for r in rows.select(day).distinct().collect()]
        known = table.read(schema).where(F.col(day).isin(days)).select("row_id")
        rows = rows.join(known, "row_id", "left_anti")
    table.write(rows.select(*schema.names), partition_by=partition_by)


@dataclass
class Store:
    """The clean tables and their quarantines under one folder."""

    spark: SparkSession
    root: str

    def clean(self, spec: TableSpec) -> Batches:
        return Batches(self.spark, f"{self.root.rstrip('/')}/{spec.name}")

    def quarantine(self, spec: TableSpec) -> Batches:
        return Batches(self.spark, f"{self.root.rstrip('/')}/{spec.name}_quarantine")

    def read_clean(self, spec: TableSpec, first_day=None, last_day=None, models=None) -> DataFrame:
        """The clean table, optionally only some UTC days (and models), whose partitions alone are read."""
        rows = self.clean(spec).read(spec.clean)
        if first_day is not None:
            rows = rows.where(F.col("day") >= F.lit(first_day))
        if last_day is not None:
            rows = rows.where(F.col("day") <= F.lit(last_day))
        return rows if models is None else rows.where(F.col("model_name").isin(*models))

    def read_quarantine(self, spec: TableSpec) -> DataFrame:
        return self.quarantine(spec).read(spec.quarantine_schema())


def load(store: Store, raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the new clean rows of ``raw`` to the clean table and its new rejects to the quarantine.

    Returns the clean table.
    """
    clean, rejected = split(raw, spec)
    arrived = T.StructType([*spec.quarantine_schema().fields, T.StructField("arrived", T.DateType())])
    rejected = rejected.withColumn("arrived", utc_day(epoch_seconds("received_at")))
    add_new(store.quarantine(spec), rejected, arrived, ("reason", "arrived"), "arrived")
    add_new(store.clean(spec), clean, spec.clean, spec.partition_by, "day")
    return store.read_clean(spec)


# DuckDB statements of the clean tables over views ``forecasts`` and ``observations``.
CLEAN_FORECASTS_SQL = """
SELECT DISTINCT *, CAST(to_timestamp(predicted_time) AT TIME ZONE 'UTC' AS DATE) AS day FROM forecasts
WHERE station_id IS NOT NULL AND predicted_time IS NOT NULL AND model_name IN ('DMI', 'VIA')
"""

CLEAN_OBSERVATIONS_SQL = """
SELECT DISTINCT *, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day FROM observations
WHERE station_id IS NOT NULL AND time IS NOT NULL
"""
