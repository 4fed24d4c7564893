"""Loading, merging, backfill, answer publishing, export and mirroring jobs."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, normalise
from leadtime.plans import backfill, history, loading
from leadtime.sources.tables import read_table


def test_merge_of_later_batch_equals_whole_load(spark, small, scratch_dir):
    raw = read_table(spark, small, "observations")
    cutoff = F.timestamp_seconds(F.lit(1744675200))
    store = loading.Store(spark, scratch_dir)
    loading.load(store, raw.where(F.col("received_at") < cutoff), loading.OBSERVATIONS)
    batch = raw.where(F.col("received_at") >= cutoff)
    merged = loading.load(store, batch, loading.OBSERVATIONS)
    assert_same(merged, duck(small, loading.CLEAN_OBSERVATIONS_SQL))
    twice = loading.load(store, batch, loading.OBSERVATIONS)
    assert_same(twice, duck(small, loading.CLEAN_OBSERVATIONS_SQL))


def test_failed_merge_leaves_table_unchanged(spark, tiny, scratch_dir):
    raw = read_table(spark, tiny, "forecasts")
    store = loading.Store(spark, scratch_dir)
    loading.load(store, raw.where(F.col("row_id") % 2 == 0), loading.FORECASTS)
    before = sorted(normalise(store.read_clean(loading.FORECASTS).collect()), key=str)
    last = raw.agg(F.max("row_id")).first()[0]

    def fail_at_the_end(row_id):
        if row_id == last:
            raise RuntimeError("stopped while writing")
        return 0.0

    broken = raw.withColumn("light", F.udf(fail_at_the_end, "double")("row_id"))
    with pytest.raises(Exception, match="stopped while writing"):
        loading.load(store, broken, loading.FORECASTS)
    assert sorted(normalise(store.read_clean(loading.FORECASTS).collect()), key=str) == before
    assert_same(loading.load(store, raw, loading.FORECASTS), duck(tiny, loading.CLEAN_FORECASTS_SQL))


def test_backfill_equals_history_and_resumes(spark, small, scratch_dir):
    forecasts = read_table(spark, small, "forecasts")
    partial = backfill.backfill_days(spark, forecasts, scratch_dir, days_per_job=5, stop_after=2)
    days = {r[0] for r in partial.select(F.expr("date_from_unix_date(floor(predictedTime / 86400))")).distinct().collect()}
    labels = [r[0] for r in history.labelled(forecasts).select(F.expr("floor(label / 86400)")).distinct().collect()]
    first = sorted({d // 5 for d in labels})[:2]
    assert {(d - dt.date(1970, 1, 1)).days for d in days} == {d for d in labels if d // 5 in first}
    resumed = backfill.backfill_days(spark, forecasts, scratch_dir, days_per_job=5)
    assert_same(resumed, duck(small, history.FRESHEST_SERIES_SQL))
