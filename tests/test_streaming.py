"""Streaming jobs: results after restarts and replays equal the batch answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from leadtime.plans import history, loading, quality, readings
from leadtime.sources.tables import read_table
from leadtime.streaming import jobs


def land(spark, src, table, folder, first, last, files=6):
    """Write files ``first..last`` of ``files`` arrival-ordered slices of a sample table into ``folder``."""
    df = read_table(spark, src, table)
    key = F.unix_micros("received_at")
    cuts = df.select(key.alias("k")).approxQuantile("k", [i / files for i in range(1, files)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(first, last + 1):
        part = df
        if bounds[i] is not None:
            part = part.where(key > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(key <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return f"{folder}/*"


def test_ingest_survives_restart_and_replay(spark, odd, scratch_dir):
    landing = land(spark, odd, "forecasts", f"{scratch_dir}/landing", 0, 2)
    store = loading.Store(spark, f"{scratch_dir}/store")
    jobs.ingest(spark, landing, store, loading.FORECASTS, f"{scratch_dir}/ck")
    land(spark, odd, "forecasts", f"{scratch_dir}/landing", 3, 5)
    jobs.ingest(spark, landing, store, loading.FORECASTS, f"{scratch_dir}/ck")
    assert_same(store.read_clean(loading.FORECASTS), duck(odd, loading.CLEAN_FORECASTS_SQL))
    # A micro-batch delivered again after a failure adds nothing.
    loading.load(store, read_table(spark, odd, "forecasts"), loading.FORECASTS)
    assert_same(store.read_clean(loading.FORECASTS), duck(odd, loading.CLEAN_FORECASTS_SQL))


def test_freshest_buckets_take_late_revisions(spark, odd, scratch_dir):
    landing = land(spark, odd, "forecasts", f"{scratch_dir}/landing", 0, 3)
    jobs.freshest_buckets(spark, landing, f"{scratch_dir}/series", f"{scratch_dir}/ck")
    land(spark, odd, "forecasts", f"{scratch_dir}/landing", 4, 5)
    jobs.freshest_buckets(spark, landing, f"{scratch_dir}/series", f"{scratch_dir}/ck")
    assert_same(jobs.read_series(spark, f"{scratch_dir}/series"), duck(odd, history.FRESHEST_SERIES_SQL))


def test_latest_and_hourly_counts_after_restart(spark, odd, scratch_dir):
    landing = land(spark, odd, "observations", f"{scratch_dir}/landing", 0, 1)
    store = loading.Store(spark, f"{scratch_dir}/store")
    jobs.latest_by_station(spark, landing, f"{scratch_dir}/latest", f"{scratch_dir}/ck1")
    jobs.hourly_counts(spark, landing, store, f"{scratch_dir}/counts", f"{scratch_dir}/ck2")
    land(spark, odd, "observations", f"{scratch_dir}/landing", 2, 5)
    jobs.latest_by_station(spark, landing, f"{scratch_dir}/latest", f"{scratch_dir}/ck1")
    jobs.hourly_counts(spark, landing, store, f"{scratch_dir}/counts", f"{scratch_dir}/ck2")
    assert_same(jobs.read_latest(spark, f"{scratch_dir}/latest"), duck(odd, readings.LATEST_READING_SQL))
    assert_same(jobs.read_counts(spark, f"{scratch_dir}/counts"), duck(odd, quality.HOURLY_COUNTS_SQL))
