"""Far bounds, empty tables, zone-less timestamps and the folders of resumable jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from leadtime.operators.timeline import filter_time_range, sort_by_time, with_clock
from leadtime.plans.serving import within_days
from leadtime.session import source_folder
from leadtime.sources.tables import read_table


def test_day_filter_of_a_far_range_keeps_all_days(spark):
    days = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(9999, 12, 31),)], "day date")
    assert within_days(days, "t", -(10**12), 10**12).count() == 2


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "Europe/Copenhagen"])
def test_zoneless_timestamps_are_utc(spark, tiny, scratch_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    raw = spark.read.parquet(f"{tiny}/observations.parquet").limit(50)
    expected = {r.row_id: r.t for r in raw.select("row_id", F.unix_micros("received_at").alias("t")).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        raw.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).write.parquet(f"{scratch_dir}/observations.parquet")
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = read_table(spark, scratch_dir, "observations").select("row_id", F.unix_micros("received_at").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(expected[r.row_id] == r.t for r in found)


def test_folder_of_a_job_follows_its_input_files(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/in/a.parquet")
    first = source_folder(spark, "job", f"{scratch_dir}/in")
    assert source_folder(spark, "job", f"{scratch_dir}/in") == first
    spark.range(2).write.mode("append").parquet(f"{scratch_dir}/in/a.parquet")
    assert source_folder(spark, "job", f"{scratch_dir}/in") != first


def test_clock_columns(spark):
    clock = with_clock(spark.range(1), 1743511980)
    assert clock.first()[1:] == (1743511980, 1743425580, 1743598380, 1743595200, 1743598800)
    assert {kind for _, kind in clock.dtypes} == {"bigint"}


def test_equal_times_are_sorted_by_row_id(spark):
    rows = spark.createDataFrame([(3, 10), (1, 10), (2, 5), (4, 20)], "row_id long, time long")
    assert [r.row_id for r in sort_by_time(rows, "time").collect()] == [2, 1, 3, 4]
    assert {r.row_id for r in filter_time_range(rows, "time", 5, 20).collect()} == {1, 2, 3}


def test_readings_in_a_half_open_range(spark):
    from leadtime.operators.timeline import filter_time_range

    rows = spark.createDataFrame([(9,), (10,), (19,), (20,), (None,)], "time long")
    assert sorted(r.time for r in filter_time_range(rows, "time", 10, 20).collect()) == [10, 19]
