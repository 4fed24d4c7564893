"""Parameter parsing, request validation cases, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from leadtime.jobs import serving


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_serving_plan_pushes_bounds_and_limits_map_side(spark, small):
    text = plan(serving.forecast_next_day(spark, small))
    assert "PushedFilters: [IsNotNull(model_name), IsNotNull(predicted_time), EqualTo(model_name,DMI)" in text
    assert "GreaterThanOrEqual(predicted_time,1743511980)" in text and "LessThan(predicted_time,1743598380)" in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<row_id:bigint,station_id:bigint,model_name:string,predicted_time:bigint" in text


def test_around_now_scans_once(spark, small):
    text = plan(serving.forecast_around_now(spark, small))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_observation_range_prunes_columns(spark, small):
    text = plan(serving.observation_in_range(spark, small))
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_this_time_tomorrow_scans_once(spark, small):
    text = plan(serving.forecast_this_time_tomorrow(spark, small))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Python" not in text


def test_no_keys_gives_one_series(spark, small):
    from pyspark.sql import functions as F

    from leadtime.plans import serving as plans
    from leadtime.sources.tables import read_forecasts

    one = read_forecasts(spark, small).where(F.col("station_id") == 1000)
    keyed = plans.next_hours(one, 1743511980, 72).drop("station_id")
    single = plans.next_hours(one, 1743511980, 72, keys=())
    assert single.columns == keyed.columns
    from compare import normalise

    assert normalise(single.collect()) == normalise(keyed.collect())
    tomorrow = plans.this_time_tomorrow(one, 1743511980, keys=())
    assert tomorrow.count() == 1
