"""Hand-worked cases on tiny tables built in the test, with row order asserted.

The rows are made up for the tests.  Times are seconds relative to T0 = 2024-01-15
12:00 UTC, a multiple of every bucket width.  Each input row gets an ascending ``row_id`` and a distinct temperature so the
chosen row is visible in the output.
"""

from __future__ import annotations

import datetime as dt

import pytest

from leadtime import schema as S
from leadtime.plans import readings, serving

T0 = 1705320000
RECEIVED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def forecasts(spark, rows):
    """rows: (name, time, offset[, model]); the name becomes the temperature's index."""
    data = []
    for i, r in enumerate(rows, start=1):
        name, t, off = r[0], r[1], r[2]
        model = r[3] if len(r) > 3 else "DMI"
        data.append((i, 1, model, T0 + t, off, float(ord(name)), 50.0, 0.0, 1.0, 0.0, 0.0, RECEIVED))
    return spark.createDataFrame(data, S.FORECASTS)


def observations(spark, rows):
    data = [(i, 1, T0 + t, float(ord(name)), 50.0, 0.0, 1.0, 0.0, 0.0, RECEIVED)
            for i, (name, t) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, S.OBSERVATIONS)


def result(df, time_col="predictedTime"):
    return [f"{r[time_col] - T0}:{chr(int(r['temperature']))}" for r in df.collect()]


def test_half_rounds_up_end_open_label_may_leave_range(spark):
    fc = forecasts(spark, [("a", -1, 0), ("b", 0, 5), ("c", 449, 3), ("d", 450, 9), ("e", 86399, 1), ("f", 86400, 0)])
    assert result(serving.next_day(fc, T0)) == ["0:c", "900:d", "86400:e"]


def test_model_then_offset_then_distance(spark):
    fc = forecasts(spark, [("a", 800, 2), ("b", 950, 2), ("c", 900, 3), ("d", 900, 0, "VIA")])
    assert result(serving.next_day(fc, T0)) == ["900:b"]


def test_null_offset_ranks_last_but_stays(spark):
    fc = forecasts(spark, [("a", 900, None), ("b", 1000, 48), ("c", 1800, None)])
    assert result(serving.next_day(fc, T0)) == ["900:b", "1800:c"]


def test_all_four_widths(spark):
    fc = forecasts(spark, [("a", 85500, 1), ("b", 90000, 1), ("c", 178200, 1), ("d", 356400, 1), ("e", 604800, 1)])
    assert result(serving.next_hours(fc, T0, 168)) == ["85500:a", "93600:b", "183600:c", "367200:d"]


def test_wider_row_displaces_fine_row(spark):
    fc = forecasts(spark, [("a", 86400, 5), ("b", 87300, 5), ("c", 87600, 1)])
    assert result(serving.next_hours(fc, T0 + 1200, 48)) == ["86400:c", "87300:b"]


def test_day_ahead_preference(spark):
    fc = forecasts(spark, [("a", -2700, 23), ("b", -2700, 24), ("c", -2700, 30), ("d", -1800, 23), ("e", -1800, 48),
                           ("f", -1800, 30), ("g", -900, 1), ("h", -900, 23), ("i", -900, None)])
    assert result(serving.around_now(fc, T0)) == ["-2700:b", "-1800:f", "-900:h"]


def test_label_twice_and_row_at_now_is_future(spark):
    fc = forecasts(spark, [("a", 1000, 24), ("b", 1100, 0), ("c", 1200, 0), ("d", 1300, 24)])
    assert result(serving.around_now(fc, T0 + 1200)) == ["900:a", "900:c"]


@pytest.mark.parametrize("now,rows,want", [
    (1200, [("a", 86400, 0), ("b", 87600, 9), ("c", 87601, 0)], ["87300:b"]),
    (3300, [("a", 86400, 5), ("b", 89600, 0)], ["86400:a"]),
    (0, [("a", 900, 0), ("b", 45000, 7)], ["45000:b"]),
    (0, [("a", -1, 0)], []),
    (450, [("a", 86400, 1), ("b", 86850, 2)], ["86400:a"]),
], ids=["end_included", "clock_hour_wins", "fallback_latest", "empty", "offset_decides"])
def test_this_time_tomorrow_cases(spark, now, rows, want):
    assert result(serving.this_time_tomorrow(forecasts(spark, rows), T0 + now)) == want


def test_past_rows_use_freshest_rule_and_filter_before_ranking(spark):
    fc = forecasts(spark, [("a", -199700, 24), ("b", -199900, 0), ("c", -101, 3), ("d", -100, 0)])
    assert result(serving.in_range(fc, T0, T0 - 200000, T0 - 100)) == ["-199800:b", "0:c"]


def test_latest_reading_tie_goes_to_lowest_row_id(spark):
    ob = observations(spark, [("a", 0), ("b", 60), ("c", 60)])
    assert result(readings.latest(ob), "time") == ["60:b"]


def test_half_open_range_keeps_duplicates(spark):
    ob = observations(spark, [("a", -1), ("b", 0), ("c", 60), ("d", 60), ("e", 120)])
    assert result(readings.in_range(ob, T0, T0 + 120), "time") == ["0:b", "60:c", "60:d"]


def test_rows_at_latest_time_keeps_ties_and_repeats(spark):
    ob = observations(spark, [("a", 0), ("b", 60), ("c", 60)]).unionByName(observations(spark, [("a", 0), ("b", 60)]))
    got = sorted(result(readings.rows_at_latest_time(ob), "time"))
    assert got == ["60:b", "60:b", "60:c"]


def test_next_day_equals_next_hours_24_and_range(spark, small):
    from leadtime.sources.tables import read_forecasts

    fc = read_forecasts(spark, small)
    as_of = 1743511980
    a = sorted(map(str, serving.next_day(fc, as_of).collect()))
    b = sorted(map(str, serving.next_hours(fc, as_of, 24).collect()))
    c = sorted(map(str, serving.in_range(fc, as_of, as_of, as_of + 24 * 3600).collect()))
    assert a == b == c


def test_keyed_run_equals_one_run_per_station(spark, small):
    from pyspark.sql import functions as F

    from leadtime.sources.tables import read_forecasts

    fc = read_forecasts(spark, small)
    as_of = 1743511980
    every = serving.next_hours(fc, as_of, 96)
    for station in (1000, 100003):
        one = serving.next_hours(fc.where(F.col("station_id") == station), as_of, 96)
        assert sorted(map(str, one.collect())) == sorted(map(str, every.where(F.col("station_id") == station).collect()))


def test_repartitioning_changes_nothing(spark, small):
    from leadtime.sources.tables import read_forecasts

    fc = read_forecasts(spark, small)
    a = serving.around_now(fc, 1743511980).collect()
    b = serving.around_now(fc.repartition(13), 1743511980).collect()
    assert list(map(str, a)) == list(map(str, b))


def test_one_pass_forms_equal_operator_compositions(spark, small):
    """The fused this-time-tomorrow and around-now plans equal their two-branch compositions."""
    from pyspark.sql import functions as F

    from leadtime.operators import timeline as TL
    from leadtime.operators.ranking import day_ahead_per_bucket, freshest_per_bucket
    from leadtime.sources.tables import read_forecasts

    fc = read_forecasts(spark, small)
    for as_of in (1743511980, 1743327140, 1743292800):
        rows = TL.bucket_fixed(serving.candidates(fc, "DMI", as_of, as_of + 86400, closed=True))
        buckets = freshest_per_bucket(rows, ["station_id"])
        preferred = TL.nearest_bucket(TL.filter_target_hour(buckets, as_of + 86400), as_of + 86400)
        composed = TL.prefer_or_fallback(preferred, TL.latest_bucket(buckets))
        want = sorted(map(str, S.project_forecast(composed).collect()))
        assert sorted(map(str, serving.this_time_tomorrow(fc, as_of).collect())) == want

        past = TL.bucket_fixed(serving.candidates(fc, "DMI", as_of - 86400, as_of))
        future = TL.bucket_fixed(serving.candidates(fc, "DMI", as_of, as_of + 86400))
        spliced = TL.splice_timeline(
            S.project_forecast(day_ahead_per_bucket(past, ["station_id"])).withColumn("side", F.lit(0)),
            S.project_forecast(freshest_per_bucket(future, ["station_id"])).withColumn("side", F.lit(1)),
        ).orderBy("station_id", "side", "predictedTime").drop("side")
        assert list(map(str, serving.around_now(fc, as_of).collect())) == list(map(str, spliced.collect()))
