"""Serving and reading queries agree with their DuckDB statements on the sample tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from leadtime.jobs import defaults as D
from leadtime.jobs import serving as J
from leadtime.plans import readings, serving

P = {"as_of": D.AS_OF, "model": "DMI"}

CASES = [
    ("next_day", lambda s, src: J.forecast_next_day(s, src), serving.FRESHEST_NEXT_DAY_SQL.format(**P), True),
    ("next_day_via", lambda s, src: J.forecast_next_day(s, src, model="VIA"),
     serving.FRESHEST_NEXT_DAY_SQL.format(as_of=D.AS_OF, model="VIA"), True),
    ("next_hours", lambda s, src: J.forecast_next_hours(s, src),
     serving.FRESHEST_NEXT_HOURS_SQL.format(hours=D.HOURS, **P), True),
    ("next_hours_fraction", lambda s, src: J.forecast_next_hours(s, src, hours=36.25),
     serving.FRESHEST_NEXT_HOURS_SQL.format(hours=36.25, **P), True),
    ("in_range", lambda s, src: J.forecast_in_range(s, src),
     serving.FRESHEST_IN_RANGE_SQL.format(start=D.RANGE_START, end=D.RANGE_END, **P), False),
    ("in_range_fraction", lambda s, src: J.forecast_in_range(s, src, start=1743292800.5, end=1743600000.25),
     serving.FRESHEST_IN_RANGE_SQL.format(start=1743292800.5, end=1743600000.25, **P), False),
    ("around_now", lambda s, src: J.forecast_around_now(s, src), serving.AROUND_NOW_SQL.format(**P), True),
    ("this_time_tomorrow", lambda s, src: J.forecast_this_time_tomorrow(s, src),
     serving.THIS_TIME_TOMORROW_SQL.format(**P), False),
    ("bucket_labels", lambda s, src: J.forecast_bucket_labels(s, src), serving.BUCKET_LABELS_SQL.format(**P), False),
    ("latest", lambda s, src: J.observation_latest(s, src), readings.LATEST_READING_SQL, False),
    ("latest_as_received", lambda s, src: J.observation_latest_as_received(s, src),
     readings.LATEST_READING_AS_RECEIVED_SQL.format(**P), False),
    ("in_range_obs", lambda s, src: J.observation_in_range(s, src),
     readings.READINGS_IN_RANGE_SQL.format(start=D.RANGE_START, end=D.RANGE_END), True),
    ("rows_at_latest", lambda s, src: J.observation_rows_at_latest_time(s, src), readings.ROWS_AT_LATEST_TIME_SQL, False),
    ("latest_time", lambda s, src: J.observation_latest_time_by_station(s, src), readings.LATEST_TIME_BY_STATION_SQL, False),
    ("stale", lambda s, src: J.stale_station_report(s, src),
     readings.STALE_STATIONS_SQL.format(max_silence=10800, **P), False),
    ("grid", lambda s, src: J.observations_on_forecast_grid(s, src), readings.READINGS_ON_GRID_SQL, False),
]


@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["small", "odd"])
def test_matches_sql(spark, request, sample, name, run, sql, ordered):
    src = request.getfixturevalue(sample)
    assert_same(run(spark, src), duck(src, sql), ordered=ordered)
