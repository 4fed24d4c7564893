"""Laws between the queries, on the sample tables."""

from __future__ import annotations

import re

import pytest

from compare import normalise
from leadtime.plans import serving
from leadtime.sources.tables import read_forecasts, read_observations

AS_OF = 1743511980


def rows(df):
    return sorted(normalise(df.collect()), key=str)


@pytest.mark.parametrize("hours", [6, 36.25, 100, 168])
def test_next_hours_equals_range_from_now(spark, small, hours):
    fc = read_forecasts(spark, small)
    assert rows(serving.next_hours(fc, AS_OF, hours)) == rows(serving.in_range(fc, AS_OF, AS_OF, AS_OF + hours * 3600))


def test_future_half_of_around_now_is_next_day(spark, small):
    fc = read_forecasts(spark, small)
    around = serving.around_now(fc, AS_OF).collect()
    nxt = serving.next_day(fc, AS_OF).collect()
    # Per station, the future half is the tail of the around-now rows with the next-day length.
    by_station = {}
    for r in around:
        by_station.setdefault(r["station_id"], []).append(r)
    want = {}
    for r in nxt:
        want.setdefault(r["station_id"], []).append(r)
    for station, rs in want.items():
        assert normalise(by_station[station][-len(rs):]) == normalise(rs)


@pytest.mark.parametrize("first", [1743465600 + 450, 1743465600 + 449, 1743465600 + 7, 1743465600 + 899])
def test_replay_at_odd_clock_phases_matches_brute_force(spark, odd, first):
    from compare import assert_same, duck
    from leadtime.plans import history

    last = first + 30 * 3600
    got = history.this_time_tomorrow_replay(read_forecasts(spark, odd), first, last)
    assert_same(got, duck(odd, history.TOMORROW_REPLAY_SQL.format(first=first, last=last, model="DMI")))
