"""Estimates and fitted models checked against brute-force computations on the samples."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import duck
from leadtime.jobs import analysis as J
from leadtime.plans import history, verification


def _usable(x):
    return x is not None and not math.isnan(x) and -90 <= x <= 60


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_distinct_labels_within_five_percent(spark, request, sample):
    src = request.getfixturevalue(sample)
    exact = duck(src, f"""SELECT station_id, model_name, count(DISTINCT label)
                          FROM ({history._CANDIDATES_SQL}) GROUP BY ALL""").rows
    got = {(r[0], r[1]): r[2] for r in J.approx_distinct_labels_by_station(spark, src).collect()}
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= 0.05 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values, start=1) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_percentiles_have_rank_within_one_percent(spark, request, sample):
    src = request.getfixturevalue(sample)
    rows = duck(src, "SELECT DISTINCT row_id, station_id, temperature FROM observations WHERE station_id IS NOT NULL").rows
    by_station = {}
    for _, s, t in rows:
        if _usable(t):
            by_station.setdefault(s, []).append(t)
    got = {r["station_id"]: r for r in J.approx_observation_percentiles(spark, src).collect()}
    assert set(got) == set(by_station)
    for s, values in by_station.items():
        r = got[s]
        assert r["readings"] == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, q, r[col]), (s, q)


def test_error_quantiles_have_rank_within_one_percent(spark, small):
    pairs = duck(small, verification.ROW_PAIRS_SQL).rows
    groups = {}
    for r in pairs:
        groups.setdefault((r[2], r[4]), []).append(abs(r[7]))
    got = {(r["model_name"], r["prediction_offset"]): r for r in J.approx_error_quantiles_by_lead(spark, small).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k]["pairs"] == len(values)
        assert _rank_ok(values, 0.5, got[k]["p50_abs_error"]) and _rank_ok(values, 0.9, got[k]["p90_abs_error"])


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_busiest_stations(spark, request, sample):
    src = request.getfixturevalue(sample)
    total = duck(src, "SELECT count(*) FROM forecasts").rows[0][0]
    exact = dict(duck(src, "SELECT station_id, count(*) FROM forecasts WHERE station_id IS NOT NULL GROUP BY 1").rows)
    got = {r["station_id"]: r for r in J.approx_busiest_stations(spark, src).collect()}
    for s, n in exact.items():
        if n >= 0.02 * total:
            assert s in got
        if n < 0.005 * total:
            assert s not in got
    for s, r in got.items():
        assert abs(r["est_rows"] - exact[s]) <= 0.01 * total
        assert r["est_share"] == pytest.approx(r["est_rows"] / total)


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_recursive_bias_against_loop(spark, request, sample):
    src = request.getfixturevalue(sample)
    pairs = pd.DataFrame(duck(src, verification.DAY_AHEAD_PAIRS_SQL).rows,
                         columns=["station_id", "model_name", "t", "lead", "f", "o", "error"])
    got = {(r["station_id"], r["model_name"]): r for r in J.recursive_bias_estimate(spark, src).collect()}
    assert len(got) == pairs.groupby(["station_id", "model_name"]).ngroups
    for (s, m), g in pairs.groupby(["station_id", "model_name"]):
        b, res = 0.0, []
        for e in g.sort_values("t")["error"]:
            res.append(e - b)
            b += 0.1 * (e - b)
        r = got[(s, m)]
        assert r["pairs"] == len(g)
        assert r["final_bias"] == pytest.approx(b, abs=1e-9)
        assert r["raw_mae"] == pytest.approx(g["error"].abs().mean())
        assert r["corrected_mae"] == pytest.approx(np.mean(np.abs(res)))


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_blend_weights_against_least_squares(spark, request, sample):
    src = request.getfixturevalue(sample)
    pairs = pd.DataFrame(duck(src, verification.DAY_AHEAD_PAIRS_SQL).rows,
                         columns=["station_id", "model_name", "t", "lead", "f", "o", "error"])
    wide = pairs.pivot_table(index=["station_id", "t"], columns="model_name", values="f").dropna()
    obs = pairs.groupby(["station_id", "t"])["o"].first()
    got = {r["station_id"]: r for r in J.forecast_blend_weights(spark, src).collect()}
    assert set(got) == set(wide.index.get_level_values(0))
    for s, g in wide.groupby(level=0):
        y = obs.loc[g.index].to_numpy()
        x = np.column_stack([np.ones(len(g)), g["DMI"].to_numpy(), g["VIA"].to_numpy()])
        r = got[s]
        assert r["labels"] == len(g)
        if np.linalg.matrix_rank(x) < 3:
            assert r["w_dmi"] is None and r["blend_mae"] is None
            continue
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert [r["c"], r["w_dmi"], r["w_via"]] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
        assert r["blend_mae"] == pytest.approx(np.mean(np.abs(x @ coef - y)), rel=1e-6, abs=1e-9)


def test_anomalies_flag_sentinels_and_match_exact_medians(spark, small):
    got = J.observation_anomaly_detector(spark, small).toPandas()
    raw = pd.DataFrame(duck(small, """SELECT DISTINCT row_id, station_id, time, temperature FROM observations
                                      WHERE station_id IS NOT NULL AND time IS NOT NULL""").rows,
                       columns=["row_id", "station_id", "time", "temperature"])
    assert len(got) == len(raw)
    bad = got[~got.temperature.apply(_usable)]
    assert bad.is_anomaly.all()
    raw["hour"] = (raw.time % 86400) // 3600
    ok = raw[raw.temperature.apply(_usable)]
    groups = {k: list(g.temperature) for k, g in ok.groupby(["station_id", "hour"])}
    stats = got.dropna(subset=["expected_temperature"]).groupby(["station_id", "hour_of_day"]).expected_temperature.first()
    assert set(stats.index) == set(groups)
    for k, expected in stats.items():
        assert _rank_ok(groups[k], 0.5, expected), k


def test_rain_models_that_cannot_be_fitted_keep_their_counts(spark, tiny):
    rows = J.rain_occurrence_classifier(spark, tiny, split_at=0).collect()
    assert [(r.model_name, r.train_rows, r.accuracy, r.auc) for r in rows] == [(m, 0, None, None) for m in ("DMI", "VIA")]
    assert all(r.test_rows > 0 for r in rows)
