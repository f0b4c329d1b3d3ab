"""Diagnostics and the drift model against reference SQL and independent NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.plans import statistics as ST

CASES = [
    (ST.acf_open, ST.ACF_OPEN_SQL, ["market", "lag"]),
    (ST.drift_model_forecast, ST.DRIFT_MODEL_FORECAST_SQL, ["market", "step"]),
    (ST.drift_model_accuracy, ST.DRIFT_MODEL_ACCURACY_SQL, ["market"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, job, sql, key, scale):
    got = job(spark, tables_dir(scale)).toPandas()
    want = duck(scale).sql(sql).df()
    assert_same(got, want, key, rel=1e-7, abs_=1e-9)


def series(scale):
    df = duck(scale).sql(
        "SELECT market, open FROM (SELECT DISTINCT market, bar_ts, open FROM bar_history) "
        "QUALIFY row_number() OVER (PARTITION BY market ORDER BY bar_ts DESC) <= 366 ORDER BY market, bar_ts"
    ).df()
    return {m: g["open"].to_numpy() for m, g in df.groupby("market")}


def acf_np(x, L):
    d = x - x.mean()
    den = d @ d
    return np.array([(d[k:] @ d[: len(d) - k]) / den for k in range(L + 1)])


def test_pacf_solves_yule_walker(spark):
    got = ST.pacf_open(spark, tables_dir("odd")).toPandas()
    for m, x in series("odd").items():
        g = got[got.market == m].sort_values("lag")
        n = len(x)
        L = min(int(math.floor(10 * math.log10(n))), n - 1)
        assert list(g.lag) == list(range(1, L + 1))
        if np.ptp(x) == 0:
            assert g.pacf.isna().all()
            continue
        r = acf_np(x, L)
        for k in range(1, L + 1):
            R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, r[1 : k + 1])
            assert math.isclose(g.pacf.iloc[k - 1], phi[-1], rel_tol=1e-7, abs_tol=1e-10)


def test_adf_against_least_squares(spark):
    from tickvane.operators.diagnostics import DF_TABLE

    got = ST.adf_test_open(spark, tables_dir("odd")).toPandas().set_index("market")
    for m, x in series("odd").items():
        n = len(x)
        k = int(np.floor((n - 1) ** (1 / 3) + 1e-9))
        row = got.loc[m]
        assert row.n == n and row.lags == k
        if np.ptp(x) == 0:
            assert pd.isna(row.statistic)
            continue
        dx = np.diff(x)
        X, y = [], []
        for t in range(k + 2, n + 1):
            X.append([1, t, x[t - 2]] + [dx[t - 2 - j] for j in range(1, k + 1)])
            y.append(dx[t - 2])
        X, y = np.array(X, float), np.array(y, float)
        beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
        s2 = res[0] / (len(y) - X.shape[1])
        se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[2, 2])
        stat = beta[2] / se
        assert math.isclose(row.statistic, stat, rel_tol=1e-6)
        sizes = [25, 50, 100, 250, 500, 100000]
        probs = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
        crit = [np.interp(n - 1, sizes, DF_TABLE[:, j]) for j in range(8)]
        p = min(max(np.interp(stat, crit, probs), 0.01), 0.99)
        assert math.isclose(row.p_value, p, rel_tol=1e-9)


def kpss_loop(y):
    N = len(y)
    e = [v - sum(y) / N for v in y] if max(y) != min(y) else [0.0] * N
    S, acc = [], 0.0
    for v in e:
        acc += v
        S.append(acc)
    l = int(3 * math.sqrt(N) / 13)
    s2 = sum(v * v for v in e) / N
    for s in range(1, l + 1):
        s2 += 2 / N * (1 - s / (l + 1)) * sum(e[t] * e[t - s] for t in range(s, N))
    return (sum(v * v for v in S) / (N * N * s2) if s2 > 0 else None), l


def test_kpss_against_loops(spark):
    got = ST.kpss_level_test(spark, tables_dir("odd")).toPandas().set_index("market")
    for m, x in series("odd").items():
        stat, lags = kpss_loop(list(x))
        row = got.loc[m]
        assert row.lags == lags
        if stat is None:
            assert pd.isna(row.statistic) and not row.reject_5pct and row.ndiffs == 0
            continue
        assert math.isclose(row.statistic, stat, rel_tol=1e-8)
        d, y = 0, list(x)
        while d < 2:
            s, _ = kpss_loop(y)
            if s is None or s <= 0.463:
                break
            d += 1
            y = list(np.diff(y))
        assert row.ndiffs == d and row.reject_5pct == (stat > 0.463)


def test_scenario_quantiles_within_tolerance(spark):
    q = ST.drift_scenario_quantiles(spark, tables_dir("odd")).toPandas()
    fc = ST.drift_model_forecast(spark, tables_dir("odd")).toPandas()
    m = q.merge(fc, on=["market", "step"])
    assert len(m) == len(q) == len(fc)
    for r in m.itertuples():
        s = math.sqrt(max((r.hi95 - r.mean) / 1.959964, 0.0) ** 2)
        for z, v in ((-1.644854, r.q05), (0.0, r.q50), (1.644854, r.q95)):
            assert abs(v - (r.mean + z * s)) <= 0.25 * s + 1e-12
        assert r.q05 <= r.q50 <= r.q95
    again = ST.drift_scenario_quantiles(spark, tables_dir("odd")).toPandas()
    assert_same(again, q, ["market", "step"], rel=0, abs_=0)
