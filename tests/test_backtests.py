"""Backtests against plain loops over made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.operators._kernels import macd
from tickvane.operators.backtest import equity_report, macd_backtest
from tickvane.operators.forecast import drift_backtest
from tickvane.plans import backtests

START = dt.datetime(2025, 1, 1)


def bars_of(spark, series: dict[str, list[float]]):
    rows = [(m, START + dt.timedelta(hours=i), float(v)) for m, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "market string, bar_ts timestamp, close double").repartition(4)


@pytest.fixture(scope="module")
def series() -> dict[str, list[float]]:
    rng = np.random.default_rng(2)
    walk = (100 * np.exp(np.cumsum(rng.normal(0, 0.01, 300)))).tolist()
    return {
        "walk": walk,
        "stale": [*walk[:60], *[walk[59]] * 80, *walk[60:90]],
        "zero": [*walk[:50], 0.0, 0.0, *walk[50:120]],
        "one": [5.0],
        "short": [1.0, 2.0, 4.0],
    }


def test_drift_backtest_matches_a_loop_over_origins(spark, series):
    window, steps = 30, 5
    want = []
    for market, x in series.items():
        found: dict[int, list] = {}
        for i in range(window - 1, len(x)):
            d = np.diff(x[i - window + 1 : i + 1])
            for h in range(1, min(steps, len(x) - 1 - i) + 1):
                found.setdefault(h, []).append((x[i + h], x[i] + h * d.mean(), math.sqrt(h * d.var())))
        for h, scored in found.items():
            a, mean, s = np.array(scored).T
            e, given = a - mean, a != 0
            cover = [np.mean((mean - z * s <= a) & (a <= mean + z * s)) for z in (1.281552, 1.959964)]
            mape = np.mean(np.abs(100 * e[given] / a[given])) if given.any() else None
            want.append((market, h, len(a), e.mean(), math.sqrt((e * e).mean()), np.abs(e).mean(), mape, *cover))
    columns = ["market", "step", "n", "me", "rmse", "mae", "mape", "cover80", "cover95"]
    got = drift_backtest(bars_of(spark, series), window, steps, value="close").toPandas()
    assert_same(got, pd.DataFrame(want, columns=columns), ["market", "step"])


def test_unchanged_prices_are_covered(spark):
    got = drift_backtest(bars_of(spark, {"flat": [7.3] * 40}), 10, 3, value="close").toPandas()
    assert set(got["cover80"]) == {1.0} and set(got["rmse"]) == {0.0}


def test_macd_backtest_matches_a_loop(spark, series):
    settings = [(3, 6, 4), (12, 26, 9)]
    want = []
    for market, c in series.items():
        for setting in settings:
            held = macd(np.array(c), *setting)[2] > 1e-6
            equity, best, fall, entries = 1.0, 1.0, 0.0, 0
            for t in range(len(c) - 1):
                entries += bool(held[t] and (t == 0 or not held[t - 1]))
                equity *= c[t + 1] / c[t] if held[t] and c[t] else 1.0
                best = max(best, equity)
                fall = max(fall, 1 - equity / best)
            want.append((market, *setting, len(c), entries, equity - 1, c[-1] / c[0] - 1, fall))
    columns = ["market", "fast", "slow", "signal", "bars", "entries", "strategy_return", "hold_return", "max_drawdown"]
    got = macd_backtest(bars_of(spark, series), settings).toPandas()
    assert_same(got, pd.DataFrame(want, columns=columns), ["market", "fast", "slow", "signal"])


def test_equity_of_known_positions(spark):
    closes, held = [10, 20, 10, 5, 10, 40], [True, True, False, False, True, True]
    rows = [("m", START + dt.timedelta(hours=i), float(c), h) for i, (c, h) in enumerate(zip(closes, held, strict=True))]
    found = equity_report(spark.createDataFrame(rows, "market string, bar_ts timestamp, close double, held boolean"), ["market"])
    row = found.first()
    assert (row["bars"], row["entries"]) == (6, 2)
    assert row["strategy_return"] == pytest.approx(3.0)
    assert row["hold_return"] == pytest.approx(3.0)
    assert row["max_drawdown"] == pytest.approx(0.5)


def test_forecast_backtest_matches_sql(spark):
    got = backtests.drift_forecast_backtest(spark, tables_dir("odd")).toPandas()
    want = duck("odd").sql(backtests.DRIFT_FORECAST_BACKTEST_SQL).df()
    assert_same(got, want, ["market", "step"], rel=1e-7)
