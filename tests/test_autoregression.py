"""Autoregressive models of made-up series, and the forecast job against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import tables_dir
from tickvane.operators.autoregression import ar_fit, ar_forecast
from tickvane.operators.diagnostics import kpss_kernel
from tickvane.plans.history import history_bars, pages_to_chart_panel
from tickvane.plans.statistics import autoregressive_forecast


def made_up(phi: list[float], n: int, seed: int) -> list[float]:
    rng, u = np.random.default_rng(seed), [0.0] * 3
    for _ in range(n + 100):
        u.append(sum(p * u[-j - 1] for j, p in enumerate(phi)) + rng.normal())
    return [v + 50 for v in u[-n:]]


def fitted(spark, series: dict[str, list[float]]):
    rows = [(m, t, float(x)) for m, values in series.items() for t, x in enumerate(values)]
    return ar_fit(spark.createDataFrame(rows, "market string, t int, x double").repartition(3))


def test_orders_are_recovered(spark):
    """The criterion now and then takes an order too many, so most of twelve draws have to agree."""
    truth = {"one": [0.5], "three": [0.3, -0.2, -0.4]}
    series = {f"{name}-{i}": made_up(phi, 2000, i) for name, phi in truth.items() for i in range(12)}
    models = fitted(spark, series).collect()
    for name, phi in truth.items():
        right = [r for r in models if r["market"].startswith(name) and r["ar_order"] == len(phi)]
        assert len(right) >= 8
        for r in right:
            assert r["ar"] == pytest.approx(phi, abs=0.1) and r["sigma2"] == pytest.approx(1, abs=0.15)


def test_constant_straight_and_short_series(spark):
    models = fitted(spark, {"flat": [3.0] * 40, "line": list(range(40)), "short": [1.0, 2.0, 1.5] * 3})
    found = {(r["market"], r["step"]): r for r in ar_forecast(models, 3).collect()}
    assert {m for m, _ in found} == {"flat", "line"}
    assert [found["flat", h]["mean"] for h in (1, 2, 3)] == [3.0] * 3
    assert [found["line", h]["mean"] for h in (1, 2, 3)] == pytest.approx([40, 41, 42])
    assert all(r["lo95"] == r["hi95"] and r["ar_order"] == 0 for r in found.values())


def plain_forecast(x: np.ndarray) -> list[tuple] | None:
    """The same model by solving each order's equations, and forecasts by simulation of a shock."""
    d = kpss_kernel(x)["ndiffs"]
    w = np.diff(x, d)
    n, m = len(w), w.mean() if d < 2 else 0.0
    if n < 10:
        return None
    u, best = w - m, (math.inf, np.zeros(0), 0.0)
    if np.ptp(w):
        r = [(u[k:] * u[: n - k]).sum() / (u * u).sum() for k in range(6)]
        for p in range(6):
            phi = np.linalg.solve([[r[abs(i - j)] for j in range(p)] for i in range(p)], r[1 : p + 1]) if p else np.zeros(0)
            v = (u * u).mean() * (1 - phi @ r[1 : p + 1])
            k = p + (2 if d < 2 else 1)
            best = min(best, (n * math.log(v) + 2 * k * n / (n - k - 1), phi, v), key=lambda b: b[0])

    def ahead(shock: float) -> np.ndarray:
        path, phi = list(u), best[1]
        for h in range(20):
            path.append(sum(p * path[-j - 1] for j, p in enumerate(phi)) + (shock if h == 0 else 0))
        full = np.array(path) + m
        for i in range(d):
            full = np.concatenate([[np.diff(x, d - 1 - i)[0]], full]).cumsum()
        return full[-20:]

    mean = ahead(0.0)
    s = np.sqrt(best[2] * np.cumsum((ahead(1.0) - mean) ** 2))
    return [(d, len(best[1]), mean[h], mean[h] - 1.959964 * s[h], mean[h] + 1.281552 * s[h]) for h in range(20)]


def test_job_matches_a_plain_computation(spark):
    got = {(r["market"], r["step"]): r for r in autoregressive_forecast(spark, tables_dir("odd")).collect()}
    bars = history_bars(spark, tables_dir("odd")).select("market", "bar_ts", "open").toPandas()
    wanted = 0
    for market, rows in bars.sort_values("bar_ts").groupby("market"):
        for h, row in enumerate(plain_forecast(rows["open"].to_numpy()[-366:]) or [], 1):
            r = got[market, h]
            assert (r["ndiffs"], r["ar_order"]) == row[:2]
            assert (r["mean"], r["lo95"], r["hi80"]) == pytest.approx(row[2:], rel=1e-7)
            wanted += 1
    assert len(got) == wanted > 0
