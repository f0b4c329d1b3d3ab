"""Forecasts of many series by autoregressive models whose order the data choose.

All orders come from one recursion over a series' first few autocorrelations, which gives each
order's coefficients and innovation variance in closed form, so there is no search to converge.
Models are a table; forecasts need nothing but that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickvane.operators.diagnostics import kpss_kernel
from tickvane.operators.forecast import Z80, Z95

#: ``ar`` and ``recent`` hold the newest first; ``recent`` are the last values less ``center``,
#: ``levels`` the last value of the series and of each difference but the final one.
MODEL_FIELDS = (
    "n int, ndiffs int, ar_order int, ar array<double>, center double, sigma2 double,"
    " recent array<double>, levels array<double>"
)


def autoregressions(u: np.ndarray, most: int) -> list[tuple[np.ndarray, float]]:
    """Coefficients and innovation variance of the orders 0 to ``most``, by their autocorrelations."""
    power = float(u @ u)
    r = np.array([float(u[k:] @ u[: len(u) - k]) / power for k in range(most + 1)])
    phi, variance = np.zeros(0), power / len(u)
    found = [(phi, variance)]
    for k in range(1, most + 1):
        known = 1.0 - phi @ r[1:k]
        last = (r[k] - phi @ r[k - 1 : 0 : -1]) / known
        phi = np.append(phi - last * phi[::-1], last)
        found.append((phi, power / len(u) * (1.0 - float(phi @ r[1 : k + 1]))))
    return found


def _model(x: np.ndarray, most: int) -> dict | None:
    ndiffs = kpss_kernel(x)["ndiffs"]
    w, levels = x, []
    for _ in range(ndiffs):
        levels.append(float(w[-1]))
        w = np.diff(w)
    n = len(w)
    if n < 2 * most or n == 0:
        return None
    center = float(w.mean()) if ndiffs < 2 else 0.0
    u, phi, variance = w - center, np.zeros(0), 0.0
    if np.ptp(w) > 0:
        extra = 2 if ndiffs < 2 else 1

        def score(order: int, variance: float) -> float:
            k = order + extra
            return n * np.log(variance) + 2 * k * n / (n - k - 1) if variance > 0 else -np.inf

        orders = autoregressions(u, most)
        phi, variance = min(enumerate(orders), key=lambda o: score(o[0], o[1][1]))[1]
    recent = u[::-1][: len(phi)]
    return {
        "n": len(x), "ndiffs": ndiffs, "ar_order": len(phi), "ar": phi.tolist(), "center": center,
        "sigma2": max(variance, 0.0), "recent": recent.tolist(), "levels": levels,
    }


def ar_fit(values: DataFrame, most: int = 5, key: str = "market") -> DataFrame:
    """One model per market for the series ``x`` in the order of ``t``.

    A series is differenced as often as the KPSS level test calls for, at most twice. Of the
    orders 0 to ``most``, the one with the least corrected information criterion is kept. A
    constant series has order 0 and no variance. Series with fewer than twice ``most`` values
    after differencing give no model.
    """
    schema = T.StructType([values.schema[key], *T.StructType.fromDDL(MODEL_FIELDS).fields])

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        found = _model(series.sort_values("t")["x"].to_numpy(dtype=float), most)
        rows = [{key: series[key].iloc[0], **found}] if found else []
        return pd.DataFrame(rows, columns=schema.names)

    return values.select(key, "t", "x").groupBy(key).applyInPandas(fit, schema)


def _continued(model, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Means of the next ``h`` values, and the deviation of each one's error."""
    phi = np.asarray(model.ar, dtype=float)
    past, shock = list(model.recent), [1.0]
    ahead = []
    for step in range(h):
        ahead.append(float(phi @ np.array(past[: len(phi)])) if len(phi) else 0.0)
        past.insert(0, ahead[-1])
        before = np.array(shock[::-1][: len(phi)])
        shock.append(float(phi[: len(before)] @ before))
    mean, effect = np.array(ahead) + model.center, np.array(shock[:h])
    for level in reversed(list(model.levels)):
        mean, effect = level + np.cumsum(mean), np.cumsum(effect)
    return mean, np.sqrt(model.sigma2 * np.cumsum(effect**2))


def ar_forecast(models: DataFrame, h: int = 20, key: str = "market") -> DataFrame:
    """Point forecasts and 80% and 95% intervals of the next ``h`` values of each model's series."""
    names = ["mean", "lo80", "hi80", "lo95", "hi95"]
    integers = [T.StructField(n, T.IntegerType()) for n in ("step", "ndiffs", "ar_order")]
    schema = T.StructType([models.schema[key], *integers, *[T.StructField(n, T.DoubleType()) for n in names]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model in batch.itertuples(index=False):
                mean, s = _continued(model, h)
                bounds = [mean, mean - Z80 * s, mean + Z80 * s, mean - Z95 * s, mean + Z95 * s]
                rows = {key: getattr(model, key), "step": np.arange(1, h + 1), "ndiffs": model.ndiffs}
                yield pd.DataFrame(rows | {"ar_order": model.ar_order} | dict(zip(names, bounds, strict=True)))

    return models.select(key, "ndiffs", "ar_order", "ar", "center", "sigma2", "recent", "levels").mapInPandas(run, schema)
