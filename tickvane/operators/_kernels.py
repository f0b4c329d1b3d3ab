"""Per-series numeric kernels run inside grouped pandas steps.

Each takes the numbers of one series in time order and returns an array of
the same length, NaN where the value is undefined. They are private helpers of
the indicator operators and know nothing about Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def ema(y: np.ndarray, n: int, wilder: bool = False) -> np.ndarray:
    """Exponential moving average seeded with the mean of the first ``n`` values.

    Undefined until ``n`` non-null inputs have been seen; on that row it is
    their mean, afterwards ``e += a * (y - e)`` with ``a = 2/(n+1)`` (Wilder:
    ``1/n``). A null input gives a null output and leaves the average as it
    was.
    """
    out = np.full(len(y), np.nan)
    given = np.flatnonzero(~np.isnan(y))
    if len(given) >= n:
        seeded = np.append(y[given[:n]].mean(), y[given[n:]])
        alpha = 1.0 / n if wilder else 2.0 / (n + 1.0)
        out[given[n - 1 :]] = pd.Series(seeded).ewm(alpha=alpha, adjust=False).mean()
    return out


def safe_ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den, NaN where den is zero or either side is NaN."""
    out = np.full(len(num), np.nan)
    ok = (den != 0) & ~np.isnan(den) & ~np.isnan(num)
    out[ok] = num[ok] / den[ok]
    return out


def macd(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9, percent: bool = True):
    """MACD line (percent of the slow average by default), signal and histogram."""
    f = ema(close, fast)
    s = ema(close, slow)
    line = 100.0 * (safe_ratio(f, s) - 1.0) if percent else f - s
    sig = ema(line, signal)
    return line, sig, line - sig


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's relative strength index; undefined until ``n`` changes exist."""
    diff = np.empty(len(close))
    diff[:] = np.nan
    if len(close) > 1:
        diff[1:] = close[1:] - close[:-1]
    gain = np.where(np.isnan(diff), np.nan, np.maximum(diff, 0.0))
    loss = np.where(np.isnan(diff), np.nan, np.maximum(-diff, 0.0))
    up = ema(gain, n, wilder=True)
    down = ema(loss, n, wilder=True)
    return 100.0 * safe_ratio(up, up + down)


def rolling_extreme(x: np.ndarray, n: int, fn) -> np.ndarray:
    """``fn`` (max or min) over the last ``n`` rows; the row itself before row ``n``."""
    out = x.astype(float).copy()
    if len(x) >= n:
        windows = np.lib.stride_tricks.sliding_window_view(x, n)
        out[n - 1 :] = fn(windows, axis=1)
    return out


def smi(high, low, close, n: int = 13, slow: int = 25, fast: int = 2, signal: int = 9):
    """Stochastic momentum index and its signal line."""
    hh = rolling_extreme(high, n, np.max)
    ll = rolling_extreme(low, n, np.min)
    d = close - (hh + ll) / 2.0
    r = hh - ll
    num = ema(ema(d, slow), fast)
    den = ema(ema(r, slow), fast) / 2.0
    line = 100.0 * safe_ratio(num, den)
    return line, ema(line, signal)


def zigzag_pivots(high: np.ndarray, low: np.ndarray, change: float = 5.0) -> dict[int, float]:
    """Swing pivots at ``change`` percent reversals; row index (0-based) to price.

    The anchor starts at the first row's mid price and the candidate at the
    second's. Until a trend is set, a row whose high reaches the candidate
    plus ``change`` percent sets it up, else one whose low reaches the
    candidate minus ``change`` percent sets it down; that row is then handled
    by the new trend. In an uptrend the candidate follows new highs and a low
    at or below the candidate less ``change`` percent emits the anchor, makes
    the candidate the anchor and starts a downtrend from that low; a
    downtrend mirrors this. At the end the anchor, then the candidate, are
    emitted. A later pivot on the same row replaces an earlier one.
    """
    up_k = 1.0 + change / 100.0
    down_k = 1.0 - change / 100.0
    n = len(high)
    pivots: dict[int, float] = {}
    if n == 0:
        return pivots
    mid = (high + low) / 2.0
    anchor = (0, float(mid[0]))
    if n == 1:
        pivots[anchor[0]] = anchor[1]
        return pivots
    cand = (1, float(mid[1]))
    trend = 0
    hi = high.tolist()
    lo = low.tolist()
    for t in range(1, n):
        if trend == 0:
            if hi[t] >= up_k * cand[1]:
                trend = 1
            elif lo[t] <= down_k * cand[1]:
                trend = -1
            else:
                continue
        if trend == 1:
            threshold = down_k * cand[1]
            if hi[t] >= cand[1]:
                cand = (t, hi[t])
            if lo[t] <= threshold:
                pivots[anchor[0]] = anchor[1]
                anchor = cand
                cand = (t, lo[t])
                trend = -1
        else:
            threshold = up_k * cand[1]
            if lo[t] <= cand[1]:
                cand = (t, lo[t])
            if hi[t] >= threshold:
                pivots[anchor[0]] = anchor[1]
                anchor = cand
                cand = (t, hi[t])
                trend = 1
    pivots[anchor[0]] = anchor[1]
    pivots[cand[0]] = cand[1]
    return pivots


def zigzag_line(n: int, pivots: dict[int, float]) -> np.ndarray:
    """Straight segments between consecutive pivots by row number; NaN after the last."""
    out = np.full(n, np.nan)
    if not pivots:
        return out
    rows = sorted(pivots)
    vals = [pivots[r] for r in rows]
    out[rows[0]] = vals[0]
    for (a, pa), (b, pb) in zip(zip(rows, vals), zip(rows[1:], vals[1:])):
        t = np.arange(a, b + 1)
        out[a : b + 1] = pa + (pb - pa) * (t - a) / (b - a)
    return out
