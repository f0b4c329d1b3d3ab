"""Jobs over imported bar history, against reference SQL and plain-Python definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.operators import _kernels as K
from tickvane.plans import history as H

SCALE = "odd"
KEY = ["market", "bar_ts"]

SQL_CASES = [
    (H.bar_history_clean, H.BAR_HISTORY_CLEAN_SQL, KEY),
    (H.open_price_vectors, H.OPEN_PRICE_VECTORS_SQL, ["market"]),
    (H.tail_open_prices, H.TAIL_OPEN_PRICES_SQL, ["market", "k"]),
    (H.last_30_days_bars, H.LAST_30_DAYS_BARS_SQL, KEY),
    (H.volume_direction, H.VOLUME_DIRECTION_SQL, KEY),
    (H.sma_close, H.SMA_CLOSE_SQL, KEY),
    (H.bollinger_bands, H.BOLLINGER_BANDS_SQL, KEY),
    (H.plain_bar_export, H.PLAIN_BAR_EXPORT_SQL, ["market", "date"]),
    (H.ema_close, H.EMA_CLOSE_SQL, KEY),
    (H.bar_gaps, H.BAR_GAPS_SQL, ["market", "gap_start"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_history_jobs_match_sql(spark, job, sql, key):
    got = job(spark, tables_dir(SCALE)).toPandas()
    want = duck(SCALE).sql(sql).df()
    assert_same(got, want, key, rel=1e-9, abs_=1e-9)


# Plain-Python statements of the recursive indicators, written from their
# definitions independently of the library kernels.
def ref_ema(ys, n):
    out, seen, e = [], [], None
    for y in ys:
        if y is None or (isinstance(y, float) and math.isnan(y)):
            out.append(None)
            continue
        if e is None:
            seen.append(y)
            if len(seen) == n:
                e = sum(seen) / n
                out.append(e)
            else:
                out.append(None)
        else:
            e = e + 2.0 / (n + 1) * (y - e)
            out.append(e)
    return out


def ref_rsi(closes, n):
    gains = [None] + [max(b - a, 0.0) for a, b in zip(closes, closes[1:])]
    losses = [None] + [max(a - b, 0.0) for a, b in zip(closes, closes[1:])]

    def wilder(xs):
        out, seen, e = [], [], None
        for x in xs:
            if x is None:
                out.append(None)
                continue
            if e is None:
                seen.append(x)
                e = sum(seen) / n if len(seen) == n else None
                out.append(e)
            else:
                e = e + (x - e) / n
                out.append(e)
        return out

    u, d = wilder(gains), wilder(losses)
    return [None if a is None or (a + b) == 0 else 100 * a / (a + b) for a, b in zip(u, d)]


def test_small_series_examples():
    close = np.array([10, 11, 12, 11, 13, 12], dtype=float)
    assert np.allclose(K.ema(close, 3)[2:], [11.0, 11.0, 12.0, 12.0])
    assert np.isnan(K.ema(close, 3)[:2]).all()
    assert math.isclose(K.rsi(close[:4], 3)[3], 66.666667, rel_tol=1e-6)
    line, _, _ = K.macd(close[:3], 2, 3, 9)
    assert math.isclose(line[2], 4.545455, rel_tol=1e-6)


def test_recursive_indicators_match_definitions(spark):
    got = H.macd_percent(spark, tables_dir(SCALE)).toPandas()
    ema = H.ema_close(spark, tables_dir(SCALE)).toPandas()
    rsi = H.rsi_wilder(spark, tables_dir(SCALE)).toPandas()
    bars = duck(SCALE).sql(
        "SELECT DISTINCT market, timezone('UTC', bar_ts) AS bar_ts, close FROM bar_history ORDER BY market, bar_ts"
    ).df()
    for m, g in bars.groupby("market"):
        closes = g["close"].tolist()
        e12, e26 = ref_ema(closes, 12), ref_ema(closes, 26)
        line = [None if a is None or b is None or b == 0 else 100 * (a / b - 1) for a, b in zip(e12, e26)]
        sig = ref_ema(line, 9)
        mine = got[got.market == m].sort_values("bar_ts")
        _close_lists(mine["macd"].tolist(), line)
        _close_lists(mine["macd_signal"].tolist(), sig)
        _close_lists(ema[ema.market == m].sort_values("bar_ts")["ema10"].tolist(), ref_ema(closes, 10))
        r = rsi[rsi.market == m].sort_values("bar_ts")["rsi14"].tolist()
        _close_lists(r, ref_rsi(closes, 14))
        assert all(v is None or (isinstance(v, float) and math.isnan(v)) or 0 <= v <= 100 for v in r)


def _close_lists(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        xn = x is None or (isinstance(x, float) and math.isnan(x))
        yn = y is None or (isinstance(y, float) and math.isnan(y))
        assert xn == yn, (x, y)
        if not xn:
            assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (x, y)


def test_zigzag_extends_and_reverses_on_one_bar():
    # Row 3 makes a new high and, on the same bar, a low 5% under it.
    high = np.array([10.0, 10.0, 11.0, 12.0, 12.0])
    low = np.array([10.0, 10.0, 10.9, 11.0, 11.9])
    piv = K.zigzag_pivots(high, low, 5.0)
    assert piv[0] == 10.0
    line = K.zigzag_line(5, piv)
    rows = sorted(piv)
    assert not np.isnan(line[rows[0]: rows[-1] + 1]).any()
    assert np.isnan(line[rows[-1] + 1:]).all()


def test_zigzag_line_interpolates_pivots(spark):
    piv = H.zigzag_pivots(spark, tables_dir(SCALE)).toPandas()
    line = H.zigzag_line(spark, tables_dir(SCALE)).toPandas()
    assert not piv.duplicated(["market", "bar_ts"]).any()
    merged = line.merge(piv, on=["market", "bar_ts"], how="inner")
    assert len(merged) == len(piv)
    assert np.allclose(merged["zigzag"], merged["pivot"])
    for m, g in line.groupby("market"):
        g = g.sort_values("bar_ts").reset_index(drop=True)
        p = piv[piv.market == m].sort_values("bar_ts")
        last = g.index[g.bar_ts == p.bar_ts.max()][0]
        assert g.loc[last + 1:, "zigzag"].isna().all()


def test_panel_equals_single_indicators(spark):
    panel = H.indicator_panel_30d(spark, tables_dir(SCALE)).toPandas()
    last30 = H.last_30_days_bars(spark, tables_dir(SCALE)).toPandas()
    assert len(panel) == len(last30)
    for job, cols in [
        (H.sma_close, ["sma10"]),
        (H.stochastic_momentum, ["smi", "smi_signal"]),
        (H.bollinger_bands, ["bb_lower", "bb_mid", "bb_upper", "pct_b"]),
        (H.zigzag_line, ["zigzag"]),
        (H.rsi_wilder, ["rsi14"]),
    ]:
        one = job(spark, tables_dir(SCALE)).toPandas()
        m = panel[KEY + cols].merge(one[KEY + cols], on=KEY, suffixes=("", "_one"))
        assert len(m) == len(panel)
        for c in cols:
            a, b = m[c].to_numpy(dtype=float), m[c + "_one"].to_numpy(dtype=float)
            assert np.array_equal(np.isnan(a), np.isnan(b))
            assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)])
    assert pd.Series(panel["direction"]).isin(["up", "down"]).all()


def test_overlay_vector_register_and_merge(spark):
    from pyspark.sql import functions as F

    from tickvane.operators.series import overlay, series_vector
    from tickvane.session import register
    from tickvane.sources.trades import merge_trades

    bars = H.history_bars(spark, tables_dir(SCALE))
    sma = H.sma_close(spark, tables_dir(SCALE)).select("market", "bar_ts", "sma10")
    assert overlay(bars, sma).count() == bars.count()
    vec = series_vector(bars).collect()
    assert all(len(r.vector) == r.n for r in vec)
    register(bars, "history")
    assert spark.sql("SELECT count(1) AS c FROM history").first().c == bars.count()
    t = bars.select(F.col("market").alias("symbol"), F.unix_seconds("bar_ts").alias("seq"), "open")
    assert merge_trades(t, t).count() == t.count()


def ref_pivots(highs, lows):
    # ZigZag pivots written step by step from the definition.
    n = len(highs)
    mid = [(h + lo) / 2 for h, lo in zip(highs, lows)]
    out = {}
    A = (0, mid[0])
    C = (1, mid[1]) if n > 1 else None
    trend = None
    for t in range(1, n):
        h, lo = highs[t], lows[t]
        if trend is None:
            if h >= 1.05 * C[1]:
                trend = "up"
            elif lo <= 0.95 * C[1]:
                trend = "down"
            else:
                continue
        if trend == "up":
            T = 0.95 * C[1]
            if h >= C[1]:
                C = (t, h)
            if lo <= T:
                out[A[0]] = A[1]
                A, C, trend = C, (t, lo), "down"
        else:
            T = 1.05 * C[1]
            if lo <= C[1]:
                C = (t, lo)
            if h >= T:
                out[A[0]] = A[1]
                A, C, trend = C, (t, h), "up"
    out[A[0]] = A[1]
    if C is not None:
        out[C[0]] = C[1]
    return out


def test_zigzag_pivots_match_definition(spark):
    got = H.zigzag_pivots(spark, tables_dir(SCALE)).toPandas()
    bars = duck(SCALE).sql(
        "SELECT DISTINCT market, timezone('UTC', bar_ts) AS bar_ts, high, low FROM bar_history ORDER BY market, bar_ts"
    ).df()
    for m, g in bars.groupby("market"):
        g = g.reset_index(drop=True)
        want = ref_pivots(g.high.tolist(), g.low.tolist())
        mine = got[got.market == m].sort_values("bar_ts")
        assert [pd.Timestamp(t) for t in mine.bar_ts] == [pd.Timestamp(g.bar_ts[i]) for i in sorted(want)]
        assert np.allclose(mine["pivot"].to_numpy(), [want[i] for i in sorted(want)])


def test_smi_matches_definition(spark):
    got = H.stochastic_momentum(spark, tables_dir(SCALE)).toPandas()
    bars = duck(SCALE).sql(
        "SELECT DISTINCT market, timezone('UTC', bar_ts) AS bar_ts, high, low, close FROM bar_history ORDER BY market, bar_ts"
    ).df()
    for m, g in bars.groupby("market"):
        hi, lo, cl = g.high.tolist(), g.low.tolist(), g.close.tolist()
        hh = [max(hi[max(0, t - 12): t + 1]) if t >= 12 else hi[t] for t in range(len(hi))]
        ll = [min(lo[max(0, t - 12): t + 1]) if t >= 12 else lo[t] for t in range(len(lo))]
        d = [c - (a + b) / 2 for c, a, b in zip(cl, hh, ll)]
        r = [a - b for a, b in zip(hh, ll)]
        num = ref_ema(ref_ema(d, 25), 2)
        den = ref_ema(ref_ema(r, 25), 2)
        smi = [None if a is None or b is None or b == 0 else 100 * a / (b / 2) for a, b in zip(num, den)]
        mine = got[got.market == m].sort_values("bar_ts")
        _close_lists(mine.smi.tolist(), smi)
        _close_lists(mine.smi_signal.tolist(), ref_ema(smi, 9))
