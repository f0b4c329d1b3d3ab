"""Technical indicators over bars, per market.

Rows count bars, not hours: a missing hour is not filled. Moving windows
(SMA, Bollinger bands) are native window frames. Recursive indicators (EMA,
MACD, RSI, stochastic momentum) and ZigZag need each value before the next,
so they run in one grouped pandas step per market on the partitioning the
windows already use. A market's bars are bounded by its time span (about
8,800 hourly bars a year), so one market always fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvane.operators import _kernels as K
from tickvane.operators.bars import volume_direction

__all__ = [
    "RECURSIVE_COLUMNS",
    "bollinger",
    "indicator_panel",
    "last_days",
    "recursive_indicators",
    "sma",
    "volume_direction",
    "zigzag_pivots",
]

#: Columns the grouped pandas step can add, by indicator.
RECURSIVE_COLUMNS = {
    "ema": ["ema10"],
    "macd": ["macd", "macd_signal", "macd_hist"],
    "rsi": ["rsi14"],
    "smi": ["smi", "smi_signal"],
    "zigzag": ["zigzag"],
}


def _window(key: str):
    return Window.partitionBy(key).orderBy("bar_ts")


def sma(bars: DataFrame, n: int = 10, key: str = "market", field: str = "close", name: str | None = None) -> DataFrame:
    """Simple moving average of the last ``n`` bars, null until ``n`` bars exist."""
    frame = _window(key).rowsBetween(1 - n, 0)
    avg = F.avg(field).over(frame)
    full = F.count(F.col(field)).over(frame) == n
    return bars.withColumn(name or f"sma{n}", F.when(full, avg))


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0, key: str = "market") -> DataFrame:
    """Bollinger bands of the typical price (high + low + close) / 3.

    Middle band: mean of the last ``n`` typical prices; bands ``k``
    population deviations away; ``pct_b`` places the typical price between
    the bands and is null when they coincide. All null before row ``n``.
    """
    frame = _window(key).rowsBetween(1 - n, 0)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    full = F.count(tp).over(frame) == n
    mid = F.when(full, F.avg(tp).over(frame))
    sd = F.when(full, F.stddev_pop(tp).over(frame))
    out = (
        bars.withColumn("_tp", tp)
        .withColumn("bb_mid", mid)
        .withColumn("_sd", sd)
        .withColumn("bb_lower", F.col("bb_mid") - k * F.col("_sd"))
        .withColumn("bb_upper", F.col("bb_mid") + k * F.col("_sd"))
        .withColumn("pct_b", F.try_divide(F.col("_tp") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")))
    )
    return out.drop("_tp", "_sd")


def last_days(bars: DataFrame, days: int = 30, key: str = "market") -> DataFrame:
    """Bars of each market's last ``days`` UTC dates that have data.

    Counted back from the market's own newest bar, not from today; a gap in
    the data does not use up days.
    """
    w = Window.partitionBy(key).orderBy(F.to_date("bar_ts").desc())
    return bars.withColumn("_day_rank", F.dense_rank().over(w)).where(F.col("_day_rank") <= days).drop("_day_rank")


#: Parameters of the recursive indicators and their usual values.
RECURSIVE_DEFAULTS = {
    "ema": {"n": 10, "wilder": False},
    "macd": {"fast": 12, "slow": 26, "signal": 9, "percent": True},
    "rsi": {"n": 14},
    "smi": {"n": 13, "slow": 25, "fast": 2, "signal": 9},
    "zigzag": {"change": 5.0},
}


def _columns(name: str, params: dict) -> list[str]:
    """Columns an indicator adds; EMA and RSI carry their length in the name."""
    return {"ema": [f"ema{params.get('n')}"], "rsi": [f"rsi{params.get('n')}"]}.get(name, RECURSIVE_COLUMNS[name])


def _compute(pdf: pd.DataFrame, settings: dict[str, dict]) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_ts", kind="mergesort").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float)
    for name, params in settings.items():
        if name in ("smi", "zigzag"):
            high, low = pdf["high"].to_numpy(dtype=float), pdf["low"].to_numpy(dtype=float)
        if name == "ema":
            values = [K.ema(close, **params)]
        elif name == "macd":
            values = K.macd(close, **params)
        elif name == "rsi":
            values = [K.rsi(close, **params)]
        elif name == "smi":
            values = K.smi(high, low, close, **params)
        else:
            values = [K.zigzag_line(len(pdf), K.zigzag_pivots(high, low, **params))]
        for column, value in zip(_columns(name, params), values, strict=True):
            pdf[column] = value
    return pdf


def recursive_indicators(
    bars: DataFrame, which: Sequence[str] = tuple(RECURSIVE_COLUMNS), key: str = "market", **params
) -> DataFrame:
    """Adds the recursive indicators named in ``which`` in one pass per market.

    ``ema`` gives ``ema10``; ``macd`` the percent MACD (12, 26) with its
    9-bar signal and histogram; ``rsi`` Wilder's ``rsi14``; ``smi`` the
    stochastic momentum index (13, 25, 2) and its 9-bar signal; ``zigzag``
    the line through 5% swing pivots. Every other column passes through.

    Parameters (:data:`RECURSIVE_DEFAULTS`) are given by indicator, as in
    ``rsi={"n": 3}``, or directly when only one indicator is asked for, as in
    ``n=3``. Unknown ones raise an error.
    """
    which = list(which)
    if len(which) == 1 and which[0] not in params:
        params = {which[0]: params}
    settings = {w: RECURSIVE_DEFAULTS[w] | params.get(w, {}) for w in which}
    unknown = [w for w in params if w not in settings]
    unknown += [f"{w}.{p}" for w, own in settings.items() for p in own if p not in RECURSIVE_DEFAULTS[w]]
    if unknown:
        raise TypeError(f"unknown parameters: {', '.join(unknown)}")
    added = [c for w in which for c in _columns(w, settings[w])]
    schema = T.StructType(list(bars.schema.fields) + [T.StructField(c, T.DoubleType()) for c in added])
    cols = bars.columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute(pdf, settings)[cols + added]

    return bars.groupBy(key).applyInPandas(run, schema)


def zigzag_pivots(bars: DataFrame, change: float = 5.0, key: str = "market") -> DataFrame:
    """Swing pivots per market: ``(market, bar_ts, pivot)``."""
    schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("bar_ts", T.TimestampType()),
            T.StructField("pivot", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_ts", kind="mergesort").reset_index(drop=True)
        piv = K.zigzag_pivots(pdf["high"].to_numpy(dtype=float), pdf["low"].to_numpy(dtype=float), change)
        rows = sorted(piv)
        return pd.DataFrame(
            {
                key: pdf[key].iloc[rows].to_numpy() if rows else [],
                "bar_ts": pdf["bar_ts"].iloc[rows].to_numpy() if rows else [],
                "pivot": [piv[r] for r in rows],
            }
        )

    return bars.select(key, "bar_ts", "high", "low").groupBy(key).applyInPandas(run, schema)


def indicator_panel(bars: DataFrame, days: int = 30, key: str = "market") -> DataFrame:
    """The chart panel: bars with every indicator, computed on full history and
    then cut to the last ``days`` dates with data.

    Native windows come first and the grouped pandas step last, all on the
    one partitioning by market, so the panel costs a single shuffle. The date
    filter is applied after computing, so warm-up uses older bars.
    """
    base = volume_direction(bars)
    base = sma(base, 10, key)
    base = bollinger(base, 20, 2.0, key)
    ranked = base.withColumn(
        "_day_rank", F.dense_rank().over(Window.partitionBy(key).orderBy(F.to_date("bar_ts").desc()))
    )
    full = recursive_indicators(ranked, list(RECURSIVE_COLUMNS), key)
    return full.where(F.col("_day_rank") <= days).drop("_day_rank")
