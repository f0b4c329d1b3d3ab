"""Trading rules tried on price history."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvane.operators import _kernels as K

#: A histogram has to exceed this to count as above zero, so that rounding buys nothing.
ABOVE = 1e-6


def _ratio(new: Column, old: Column) -> Column:
    return F.coalesce(F.try_divide(new, old), F.lit(1.0))


def equity_report(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What holding an asset in some bars and cash in the others would have earned.

    ``positions`` has one row per ``keys`` and ``bar_ts`` with ``close`` and the boolean
    ``held``, which decides about the step to the next bar. Equity starts at 1 and is a running
    product, its highest value so far a running maximum; there are no fees. A ratio with a
    zero divisor counts as 1. Gives ``bars``, ``entries`` (held bars after one that isn't, the
    last bar left out), ``strategy_return``, ``hold_return`` and ``max_drawdown``, the largest
    fall of equity below its highest value so far, as a share of that value.
    """
    w = Window.partitionBy(*keys).orderBy("bar_ts")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    before = F.coalesce(F.lag("held").over(w), F.lit(False))
    steps = positions.select(
        *keys,
        "bar_ts",
        "close",
        F.when(before, _ratio(F.col("close"), F.lag("close").over(w))).otherwise(1.0).alias("step"),
        (F.col("held") & ~before & F.lead("close").over(w).isNotNull()).alias("entry"),
    )
    equity = steps.withColumn("equity", F.product("step").over(so_far))
    fall = 1 - F.col("equity") / F.max("equity").over(so_far)
    return (
        equity.withColumn("fall", fall)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("bars"),
            F.count_if("entry").alias("entries"),
            (F.max_by("equity", "bar_ts") - 1).alias("strategy_return"),
            (_ratio(F.max_by("close", "bar_ts"), F.min_by("close", "bar_ts")) - 1).alias("hold_return"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def macd_backtest(bars: DataFrame, settings: Sequence[tuple[int, int, int]], key: str = "market") -> DataFrame:
    """Holding each market while its MACD is above the signal line, for each (fast, slow, signal).

    One row per market and setting with the columns of :func:`equity_report`. Every market and
    setting is a series of its own, so settings run beside each other; bars without a
    histogram yet are not held. ``bars`` has one row per market and time, with a close.
    """
    names = ["fast", "slow", "signal"]
    choices = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, names, strict=True)]) for s in settings])
    runs = bars.select(key, "bar_ts", "close", F.inline(choices))

    def positions(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("bar_ts")
        fast, slow, signal = (int(series[name].iloc[0]) for name in names)
        _, _, histogram = K.macd(series["close"].to_numpy(dtype=float), fast, slow, signal)
        return series.assign(held=histogram > ABOVE)

    schema = T.StructType([*runs.schema.fields, T.StructField("held", T.BooleanType())])
    return equity_report(runs.groupBy(key, *names).applyInPandas(positions, schema), [key, *names])
