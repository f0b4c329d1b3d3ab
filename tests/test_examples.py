"""Worked examples: late trades in a stream, edge cases, and spot values on events."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tests.conftest import tables_dir


def test_late_trades_amend_open_bars_and_are_dropped_after(spark, scratch_dir):
    import datetime as dt

    from tickvane.streaming.bars import run_bar_stream

    schema = "trade_id long, venue string, symbol string, ts timestamp, price double, amount double, recv_at timestamp"
    root = os.path.join(scratch_dir, "late")
    base = dt.datetime(2024, 1, 1)

    def at(h, m):
        return base + dt.timedelta(hours=h, minutes=m)

    files = [
        [(1, at(0, 10), 10.0), (2, at(0, 50), 12.0)],
        [(3, at(0, 5), 9.0), (4, at(1, 20), 11.0)],
        [(5, at(0, 30), 99.0), (6, at(2, 20), 13.0)],
    ]
    seen = []
    for rows in files:
        # Each file arrives when its newest trade happened.
        arrived = max(t for _, t, _ in rows)
        df = spark.createDataFrame([(i, "v", "X", t, p, 1.0, arrived) for i, t, p in rows], schema)
        df.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run_bar_stream(spark, f"{root}/landing", df.schema, f"{root}/bars", f"{root}/ckpt")
        out = spark.read.parquet(f"{root}/bars").orderBy("bar_ts").collect()
        seen.append([(r.bar_ts.hour, r.open, r.high, r.low, r.close, r.volume) for r in out])
    assert seen[0] == []
    assert seen[1] == [(0, 9.0, 12.0, 9.0, 12.0, 3.0)]
    assert seen[2] == [(0, 9.0, 12.0, 9.0, 12.0, 3.0), (1, 11.0, 11.0, 11.0, 11.0, 1.0)]


def test_empty_and_short_inputs(spark):
    from pyspark.sql import functions as F

    from tickvane.operators import indicators as ind
    from tickvane.operators.bars import ohlcv

    empty = spark.createDataFrame([], "venue string, symbol string, trade_id long, ts timestamp, price double, amount double")
    assert ohlcv(empty).count() == 0
    # Made-up bars: five bars, shorter than every warm-up but the SMA's 3.
    bars = spark.range(5).select(
        F.lit("M").alias("market"),
        F.timestamp_seconds(F.col("id") * 3600).alias("bar_ts"),
        F.lit(10.0).alias("open"),
        F.lit(10.0).alias("high"),
        F.lit(10.0).alias("low"),
        F.lit(10.0).alias("close"),
        F.lit(1.0).alias("volume"),
    )
    out = ind.recursive_indicators(ind.bollinger(ind.sma(bars, 3), 20), ["ema", "macd", "rsi", "smi", "zigzag"]).orderBy("bar_ts").collect()
    assert [r.sma3 for r in out] == [None, None, 10.0, 10.0, 10.0]
    for r in out:
        assert r.ema10 is None and r.macd is None and r.rsi14 is None and r.smi is None and r.bb_mid is None


def test_constant_series_gives_null_statistics(spark):
    from pyspark.sql import functions as F

    from tickvane.operators import diagnostics as D
    from tickvane.operators import forecast as FC
    from tickvane.operators import indicators as ind

    bars = spark.range(40).select(
        F.lit("M").alias("market"),
        F.timestamp_seconds(F.col("id") * 3600).alias("bar_ts"),
        F.lit(0.1).alias("open"),
        F.lit(0.1).alias("high"),
        F.lit(0.1).alias("low"),
        F.lit(0.1).alias("close"),
    )
    bb = ind.bollinger(bars).where("bb_mid IS NOT NULL").collect()
    assert bb and all(r.pct_b is None for r in bb)
    vals = D.newest_values(bars, 366)
    assert all(r.acf is None for r in D.acf(vals).collect())
    k = D.kpss_test(vals).first()
    assert k.statistic is None and k.ndiffs == 0 and not k.reject_5pct
    assert D.adf_test(vals).first().statistic is None
    acc = FC.drift_accuracy(vals).first()
    assert acc.mase is None and acc.acf1 is None and acc.rmse == 0.0
    fc = FC.drift_forecast(FC.drift_fit(vals)).collect()
    assert all(r.lo95 == r.hi95 == r.mean for r in fc)


@pytest.fixture(scope="module")
def event_opens(spark):
    from tickvane.operators.bars import distinct_bars
    from tickvane.plans.trades import events_hourly_bars

    bars = events_hourly_bars(spark, tables_dir("sf0.01")).withColumnRenamed("symbol", "market")
    return distinct_bars(bars.select("market", "bar_ts", "open", "high", "low", "close", "volume"))


def test_identical_trades_with_different_ids_both_count(spark):
    from pyspark.sql import functions as F

    from tickvane.operators.bars import ohlcv
    from tickvane.sources.trades import dedup_trades

    rows = [(1, "v", "X", 3600, 10.0, 1.0), (2, "v", "X", 3600, 10.0, 1.0), (2, "v", "X", 3600, 10.0, 1.0)]
    df = spark.createDataFrame(rows, "trade_id long, venue string, symbol string, s long, price double, amount double")
    df = df.withColumn("ts", F.timestamp_seconds("s")).drop("s")
    bar = ohlcv(dedup_trades(df)).first()
    assert bar.volume == 2.0 and bar.bar_ts.hour == 1
    assert np.isclose(bar.open, 10.0)
