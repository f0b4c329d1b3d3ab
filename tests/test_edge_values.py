"""Values at the edges: odd numbers and times, flat series, late fetches, interrupted writes."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvane.functions import pages as P
from tickvane.operators import bars as B
from tickvane.operators.diagnostics import acf, pacf
from tickvane.operators.indicators import recursive_indicators
from tickvane.session import new_output_dir
from tickvane.sources import bar_store
from tickvane.sources.backfill import backfill_pages
from tickvane.sources.trade_csv import parse_trade_lines

START = dt.datetime(2025, 1, 6)


def test_lines_end_once_and_far_times_make_bars(spark):
    # Made-up lines: one carriage return too many, and a time in milliseconds.
    lines = [("k-AB-trades-1.csv", i, t) for i, t in enumerate(["5,10,1\r", "5,10,1\r\r", "1736121600000,10,1"])]
    good, bad = parse_trade_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r.line_no for r in bad.collect()] == [1]
    bars = B.ohlcv(good, order=("ts", "file_name", "line_no")).select("open", "volume")
    assert sorted(map(tuple, bars.collect())) == [(10.0, 1.0), (10.0, 1.0)]


def test_widths_that_do_not_divide_a_day(spark):
    trades = spark.range(96).select(
        F.lit("v").alias("venue"),
        F.lit("s").alias("symbol"),
        F.col("id").alias("trade_id"),
        F.timestamp_seconds(F.lit(1736121600) + F.col("id") * 1800).alias("ts"),
        (F.col("id") % 7).cast("double").alias("price"),
        F.lit(1.0).alias("amount"),
    )
    both = B.ohlcv_widths(trades, [3600, 25200]).where("width_s = 25200").drop("width_s")
    direct = B.ohlcv(trades, width_seconds=25200).select(both.columns)
    assert both.exceptAll(direct).count() == direct.exceptAll(both).count() == 0


def test_only_numbers_become_numbers(spark):
    body = json.dumps([["NaN", "10.5d", True], ["1.5", 2, "1e3"]])
    row = spark.createDataFrame([(body,)], "b string").select(F.explode(F.from_json("b", "array<string>")).alias("e"))
    e = F.try_parse_json("e")
    got = row.select(*[P.element_double(e, i).alias(f"x{i}") for i in range(3)]).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (1.5, 2.0, 1000.0)]


def test_lags_follow_the_series(spark):
    rng = np.random.default_rng(0)
    values = spark.createDataFrame(
        [("m", i + 1, float(x)) for i, x in enumerate(rng.normal(size=2000))], "market string, t int, x double"
    )
    found = acf(values)
    assert sorted(r.lag for r in found.collect()) == list(range(34))
    assert pacf(found).count() == 33


def test_indicator_parameters(spark):
    closes = [10.0, 11.0, 10.5, 10.0, 12.0, 11.0]
    rows = [("m", START + dt.timedelta(hours=i), c) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "market string, bar_ts timestamp, close double")
    got = [r.rsi3 for r in recursive_indicators(bars, ["rsi"], n=3).orderBy("bar_ts").collect()]
    up, down = 1 / 3, 1 / 3
    expected = [100 * up / (up + down)]
    for change in (2.0, -1.0):
        up, down = up + (max(change, 0) - up) / 3, down + (max(-change, 0) - down) / 3
        expected.append(100 * up / (up + down))
    assert got[3:] == pytest.approx(expected)
    with pytest.raises(TypeError):
        recursive_indicators(bars, ["rsi"], length=3)


def test_bars_survive_an_interrupted_merge(spark, monkeypatch):
    root = new_output_dir(spark, "merge")
    rows = [(i, "v", "s", START + dt.timedelta(minutes=i), 1.0 + i, 1.0) for i in range(90)]
    trades = spark.createDataFrame(rows, "trade_id long, venue string, symbol string, ts timestamp, price double, amount double")
    write, calls = bar_store.write_partitioned, []

    def fail_second(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made-up failure")
        write(*args, **kwargs)

    monkeypatch.setattr(bar_store, "write_partitioned", fail_second)
    with pytest.raises(OSError):
        bar_store.merge_delivery(spark, trades, f"{root}/trades", f"{root}/bars")
    assert bar_store.merge_delivery(spark, trades, f"{root}/trades", f"{root}/bars") == 90
    assert bar_store.merge_delivery(spark, trades, f"{root}/trades", f"{root}/bars") == 0
    bars = bar_store.read_bars(spark, f"{root}/bars").orderBy("bar_ts").collect()
    assert [(r.open, r.close, r.volume) for r in bars] == [(1.0, 60.0, 60.0), (61.0, 90.0, 30.0)]


def test_backfill_outlives_a_timeout(spark):
    def fetch(venue: str, symbol: str, since: int) -> str:
        if since == 0 and not hasattr(fetch, symbol):
            setattr(fetch, symbol, True)
            raise TimeoutError("made-up timeout")
        trades = [["1", "1", 1, "b", "l", ""]] if since < 2 else []
        return json.dumps({"error": [], "result": {symbol: trades, "last": str(min(since + 1, 2))}})

    chains = spark.range(40).select(F.lit("v").alias("venue"), F.concat(F.lit("S"), "id").alias("symbol"), F.lit(0).cast("long").alias("since"))
    found = backfill_pages(chains, fetch, backoff_s=0, delay_s=0).withColumn("task", F.spark_partition_id())
    rows = found.collect()
    assert len(rows) == 160 and len({r.task for r in rows}) > 1
