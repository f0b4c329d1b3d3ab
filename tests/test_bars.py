"""Bars from the trade feed against reference SQL, and hand-checked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.operators.bars import ohlcv
from tickvane.plans import bars as plans

KEY = ["venue", "symbol", "bar_ts"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_ohlcv_matches_sql(spark, scale):
    got = plans.hourly_ohlcv(spark, tables_dir(scale)).toPandas()
    want = duck(scale).sql(plans.HOURLY_OHLCV_SQL).df()
    assert_same(got, want, KEY)
    assert (got["low"] <= got[["open", "close"]].min(axis=1)).all()
    assert (got["high"] >= got[["open", "close"]].max(axis=1)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vwap_hourly_matches_sql(spark, scale):
    got = plans.vwap_hourly(spark, tables_dir(scale)).toPandas()
    assert_same(got, duck(scale).sql(plans.VWAP_HOURLY_SQL).df(), KEY, rel=1e-9)


def test_ohlcv_intervals_matches_sql(spark):
    got = plans.ohlcv_intervals(spark, tables_dir("odd")).toPandas()
    want = duck("odd").sql(plans.OHLCV_INTERVALS_SQL).df()
    assert_same(got, want, ["width_s", *KEY], rel=1e-9, abs_=2e-6)
    hourly = plans.hourly_ohlcv(spark, tables_dir("odd")).toPandas()
    assert_same(got[got.width_s == 3600].drop(columns="width_s"), hourly, KEY, abs_=2e-6)


# The twenty trades of the original bar job's test (epoch seconds, price, amount).
TWENTY = [
    (1313331280, 10.4, 0.779), (1313334917, 10.4, 0.101), (1313334917, 10.4, 0.316),
    (1313340309, 10.5, 1.8), (1313340309, 10.5, 0.15), (1313340895, 10.5, 2.11),
    (1313340895, 10.5, 4.89), (1313341133, 10.5, 0.43), (1313341218, 10.5, 1.04),
    (1313341475, 10.5, 2.78838), (1313341475, 10.5, 0.5), (1313341717, 11.0, 1.2248),
    (1313341814, 10.9, 0.585827), (1313341877, 11.0, 0.438), (1313347394, 10.0, 0.2),
    (1313379090, 11.0, 0.16), (1313380187, 10.0, 0.643451), (1313380320, 10.0, 2.0),
    (1313380522, 10.0, 0.435), (1313382686, 10.0, 2.28356),
]


def test_twenty_trades_give_seven_bars(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("X", i, s, p, a) for i, (s, p, a) in enumerate(TWENTY)],
        "symbol string, seq long, sec long, price double, amount double",
    ).withColumn("ts", F.timestamp_seconds("sec"))
    assert df.count() == 20
    assert df.where("sec BETWEEN 1313331280 AND 1313340309").count() == 5
    rows = ohlcv(df, keys=("symbol",), order=("ts", "seq")).orderBy("bar_ts").collect()
    got = [(r.bar_ts, r.open, r.high, r.low, r.close, r.volume) for r in rows]
    def h(d, hh):
        return dt.datetime(2011, 8, d, hh)

    assert got == [
        (h(14, 14), 10.4, 10.4, 10.4, 10.4, 0.779),
        (h(14, 15), 10.4, 10.4, 10.4, 10.4, 0.417),
        (h(14, 16), 10.5, 10.5, 10.5, 10.5, 9.38),
        (h(14, 17), 10.5, 11.0, 10.5, 11.0, 6.577007),
        (h(14, 18), 10.0, 10.0, 10.0, 10.0, 0.2),
        (h(15, 3), 11.0, 11.0, 10.0, 10.0, 3.238451),
        (h(15, 4), 10.0, 10.0, 10.0, 10.0, 2.28356),
    ]


def test_ties_on_time_break_by_sequence_under_any_partitioning(spark):
    from pyspark.sql import functions as F

    rows = [("X", 5, 100, 2.0), ("X", 3, 100, 1.0), ("X", 9, 100, 3.0), ("X", 1, 3600, 7.0)]
    df = spark.createDataFrame(rows, "symbol string, seq long, sec long, price double").withColumn(
        "ts", F.timestamp_seconds("sec")
    ).withColumn("amount", F.lit(None).cast("double"))
    for n in (1, 3, 7):
        out = ohlcv(df.repartition(n), keys=("symbol",), order=("ts", "seq")).orderBy("bar_ts").collect()
        assert [(r.open, r.close, r.volume) for r in out] == [(1.0, 3.0, None), (7.0, 7.0, None)]


def test_widths_that_do_not_nest_match_direct_bars(spark):
    import os

    from tickvane.operators.bars import ohlcv_widths
    from tickvane.sources.trades import dedup_trades

    ticks = spark.read.parquet(os.path.join(tables_dir("odd"), "trade_ticks.parquet")).select(
        "trade_id", "venue", "symbol", "ts", "price", "amount"
    )
    trades = dedup_trades(ticks.where("price IS NOT NULL"))
    multi = ohlcv_widths(trades, (60, 90, 3600)).toPandas()
    for w in (60, 90, 3600):
        direct = ohlcv(trades, width_seconds=w).toPandas()
        assert_same(multi[multi.width_s == w].drop(columns="width_s"), direct, KEY, abs_=2e-6)
