"""Trades are spread over tasks by their number, so memory per task does not grow with the feed."""

from __future__ import annotations

import re
import tempfile

import pytest

from tickvane.plans import bars
from tickvane.sources import trades


@pytest.fixture(scope="module")
def feed(spark, scratch_dir):
    """2,000 deliveries of 1,000 trades."""
    folder = tempfile.mkdtemp(dir=scratch_dir)
    spark.sql(
        "SELECT id % 1000 AS trade_id, 'v' AS venue, 'A' AS symbol, timestamp_seconds(id % 1000 * 600) AS ts, "
        "CAST(id % 1000 AS DOUBLE) AS price, 1.0D AS amount FROM range(2000)"
    ).write.parquet(f"{folder}/trade_ticks.parquet")
    return folder


def _tasks_by_trade(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return re.findall(r"hashpartitioning\(trade_id#\d+L?, (\d+)\)", capsys.readouterr().out)


def test_hourly_bars(spark, feed, monkeypatch, capsys):
    monkeypatch.setattr(trades, "TASK_TRADES", 100)
    got = bars.hourly_ohlcv(spark, feed)
    assert _tasks_by_trade(got, capsys) == ["20"]
    assert got.selectExpr("sum(volume)").first()[0] == 1000


def test_weighted_prices(spark, feed, monkeypatch, capsys):
    monkeypatch.setattr(trades, "TASK_TRADES", 100)
    got = bars.vwap_hourly(spark, feed)
    assert _tasks_by_trade(got, capsys) == ["20"]
    assert got.where("vwap BETWEEN low AND high").selectExpr("sum(volume)").first()[0] == 1000


def test_bars_of_all_widths(spark, feed, monkeypatch, capsys):
    monkeypatch.setattr(trades, "TASK_TRADES", 100)
    got = bars.ohlcv_intervals(spark, feed)
    assert _tasks_by_trade(got, capsys) == ["20"]
    assert got.rdd.getNumPartitions() == 20
    volumes = got.groupBy("width_s").agg({"volume": "sum"}).collect()
    assert len(volumes) == 6 and all(volume == 1000 for _, volume in volumes)


@pytest.mark.parametrize("job", [bars.hourly_ohlcv, bars.vwap_hourly])
def test_hours_are_spread_by_the_number_of_trades(spark, feed, monkeypatch, job):
    monkeypatch.setattr(trades, "TASK_TRADES", 100)
    assert job(spark, feed).rdd.getNumPartitions() == 20
